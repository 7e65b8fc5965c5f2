"""Scalar column expressions: time windows, text and parsing."""
