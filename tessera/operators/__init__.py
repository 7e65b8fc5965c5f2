"""Reusable operators over DataFrames: windows, running scans, sessions, event time, patterns, dataflow steps."""
