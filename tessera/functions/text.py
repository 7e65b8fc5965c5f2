"""Tokenisers and text helpers as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word patterns (Java regular expressions).
# Unicode word characters (letters, numbers, underscore) plus apostrophes.
UNICODE_WORD = r"[\p{L}\p{N}_']+"
# Runs of ASCII letters and apostrophes.
ASCII_WORD = r"[A-Za-z']+"
# E-mail addresses, leftmost-longest and non-overlapping.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def words(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Array of all non-overlapping matches of ``pattern`` in ``text``.

    A null text gives an empty array, so exploding it yields no rows.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(c, F.lit(pattern), 0), F.array().cast("array<string>")
    )


def prefixes(word: Column | str) -> Column:
    """Array of every prefix of ``word``, lengths 1 to its full length."""
    c = F.col(word) if isinstance(word, str) else word
    return F.transform(F.sequence(F.lit(1), F.length(c)), lambda n: F.substring(c, 1, n))
