"""tessera: event-time analytics over Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames; jobs in
``tessera.plans`` read tables from a folder and compose those operators.
Keys, event time, windows and panes are explicit columns, so the same
operator runs on a table and, where it makes sense, on a stream.
"""

__all__ = ["session"]
