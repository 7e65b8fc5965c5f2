"""Jobs: each reads its tables from a folder and composes operators.

Every job has an operator-level function over DataFrames (reusable on
streams and in tests) and a ``*_job(spark, folder)`` entry point.
"""
