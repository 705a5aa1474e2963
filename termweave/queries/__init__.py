"""Predefined queries: functions that take `(spark, folder)` and return a single flat DataFrame.

`folder` contains the source tables as Parquet. A query that runs a write job does so in the session's scratch
folder and reads the result back from the output. Where a result can be expressed in SQL, the constant below the
function holds the equivalent DuckDB query, and the tests verify that both return the same result.
"""
