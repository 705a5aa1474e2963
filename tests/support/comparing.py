"""Helpers for comparing results as multisets, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from termweave.model import GRAPH_TABLES, Graph

# Maps DuckDB type names to Spark's where they differ. DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Count the occurrences of each row."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def collect_graph_rows(graph: Graph) -> dict[str, Counter]:
    """Collect each of the seven graph tables as a multiset of rows."""
    return {table: to_multiset(graph[table]) for table in GRAPH_TABLES}


def run_sql(source_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `source_dir` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that `actual_df` matches the query's columns, types and rows, comparing doubles with a tolerance."""
    expected_dtypes, expected = run_sql(source_dir, query)
    assert actual_df.dtypes == expected_dtypes
    double_mask = [dtype == "double" for _, dtype in actual_df.dtypes]

    def split_doubles(rows: list[tuple]) -> tuple[list[tuple], list[float]]:
        exact_rows = [
            tuple(value for value, is_double in zip(row, double_mask) if not is_double)
            for row in rows
        ]
        sorted_rows = (
            sorted(zip(map(repr, exact_rows), rows), key=lambda pair: pair[0])
            if any(double_mask)
            else []
        )
        return exact_rows, [
            value
            for _, row in sorted_rows
            for value, is_double in zip(row, double_mask)
            if is_double
        ]

    (actual_rows, actual_doubles), (expected_rows, expected_doubles) = split_doubles(
        actual_df.collect()
    ), split_doubles(expected)
    assert to_multiset(actual_rows) == to_multiset(expected_rows)
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9, abs=1e-12)
