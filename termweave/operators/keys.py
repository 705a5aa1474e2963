"""Uniqueness constraint checks for node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import NODE_KINDS, Graph
from termweave.operators.combining import union_with_table_name

_MAX_ERROR_EXAMPLES = 5


class DuplicateKeyError(ValueError):
    """Raised when nodes of the same kind share a key. `violations` contains all duplicate keys."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def find_duplicate_keys(graph: Graph) -> DataFrame:
    """Return each duplicated (`kind`, `node_key`) pair with its `node_count`. Null keys are ignored."""

    def find_duplicates(nodes: DataFrame, key: str) -> DataFrame:
        duplicates = (
            nodes.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        )
        return duplicates.selectExpr(
            f"CAST({key} AS STRING) AS node_key", "count AS node_count"
        )

    return union_with_table_name(
        {
            kind: find_duplicates(graph[table], key)
            for kind, (table, key) in NODE_KINDS.items()
        },
        "kind",
    )


def require_unique_keys(graph: Graph) -> None:
    """Raise `DuplicateKeyError` with a few example keys if any node key is duplicated."""
    violations = find_duplicate_keys(graph)
    examples = violations.orderBy("kind", "node_key").take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = ", ".join(
            f"{row.kind} {row.node_key!r} ({row.node_count} nodes)" for row in examples
        )
        raise DuplicateKeyError(
            f"Node keys must be unique, but some repeat, such as {details}", violations
        )
