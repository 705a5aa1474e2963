"""Skew-safe grouped operations that never shuffle an entire group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.combining import skew_join, union_all, union_with_table_name


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task writes at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def count_with_smallest(
    df: DataFrame, keys: Sequence[str], value_column: str, k: int
) -> DataFrame:
    """Return each group's row `count` and its `k` `smallest` values, including duplicates.

    No collected array ever exceeds `k` elements.
    """
    top_k = top_k_per_group(df, keys, [F.asc_nulls_last(value_column)], k)
    smallest = top_k.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_column)).alias("smallest")
    )
    return df.groupBy(*keys).count().join(smallest, list(keys))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window function, this keeps large groups distributed."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(df, aggregated, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*version_columns)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table, with its name in `name_column` and its `row_count`, which may be 0."""
    return union_with_table_name(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        name_column,
    )


def label_by_first_match(
    tables: Mapping[str, DataFrame], keys: Sequence[str], label_column: str
) -> DataFrame:
    """Return each distinct key in `tables`, with the name of the first table containing it in `label_column`."""
    ranked = union_all(
        df.select(*keys, F.lit(rank).alias("_rank"))
        for rank, df in enumerate(tables.values())
    )
    return ranked.groupBy(*keys).agg(
        F.get(F.lit(list(tables)), F.min("_rank")).alias(label_column)
    )


def count_by_condition(
    df: DataFrame,
    keys: list[str],
    conditions: Mapping[str, Column],
    name_column: str,
    count_column: str,
) -> DataFrame:
    """Count the rows in each group that match each named condition, omitting zero counts."""
    counts = df.groupBy(*keys).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot(keys, list(conditions), name_column, count_column).where(
        F.col(count_column) > 0
    )
