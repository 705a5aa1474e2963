"""Time-ordered running aggregates per key that stay distributed even when a key is heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.combining import listing_join
from termweave.runtime.scratch import materialize, materialize_counted
from termweave.runtime.session import get_shuffle_partitions

# An aggregate function, paired with a function that combines two partial results, either of which may be null.
RunningAggregate = tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]
RUNNING_MAX: RunningAggregate = F.max, F.greatest
RUNNING_MIN: RunningAggregate = F.min, F.least
RUNNING_SUM: RunningAggregate = F.sum, lambda left, right: F.coalesce(
    left + right, left, right
)

_TIME_BUCKET_COLUMN = "_span"


def bucket_skewed_keys(df: DataFrame, key: str, time_col: str, crowd: int) -> DataFrame:
    """Bucket keys with more than `crowd` rows by `time_col` quantiles, in preparation for `with_running_aggregate`."""
    skewed_keys, skewed_key_count = materialize_counted(
        df.groupBy(key).count().where(F.col("count") > crowd)
    )
    if not skewed_key_count:
        return df
    num_buckets = max(get_shuffle_partitions(df.sparkSession), 2)
    quantiles = F.percentile_approx(
        time_col, [i / num_buckets for i in range(1, num_buckets)]
    ).alias("_cuts")
    boundaries = materialize(
        listing_join(df, skewed_keys, key, "semi").groupBy(key).agg(quantiles)
    )
    bucket = F.array_size(
        F.filter("_cuts", lambda boundary: boundary <= F.col(time_col))
    )
    return materialize(
        listing_join(df, boundaries, key, "left")
        .withColumn(_TIME_BUCKET_COLUMN, bucket)
        .drop("_cuts")
    )


def with_running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    agg_spec: RunningAggregate,
    value: Column,
    backwards: bool = False,
) -> DataFrame:
    """Add a running aggregate of `value` over the preceding rows of each key, or the following rows if `backwards`.

    The current row is excluded. `order_by` must start with the time column used for bucketing. Each bucket is
    aggregated independently, and only the bucket totals are then accumulated across buckets.
    """
    aggregate, combine = agg_spec

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if backwards else F.asc, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if _TIME_BUCKET_COLUMN not in df.columns:
        return df.withColumn(
            output_col, aggregate(value).over(preceding_window([key], order_by))
        )
    bucket_totals = (
        df.dropna(subset=_TIME_BUCKET_COLUMN)
        .groupBy(key, _TIME_BUCKET_COLUMN)
        .agg(aggregate(value).alias("_total"))
    )
    prior_totals = bucket_totals.select(
        key,
        _TIME_BUCKET_COLUMN,
        aggregate(F.col("_total"))
        .over(preceding_window([key], [_TIME_BUCKET_COLUMN]))
        .alias("_carried"),
    )
    within_bucket = df.withColumn(
        output_col,
        aggregate(value).over(preceding_window([key, _TIME_BUCKET_COLUMN], order_by)),
    )
    joined = listing_join(
        within_bucket, materialize(prior_totals), [key, _TIME_BUCKET_COLUMN], "left"
    )
    return joined.withColumn(
        output_col, combine(F.col(output_col), F.col("_carried"))
    ).drop("_carried")
