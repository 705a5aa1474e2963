"""Shared blocking logic for the similarity joins.

Each text is assigned to a few buckets such that similar texts always share one, and is compared only within those
buckets. Boilerplate such as "mg tablet" produces oversized buckets. These are split by an additional signature
that similar texts must also share, which keeps the work close to linear without losing any matches.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import (
    skew_join,
    repartition_full_width,
    tiled_join,
    union_all,
)
from termweave.runtime.scratch import materialize, materialize_with_metrics

# A bucket that is still oversized after this many signatures contains true near-duplicates.
_MAX_SIGNATURES = 4


class SignatureScheme(Protocol):
    """Bucketing strategy for a similarity measure."""

    def refine(self, entries: DataFrame, depth: int) -> DataFrame:
        """Split each entry's `bucket` by its `depth`-th signature, returning one entry per sub-bucket.

        An entry is marked `exhausted` if it could match another entry without sharing an additional signature.
        """

    def worth_splitting(self, max_bucket_size: int) -> Column:
        """Return a boolean aggregate for whether a bucket above `max_bucket_size` benefits from another signature."""

    def sides(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the left and right join inputs, which share only the `bucket` column."""


def join_on_buckets(
    entries: DataFrame, scheme: SignatureScheme, max_bucket_size: int
) -> DataFrame:
    """Self-join entries on `bucket`. Buckets above `max_bucket_size` are split if worthwhile, and tiled otherwise."""
    entries = entries.withColumn("bucket", F.lit(0).cast("long"))
    regular_dfs = []
    dense_dfs = []
    for depth in range(1, _MAX_SIGNATURES + 1):
        entries = scheme.refine(entries, depth)
        should_split = scheme.worth_splitting(max_bucket_size) & F.lit(
            depth < _MAX_SIGNATURES
        )
        bucket_sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("entries"), should_split.alias("split")
        )
        oversized, metrics = materialize_with_metrics(
            bucket_sizes.where(F.col("entries") > max_bucket_size),
            to_split=F.count_if("split"),
            to_tile=F.count_if(~F.col("split")),
        )
        regular_dfs.append(
            skew_join(
                entries,
                oversized,
                "bucket",
                "anti",
                F.expr("NOT (split AND exhausted)"),
            )
        )
        if metrics["to_tile"]:
            dense_dfs.append(
                skew_join(entries, oversized.where("NOT split"), "bucket", "semi")
            )
        if not metrics["to_split"]:
            break
        entries = materialize(
            skew_join(entries, oversized.where("split"), "bucket", "semi")
        )
    left, right = (
        repartition_full_width(side, "bucket")
        for side in scheme.sides(union_all(regular_dfs))
    )
    # Force a sort-merge join: the optimizer's size estimate ignores the fan-out per text and could pick a broadcast.
    candidate_pairs = [left.join(right.hint("merge"), "bucket")]
    if dense_dfs:
        candidate_pairs.append(
            tiled_join(
                *scheme.sides(materialize(union_all(dense_dfs))),
                "bucket",
                max_bucket_size,
            )
        )
    return union_all(candidate_pairs)
