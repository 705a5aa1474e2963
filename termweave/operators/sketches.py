"""Approximate statistics from mergeable sketches, for sizing a load or traversal when exact results are too costly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import edge_type
from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    tiled_join,
    union_all,
)
from termweave.runtime.scratch import materialize

# Pre-aggregate sketches into this many groups, so that no task has to merge one sketch per input file.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_edge_cardinalities(
    relationships: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the exact `row_count` and HyperLogLog estimates of distinct sources, targets and pairs per edge type.

    The standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """
    sketch_inputs = {
        "distinct_sources": F.col("concept_id_1"),
        "distinct_targets": F.col("concept_id_2"),
        "distinct_pairs": F.xxhash64("concept_id_1", "concept_id_2"),
    }
    sketches = [
        F.hll_sketch_agg(column, precision).alias(name)
        for name, column in sketch_inputs.items()
    ]
    partial_groups = relationships.select("*", _merge_group()).groupBy(
        "relationship_id", "merge_group"
    )
    sketches_by_type = partial_groups.agg(
        F.count("*").alias("rows"), *sketches
    ).groupBy(edge_type("relationship_id").alias("rel_type"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return sketches_by_type.agg(F.sum("rows").alias("row_count"), *estimates)


def estimate_degree_quantiles(
    source: Source, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate out-degree percentiles per vocabulary, with a relative rank error of at most 1 / `accuracy`."""
    links = filter_by_known_concepts(
        source.concept_relationship, source.concept, ["concept_id_2"]
    )
    out_degrees = links.groupBy(F.col("concept_id_1").alias("concept_id")).count()
    concepts = source.concept.select("concept_id", "vocabulary_id").distinct()
    degree = F.coalesce("count", F.lit(0))
    summaries = concepts.join(out_degrees, "concept_id", "left").groupBy(
        "vocabulary_id"
    )
    summaries = summaries.agg(
        F.percentile_approx(
            degree, [percentile / 100 for percentile in percentiles], accuracy
        ).alias("degrees"),
        F.count("*").alias("concept_count"),
        F.max(degree).alias("max_degree"),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "degrees")
    ).alias("percentile", "degree")
    return summaries.select(
        "vocabulary_id", exploded_percentiles, "concept_count", "max_degree"
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_fraction: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find ids that account for at least `min_fraction` of rows, using a frequent-items sketch to avoid shuffling ids.

    The error in `estimated_rows` is less than `tolerance` times `total_rows`, and no id with a frequency below
    `min_fraction - tolerance` is reported.
    """
    if not 0 < tolerance < min_fraction:
        raise ValueError("The tolerance must lie between 0 and the share")
    # The sketch's error is at most 3.5 / num_counters of the row count, and must stay within half the tolerance.
    num_counters = math.ceil(7 / tolerance)
    max_results = min(math.ceil(1 / (min_fraction - tolerance)), num_counters)
    partial_sketches = df.select(F.col(column).alias("id"), _merge_group()).groupBy(
        "merge_group"
    )
    partial_sketches = partial_sketches.agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(id, {num_counters}) AS sketch"),
    )
    # Group by a constant: combining sketches fails on empty input, which a global aggregate hits in every empty task.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_results}) AS top"
        ),
    )
    top_items = merged.selectExpr(
        "inline(top) AS (concept_id, estimated_rows)", "total_rows"
    )
    return top_items.where(
        F.col("estimated_rows") >= (min_fraction - tolerance / 2) * F.col("total_rows")
    )


def estimate_two_hop_reach(
    nodes: DataFrame, links: DataFrame, precision: int = 11
) -> DataFrame:
    """Return the exact number of nodes within `one_hop` of each `concept_id` and an estimate for `two_hops`.

    As in HyperANF, each node merges the sketches of its neighbours' neighbourhoods, so paths through a hub are
    never enumerated. The standard error is 2.3% at the default `precision`.
    """
    self_loops = nodes.selectExpr("concept_id AS src", "concept_id AS dst")
    edges = materialize(union_all([links.select("src", "dst"), self_loops]).distinct())
    one_hop_sketches = (
        edges.groupBy("src")
        .agg(F.hll_sketch_agg("dst", precision))
        .toDF("dst", "sketch")
    )
    # Edges into a hub are small, but the join copies the hub's sketch onto each one, so split by row count, not bytes.
    sketches_by_node = tiled_join(
        edges, one_hop_sketches, "dst", tile_rows=10_000
    ).groupBy(F.col("src").alias("concept_id"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_by_node.agg(
        F.count("*").alias("one_hop"),
        F.greatest(estimate, F.count("*")).alias("two_hops"),
    )
