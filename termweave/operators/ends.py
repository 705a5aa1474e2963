"""Validate the endpoints of a full edge table against the concepts without shuffling the edges.

Joining to the concepts would shuffle and sort every edge once per endpoint, with all edges of a high-degree node in
one task. Instead, the unknown ids are computed first and broadcast for a map-side check. The edges are shuffled only
if there are too many unknown ids to broadcast. The edges should be cheap to scan twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import (
    LARGEST_KEY_TABLE_BYTES,
    filter_by_known_concepts,
    is_safely_broadcastable,
    listing_join,
    union_all,
)
from termweave.runtime.scratch import materialize
from termweave.runtime.session import use_small_partitions


def _find_unknown_ids(
    edges: DataFrame, ids: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    referenced_ids = edges.select(
        F.explode(F.array(*endpoints)).alias("concept_id"), F.lit(False).alias("known")
    )
    by_id = union_all([referenced_ids, ids.withColumn("known", F.lit(True))]).groupBy(
        "concept_id"
    )
    with use_small_partitions(edges.sparkSession):
        return materialize(
            by_id.agg(F.max("known").alias("known"))
            .where("NOT known")
            .select("concept_id")
        )


def with_endpoint_flags(
    edges: DataFrame, concepts: DataFrame, endpoints: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Add a `has_<endpoint>` column for each of `endpoints`, true when it matches a `concept_id`.

    Runs a job unless the concept ids are small enough to broadcast.
    """
    ids = concepts.select("concept_id")
    use_known_ids = is_safely_broadcastable(ids)
    id_lookup = (
        ids.distinct() if use_known_ids else _find_unknown_ids(edges, ids, endpoints)
    )
    id_lookup = id_lookup.withColumn("_listed", F.lit(True))
    for endpoint in endpoints:
        edges = listing_join(
            edges,
            id_lookup,
            {endpoint: "concept_id"},
            "left",
            most_bytes=LARGEST_KEY_TABLE_BYTES,
        )
        is_known = (
            F.isnotnull("_listed")
            if use_known_ids
            else F.isnull("_listed") & F.isnotnull(endpoint)
        )
        edges = edges.withColumn(f"has_{endpoint}", is_known).drop("_listed")
    return edges


def drop_dangling_edges(edges: DataFrame, concepts: DataFrame) -> DataFrame:
    """Keep the edges whose `src` and `dst` both match a `concept_id`.

    Runs a job unless the concept ids are small enough to broadcast.
    """
    if is_safely_broadcastable(concepts.select("concept_id")):
        return filter_by_known_concepts(edges, concepts)
    return (
        with_endpoint_flags(edges, concepts)
        .where("has_src AND has_dst")
        .select(edges.columns)
    )
