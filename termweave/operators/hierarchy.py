"""Hierarchy analyses over the source ancestor table. It already includes transitive ancestors, so none iterate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    many_to_many_join,
    skew_join,
    union_all,
)
from termweave.operators.links import get_concept_links
from termweave.runtime.scratch import materialize, materialize_counted

_ANCESTRY_KEYS = ["concept_id", "ancestor_id"]
_CONCEPT_PAIR_KEYS = ["concept_a", "concept_b"]


def _listed(ancestors: DataFrame) -> DataFrame:
    return ancestors.where("ancestor_concept_id <> descendant_concept_id").selectExpr(
        "descendant_concept_id AS concept_id",
        "ancestor_concept_id AS ancestor_id",
        "min_levels_of_separation AS distance",
        "max_levels_of_separation AS longest",
    )


def build_ancestry(source: Source) -> DataFrame:
    """Pair each `concept_id` with each known `ancestor_id` at the minimum `distance`, and with itself at 0."""
    ancestry = filter_by_known_concepts(
        _listed(source.concept_ancestor), source.concept, _ANCESTRY_KEYS
    )
    self_pairs = source.concept.selectExpr(
        "concept_id", "concept_id AS ancestor_id", "0 AS distance"
    )
    return (
        union_all([ancestry, self_pairs])
        .groupBy(_ANCESTRY_KEYS)
        .agg(F.min("distance").alias("distance"))
    )


def compute_hierarchy_metrics(source: Source) -> DataFrame:
    """Compute each concept's ancestor and descendant counts, `depth`, `height` and `node_role`."""
    ancestry = filter_by_known_concepts(
        _listed(source.concept_ancestor), source.concept, _ANCESTRY_KEYS
    )
    pairs = ancestry.groupBy(_ANCESTRY_KEYS).agg(F.max("longest").alias("longest"))
    endpoints = pairs.selectExpr(
        "stack(2, concept_id, longest, NULL, ancestor_id, NULL, longest) AS (concept_id, up, down)"
    )
    metrics = union_all([endpoints, source.concept.select("concept_id")]).groupBy(
        "concept_id"
    )
    metrics = metrics.agg(
        F.expr("count(up) AS ancestor_count"),
        F.expr("count(down) AS descendant_count"),
        F.expr("coalesce(max(up), 0) AS depth"),
        F.expr("coalesce(max(down), 0) AS height"),
    )
    has_ancestors = F.col("ancestor_count") > 0
    has_descendants = F.col("descendant_count") > 0
    role = (
        F.when(has_ancestors & has_descendants, "inner")
        .when(has_ancestors, "leaf")
        .when(has_descendants, "root")
        .otherwise("isolated")
    )
    return metrics.withColumn("node_role", role)


def roll_up_lookups(lookups: DataFrame, source: Source) -> DataFrame:
    """Count each lookup once for its concept and once for each ancestor, regardless of the number of paths."""
    counts = lookups.where("concept_id IS NOT NULL").groupBy("concept_id", "requester")
    counts = counts.agg(F.count_distinct("lookup_id").alias("lookups"))
    ancestor_lookups = skew_join(
        build_ancestry(source), counts, "concept_id"
    ).selectExpr(
        "ancestor_id AS concept_id",
        "requester",
        "lookups",
        "IF(concept_id = ancestor_id, lookups, 0) AS direct",
    )
    return ancestor_lookups.groupBy("concept_id").agg(
        F.sum("direct").alias("direct_lookups"),
        F.sum("lookups").alias("total_lookups"),
        F.count_distinct("requester").alias("requester_count"),
    )


def _join_pair_ancestors(pairs: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Join each pair to the ancestors of its `first` concept.

    `distance` is the path length to the `second` concept via that ancestor, or null if it is not a common ancestor.
    `first` is the concept with fewer ancestors, which avoids expanding a very large ancestor set once per pair.
    """
    ancestor_counts = ancestry.groupBy("concept_id").count()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, ancestor_counts, {f"concept_{side}": "concept_id"}
        ).withColumnRenamed("count", f"above_{side}")
    ordered_pairs = pairs.selectExpr(
        *_CONCEPT_PAIR_KEYS,
        "IF(above_a <= above_b, concept_a, concept_b) AS first",
        "IF(above_a <= above_b, concept_b, concept_a) AS second",
    )
    first_ancestors = skew_join(
        ordered_pairs,
        ancestry.withColumnRenamed("distance", "up"),
        {"first": "concept_id"},
    )
    joined = skew_join(
        first_ancestors,
        ancestry,
        {"second": "concept_id", "ancestor_id": "ancestor_id"},
        "left",
    )
    return joined.withColumn(
        "distance", F.col("up").cast("long") + F.col("distance")
    ).drop("up")


def find_lowest_common_ancestors(pairs: DataFrame, source: Source) -> DataFrame:
    """For distinct pairs of known concepts, find the common ancestor with the smallest total distance, if any."""
    grouped = _join_pair_ancestors(pairs, materialize(build_ancestry(source))).groupBy(
        _CONCEPT_PAIR_KEYS
    )
    nearest = F.min(
        F.when(F.isnotnull("distance"), F.struct("distance", "ancestor_id"))
    )
    return grouped.agg(
        nearest.alias("nearest"), F.count("distance").alias("common_count")
    ).select(
        *_CONCEPT_PAIR_KEYS, "nearest.ancestor_id", "nearest.distance", "common_count"
    )


def compute_information_similarity(pairs: DataFrame, source: Source) -> DataFrame:
    """Compute Resnik (`shared_information`) and Lin (`similarity`) scores for distinct pairs of known concepts.

    A concept's information content is the negative logarithm of the fraction of concepts that it subsumes.
    """
    ancestry, concept_count = materialize_counted(
        build_ancestry(source), F.expr("concept_id = ancestor_id")
    )
    information = ancestry.groupBy("ancestor_id").agg(
        F.log(F.lit(concept_count) / F.count("*")).alias("information")
    )
    pair_ancestors = skew_join(
        _join_pair_ancestors(pairs, ancestry), information, "ancestor_id"
    )
    scored = pair_ancestors.groupBy(*_CONCEPT_PAIR_KEYS, "second").agg(
        F.expr("max(IF(distance IS NULL, 0D, information)) AS shared_information"),
        F.expr("max(IF(ancestor_id = first, information, 0D)) AS first_information"),
    )
    return skew_join(scored, information, {"second": "ancestor_id"}).selectExpr(
        *_CONCEPT_PAIR_KEYS,
        "shared_information",
        "coalesce(try_divide(2 * shared_information, first_information + information), 0D) AS similarity",
    )


def find_transitivity_gaps(ancestors: DataFrame) -> DataFrame:
    """Find ancestors of a concept's parents that the table does not record as ancestors of the concept itself."""
    ancestry = _listed(ancestors)
    parents = (
        ancestry.where("distance = 1")
        .selectExpr("concept_id", "ancestor_id AS parent_id")
        .distinct()
    )
    parent_ancestors = ancestry.selectExpr(
        "concept_id AS parent_id", "ancestor_id"
    ).distinct()
    implied_pairs = many_to_many_join(parents, parent_ancestors, "parent_id").where(
        "ancestor_id <> concept_id"
    )
    # Existing pairs have a null parent_id, so one aggregation both counts the parents and finds the missing pairs.
    pair_stats = union_all([implied_pairs, ancestry.select(_ANCESTRY_KEYS)]).groupBy(
        _ANCESTRY_KEYS
    )
    pair_stats = pair_stats.agg(
        F.count("parent_id").alias("parent_count"),
        F.min("parent_id").alias("first_parent_id"),
        F.count("*").alias("rows"),
    )
    gaps = pair_stats.where("rows = parent_count")
    return gaps.selectExpr(
        "concept_id AS descendant_id", "ancestor_id", "parent_count", "first_parent_id"
    )


def find_inherited_links(source: Source, link_type: str) -> DataFrame:
    """Find each concept's direct and inherited `link_type` targets, with the nearest concept that has the link."""
    direct_links = (
        get_concept_links(source, link_type).distinct().toDF("ancestor_id", "target_id")
    )
    grouped = many_to_many_join(
        build_ancestry(source), direct_links, "ancestor_id"
    ).groupBy("concept_id", "target_id")
    return grouped.agg(
        F.min(F.struct("distance", "ancestor_id")).alias("nearest")
    ).selectExpr(
        "concept_id",
        "target_id",
        "nearest.ancestor_id AS stated_by",
        "nearest.distance AS distance",
    )
