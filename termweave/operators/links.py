"""Shared helpers that select and transform relationship rows as (`src`, `dst`) edge lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import is_standard
from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    listing_join,
    skew_join,
)


def is_valid() -> Column:
    """Check whether `invalid_reason` is null. An empty string still marks the row as invalid."""
    return F.col("invalid_reason").isNull()


def is_valid_standard() -> Column:
    """Check whether the concept is both valid and standard, and so can be a mapping target."""
    return is_standard() & is_valid()


def valid_links(relationships: DataFrame, *link_types: str) -> DataFrame:
    """Return the valid links of the given types, or of all types if none are given. Duplicates are preserved."""
    links = relationships.where(is_valid())
    if link_types:
        links = links.where(F.col("relationship_id").isin(*link_types))
    return links.selectExpr(
        "concept_id_1 AS src", "concept_id_2 AS dst", "relationship_id"
    )


def get_concept_links(source: Source, *link_types: str) -> DataFrame:
    """Return `src` and `dst` for the `valid_links` whose endpoints are both known concepts."""
    return filter_by_known_concepts(
        valid_links(source.concept_relationship, *link_types).select("src", "dst"),
        source.concept,
    )


def get_hierarchy_links(source: Source) -> DataFrame:
    """Return distinct parent (`src`) and child (`dst`) pairs for the relationship types that define ancestry."""
    ancestry_types = source.relationship_type.where("defines_ancestry = 'Y'").select(
        "relationship_id"
    )
    links = listing_join(
        valid_links(source.concept_relationship),
        ancestry_types,
        "relationship_id",
        "semi",
    )
    return (
        filter_by_known_concepts(links, source.concept).select("src", "dst").distinct()
    )


def get_listed_parents(ancestors: DataFrame) -> DataFrame:
    """Return links from each descendant (`src`) to its direct parents (`dst`) in the ancestor table."""
    parents = ancestors.where("min_levels_of_separation = 1")
    return parents.selectExpr(
        "descendant_concept_id AS src", "ancestor_concept_id AS dst"
    )


def to_undirected(links: DataFrame) -> DataFrame:
    """Return distinct undirected links with the smaller id as `src`, dropping self-loops."""
    return (
        links.where("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, using a single scan."""
    other_columns = [name for name in links.columns if name not in ("src", "dst")]
    return links.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def relabel_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint in `links` with its `label`. `labels` must have one row per `node`."""
    for endpoint in ("src", "dst"):
        links = skew_join(links, labels.select("node", "label"), {endpoint: "node"})
        links = links.drop(endpoint).withColumnRenamed("label", endpoint)
    return links
