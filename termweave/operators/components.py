"""Connected and strongly connected components, using only aggregations and many-to-one joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import is_standard
from termweave.model import Source
from termweave.operators.combining import filter_by_known_concepts, skew_join, union_all
from termweave.operators.grouping import with_group_aggregates
from termweave.operators.links import (
    symmetrize_links,
    get_concept_links,
    relabel_links,
    to_undirected,
)
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)
from termweave.schemas import RESOLVES_TO, SUPERSEDED_BY

# Sentinel id for "no matching concept"; links to it don't imply a semantic relationship.
NO_MATCH_ID = 0

# Trimming continues while an iteration keeps less than this fraction of the links.
_TRIM_SHRINK_RATIO = 0.7

# The direction a propagated label comes from: a node's ancestors or its descendants.
_ABOVE, _BELOW = 0, 1


def compose_labels(nodes: DataFrame, label_mappings: list[DataFrame]) -> DataFrame:
    """Add each `concept_id`'s `label` after applying the mappings in order. An unmapped `node` keeps its label."""

    def apply_mapping(mapping: DataFrame, df: DataFrame) -> DataFrame:
        joined = skew_join(
            df,
            mapping.selectExpr("node", "label AS renamed"),
            {"label": "node"},
            "left",
        )
        return joined.withColumn("label", F.coalesce("renamed", "label")).drop(
            "renamed"
        )

    # Later mappings are smaller, so composing in reverse order joins the large tables only once.
    return reduce(
        apply_mapping,
        [*reversed(label_mappings), nodes.withColumn("label", F.col("concept_id"))],
    )


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node in the closed neighbourhood of its lowest-hash neighbour."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbors = (
        symmetrize_links(links)
        .groupBy("src")
        .agg(F.min_by("dst", hash_node("dst")).alias("neighbor"))
    )
    min_node = F.when(
        hash_node("neighbor") < hash_node("src"), F.col("neighbor")
    ).otherwise(F.col("src"))
    representatives = skew_join(
        min_neighbors,
        min_neighbors.select("src", min_node.alias("label")),
        {"neighbor": "src"},
    )
    return representatives.selectExpr("src AS node", "label")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `label` that identifies each `concept_id`'s connected component, ignoring link direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge by a random ranking until no
    links remain. The graph shrinks geometrically regardless of its diameter, and a star collapses in one step.
    """
    label_mappings = []
    links, link_count = materialize_counted(to_undirected(links))
    while link_count:
        label_mappings.append(
            materialize(_choose_representatives(links, seed=len(label_mappings)))
        )
        contracted, link_count = materialize_counted(
            to_undirected(relabel_links(links, label_mappings[-1]))
        )
        drop_scratch_tables(links)
        links = contracted
    return compose_labels(nodes, label_mappings)


def find_mapping_components(
    source: Source, link_types: tuple[str, ...] = (RESOLVES_TO, SUPERSEDED_BY)
) -> DataFrame:
    """Group concepts connected by mappings and replacements. `component_id` is the smallest member id."""
    links = get_concept_links(source, *link_types).where(
        f"src <> {NO_MATCH_ID} AND dst <> {NO_MATCH_ID}"
    )
    concepts = source.concept.select(
        "concept_id", is_standard().alias("standard")
    ).distinct()
    return with_group_aggregates(
        materialize(connected_components(concepts, links)),
        ["label"],
        component_id=F.min("concept_id"),
        component_size=F.count("*"),
        standard_count=F.count_if("standard"),
    ).drop("label", "standard")


def _trim_sources_and_sinks(links: DataFrame, link_count: int) -> tuple[DataFrame, int]:
    """Repeatedly drop the links of nodes with zero in-degree or out-degree, while the graph shrinks quickly."""
    while link_count:
        endpoints = links.selectExpr("stack(2, src, 1, dst, 2) AS (concept_id, side)")
        internal_nodes = (
            endpoints.groupBy("concept_id")
            .agg(F.bit_or("side").alias("sides"))
            .where("sides = 3")
        )
        previous_links, previous_count = links, link_count
        links, link_count = materialize_counted(
            filter_by_known_concepts(links, internal_nodes)
        )
        drop_scratch_tables(previous_links)
        if link_count >= _TRIM_SHRINK_RATIO * previous_count:
            break
    return links, link_count


def _find_min_reachable_ids(links: DataFrame) -> DataFrame:
    """Return, per `node` and `side`, the smallest ancestor or descendant id as `label`, including the node itself."""
    arcs = links.selectExpr(
        f"stack(2, src, dst, {_ABOVE}, dst, src, {_BELOW}) AS (sender, node, side)"
    )
    initial_labels = arcs.selectExpr(
        "side", "stack(2, node, least(node, sender), sender, sender) AS (node, label)"
    )
    labels = materialize(
        initial_labels.groupBy("node", "side").agg(F.min("label").alias("label"))
    )
    changed = True
    while changed:
        # Pointer jumping: each node also receives its label's label, which speeds up convergence on long paths.
        shortcuts = labels.selectExpr(
            "label AS sender", "node", "side", "label AS before"
        )
        messages = skew_join(
            union_all([arcs, shortcuts]),
            labels.drop("before"),
            {"sender": "node", "side": "side"},
        )
        updated = messages.groupBy("node", "side").agg(
            F.min("label").alias("label"), F.min("before").alias("before")
        )
        previous_labels = labels
        labels, changed = materialize_counted(updated, F.expr("label < before"))
        drop_scratch_tables(previous_labels)
    return labels


def find_cyclic_components(links: DataFrame) -> DataFrame:
    """Return each `concept_id` on a cycle, with the `group_id` and `group_size` of its strongly connected component.

    Nodes in one component share the same minimum ancestor id and the same minimum descendant id. A component is
    complete when the two are equal. Links between nodes with different labels are on no cycle and are dropped.
    """
    links, link_count = materialize_counted(links, F.expr("src <> dst"))
    components = [
        links.where("src = dst").selectExpr("src AS concept_id", "src AS group_id")
    ]
    links, link_count = _trim_sources_and_sinks(links.where("src <> dst"), link_count)
    while link_count:
        min_reachable_ids = _find_min_reachable_ids(links)
        labels = min_reachable_ids.groupBy("node").agg(
            F.expr(f"min(IF(side = {_ABOVE}, label, NULL)) AS above"),
            F.expr(f"min(IF(side = {_BELOW}, label, NULL)) AS below"),
        )
        candidate_links = skew_join(links, labels, {"src": "node"})
        candidate_links = skew_join(
            candidate_links,
            labels,
            {"dst": "node", "above": "above", "below": "below"},
            "semi",
        )
        candidate_links, link_count = materialize_counted(
            candidate_links, F.expr("above <> below")
        )
        drop_scratch_tables(links, min_reachable_ids)
        components.append(
            candidate_links.where("above = below").selectExpr(
                "src AS concept_id", "above AS group_id"
            )
        )
        links, link_count = _trim_sources_and_sinks(
            candidate_links.where("above <> below").select("src", "dst"), link_count
        )
    members = (
        union_all(components)
        .groupBy("concept_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    return with_group_aggregates(members, ["group_id"], group_size=F.count("*"))


def drop_cyclic_links(links: DataFrame) -> DataFrame:
    """Drop all links that are part of a cycle."""
    components = materialize(
        find_cyclic_components(links).select("concept_id", "group_id")
    )
    for endpoint in ("src", "dst"):
        links = skew_join(
            links,
            components.withColumnRenamed("group_id", f"{endpoint}_group"),
            {endpoint: "concept_id"},
            "left",
        )
    return links.where("(src_group = dst_group) IS NOT TRUE").select("src", "dst")
