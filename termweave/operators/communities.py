"""Community detection by merging neighbouring communities until modularity stops increasing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import skew_join
from termweave.operators.components import compose_labels
from termweave.operators.grouping import with_group_aggregates
from termweave.operators.links import symmetrize_links, relabel_links, to_undirected
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_metrics,
)

# Packs an affinity between 0 and 1 into 42 bits, followed by a 20-bit hash for unbiased tie-breaking.
_RANK_SQL = f"shiftleft(CAST(affinity * {2**42 - 1} AS BIGINT), 20) + pmod(xxhash64(src, dst), {2**20})"


@dataclass(frozen=True)
class _CommunityGraph:
    """A coarsened graph with one node per community. A link's `weight` is the number of edges it represents."""

    links: DataFrame
    volumes: DataFrame
    total_volume: int
    modularity: float


def _build_community_graph(links: DataFrame) -> _CommunityGraph:
    """Materialize weighted links, and compute the modularity and each `node`'s `volume` (total member degree)."""
    links = materialize(links)
    by_node = symmetrize_links(links).groupBy(F.col("src").alias("node"))
    volumes, metrics = materialize_with_metrics(
        by_node.agg(
            F.expr("sum(weight) AS volume"),
            F.expr("sum(IF(src = dst, weight, 0)) AS inside"),
        ),
        total=F.sum("volume"),
        inside=F.sum("inside"),
        squares=F.sum(F.col("volume").cast("decimal(17)") * F.col("volume")).cast(
            "double"
        ),
    )
    total_volume = metrics["total"] or 1
    modularity = (metrics["inside"] or 0) / total_volume - (
        metrics["squares"] or 0
    ) / total_volume**2
    return _CommunityGraph(links, volumes, total_volume, modularity)


def _choose_merge_targets(graph: _CommunityGraph) -> DataFrame:
    """Return each `node`'s highest-affinity neighbour, or the node itself if no merge would increase modularity."""
    pairs = graph.links.where("src <> dst")
    for endpoint in ("src", "dst"):
        volumes = graph.volumes.selectExpr(
            "node", f"CAST(volume AS DOUBLE) AS {endpoint}_volume"
        )
        pairs = skew_join(pairs, volumes, {endpoint: "node"})
    # Normalize the modularity gain by volume so that high-degree nodes don't absorb all their neighbours at once.
    affinity = F.expr(
        f"(weight - src_volume * dst_volume / {graph.total_volume}) / sqrt(src_volume * dst_volume)"
    )
    ranked = (
        pairs.withColumn("affinity", affinity)
        .where("affinity > 0")
        .selectExpr("src", "dst", f"{_RANK_SQL} AS rank")
    )
    candidates = symmetrize_links(ranked).unionByName(
        graph.volumes.selectExpr("node AS src", "node AS dst", "-1L AS rank")
    )
    return candidates.groupBy(F.col("src").alias("node")).agg(
        F.max(F.struct("rank", "dst"))["dst"].alias("choice")
    )


def _resolve_merge_labels(merge_targets: DataFrame) -> DataFrame:
    """Assign each node a new `label` by following its merge targets.

    Chains of merge targets end in a mutual pair, which merges with all nodes within two hops of it. More distant
    nodes are labelled with the node two hops ahead, which keeps a long chain from collapsing into one community.
    """
    paths = merge_targets.withColumnRenamed("choice", "step_1")
    for step in (2, 3, 4):
        paths = skew_join(
            paths,
            merge_targets.withColumnRenamed("choice", f"step_{step}"),
            {f"step_{step - 1}": "node"},
        )
    return paths.selectExpr(
        "node", "IF(step_4 = step_2, least(step_2, step_3), step_2) AS label"
    )


def detect_communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `concept_id` with its `community_id` (the smallest member id) and `community_size`.

    Links are treated as undirected and deduplicated. Each level shrinks the graph to about a third of its size.
    Merging stops at the first level that doesn't increase modularity; there is no minimum gain. All sums are
    exact and ties are broken by id, so the result is deterministic.
    """
    graph = _build_community_graph(to_undirected(links).selectExpr("*", "1L AS weight"))
    label_mappings = []
    while True:
        merge_targets = materialize(_choose_merge_targets(graph))
        labels = materialize(_resolve_merge_labels(merge_targets))
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        coarsened = _build_community_graph(
            relabel_links(graph.links, labels)
            .groupBy(*endpoints)
            .agg(F.sum("weight").alias("weight"))
        )
        drop_scratch_tables(merge_targets, graph.links, graph.volumes)
        if coarsened.modularity <= graph.modularity:
            break
        graph = coarsened
        label_mappings.append(labels)
    members = materialize(
        compose_labels(nodes.select("concept_id").distinct(), label_mappings)
    )
    drop_scratch_tables(labels, coarsened.links, coarsened.volumes, *label_mappings)
    communities = with_group_aggregates(
        members,
        ["label"],
        community_id=F.min("concept_id"),
        community_size=F.count("*"),
    )
    return communities.drop("label")
