"""Path pattern matching on chains of node labels and relationship names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import edge_type
from termweave.model import Graph
from termweave.operators.combining import filter_by_known_concepts, tiled_join
from termweave.runtime.scratch import drop_scratch_tables, materialize


@dataclass(frozen=True)
class Step:
    """One hop over relationship `name`, traversed forwards or backwards, to a concept that has all `labels`."""

    name: str
    labels: Sequence[str] = ()
    backwards: bool = False


def _filter_nodes_by_labels(graph: Graph, labels: Sequence[str]) -> DataFrame:
    nodes = graph.concept_nodes
    for label in labels:
        nodes = nodes.where(F.array_contains("labels", label))
    return nodes


def _get_endpoint_columns(index: int, step: Step) -> list[str]:
    """Return the source and destination column names for the edge of the step at `index`."""
    endpoint_columns = [f"id_{index}", f"id_{index + 1}"]
    return endpoint_columns[::-1] if step.backwards else endpoint_columns


def match_chain(
    graph: Graph,
    start_labels: Sequence[str],
    steps: Sequence[Step],
    style: str = "bulk",
) -> DataFrame:
    """Return each concept sequence (`id_0`, `id_1`, ...) that matches the chain, with its `path_count`.

    Labels must match exactly. Relationship names match if they map to the same edge type in the graph's `style`.
    A path may revisit a concept but cannot reuse an edge. Parallel edges are counted rather than enumerated.

    Edges are first pruned in a backward pass, so that every partial path can be extended to the end of the chain.
    Paths are then extended with tiled joins, because hub nodes can skew both sides of the join.
    """
    node_labels = [start_labels, *(step.labels for step in steps)]
    target_nodes = _filter_nodes_by_labels(graph, node_labels[-1])
    hops = []
    if not steps:
        return target_nodes.selectExpr("concept_id AS id_0", "1L AS path_count")
    for index, step in reversed(list(enumerate(steps))):
        edges = (
            graph.edges_named(step.name, style)
            .select("src", "dst")
            .toDF(*_get_endpoint_columns(index, step))
        )
        edges = filter_by_known_concepts(edges, target_nodes, [f"id_{index + 1}"])
        edges = filter_by_known_concepts(
            edges, _filter_nodes_by_labels(graph, node_labels[index]), [f"id_{index}"]
        )
        hops.insert(0, materialize(edges.groupBy(edges.columns).count()))
        target_nodes = hops[0].selectExpr(f"id_{index} AS concept_id")

    def build_edge_key(index: int) -> Column:
        src, dst = map(F.col, _get_endpoint_columns(index, steps[index]))
        return F.struct(
            src.alias("src"),
            dst.alias("dst"),
            edge_type(F.lit(steps[index].name), style).alias("type"),
        )

    paths = hops[0].withColumnRenamed("count", "path_count")
    previous_paths = hops[0]
    for index in range(1, len(steps)):
        unused_edge_count = F.col("count") - sum(
            (build_edge_key(prior_index) == build_edge_key(index)).cast("long")
            for prior_index in range(index)
        )
        extended_paths = tiled_join(paths, hops[index], f"id_{index}").where(
            unused_edge_count > 0
        )
        paths = materialize(
            extended_paths.withColumn(
                "path_count", F.col("path_count") * unused_edge_count
            ).drop("count")
        )
        drop_scratch_tables(previous_paths, hops[index])
        previous_paths = paths
    return paths.select(
        *(f"id_{index}" for index in range(len(node_labels))), "path_count"
    )
