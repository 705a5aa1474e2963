"""Graph traversals over concept links. They run until convergence, with no depth limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import filter_by_known_concepts, skew_join, union_all
from termweave.operators.links import (
    get_hierarchy_links,
    is_valid,
    is_valid_standard,
    valid_links,
)
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
    scan_together,
)
from termweave.schemas import KIND_OF, RESOLVES_TO, SUPERSEDED_BY

_LEVELS_PER_MERGE = 8


def breadth_first_search(
    edges: DataFrame, start_nodes: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each `concept_id` reachable from `start_nodes` via `edges`, with its minimum number of `hops`.

    `start_nodes` must have distinct ids and an initial value for each column in `aggregates`. Each aggregate is
    computed over the edges that first reach a node, and can reference their `src`, `dst` and the values at `src`.

    Every few levels, the recent levels are merged and the edges into them are pruned. Each iteration therefore
    reads only the remaining edges and the last few levels, regardless of search depth.
    """
    edges = materialize(edges)
    frontier, frontier_size = materialize_counted(
        start_nodes.select("concept_id", *aggregates, F.lit(0).alias("hops"))
    )
    merged_levels = []
    recent_levels = [frontier]
    hops = 0
    while frontier_size:
        hops += 1
        edges_by_dst = skew_join(edges, frontier, {"src": "concept_id"}).groupBy("dst")
        neighbors = edges_by_dst.agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.lit(hops).alias("hops"),
        )
        unvisited = neighbors.withColumnRenamed("dst", "concept_id").join(
            scan_together(recent_levels), "concept_id", "anti"
        )
        frontier, frontier_size = materialize_counted(unvisited)
        if frontier_size and len(recent_levels) == _LEVELS_PER_MERGE:
            merged_levels.append(materialize(scan_together(recent_levels)))
            remaining_edges = materialize(
                skew_join(edges, merged_levels[-1], {"dst": "concept_id"}, "anti")
            )
            drop_scratch_tables(edges, *recent_levels)
            edges, recent_levels = remaining_edges, []
        recent_levels.append(frontier)
    drop_scratch_tables(edges)
    return scan_together([*merged_levels, *recent_levels])


def find_shortest_paths_from(source: Source, concept_id: int) -> DataFrame:
    """Return each concept reachable via valid links, with its `hops` and the `previous_id` on a shortest path."""
    start_node = source.concept.where(F.col("concept_id") == concept_id)
    start_node = start_node.selectExpr(
        "concept_id", "CAST(NULL AS BIGINT) AS previous_id"
    ).distinct()
    # The search starts at a known concept, so filtering on `dst` alone keeps it within known concepts.
    edges = filter_by_known_concepts(
        valid_links(source.concept_relationship).select("src", "dst"),
        source.concept,
        ["dst"],
    )
    visited = breadth_first_search(
        edges.where("src <> dst").distinct(), start_node, previous_id=F.min("src")
    )
    return visited.select("concept_id", "hops", "previous_id")


def find_nearest_standard_concepts(
    source: Source, link_types: tuple[str, ...] = (RESOLVES_TO, SUPERSEDED_BY, KIND_OF)
) -> DataFrame:
    """Find the nearest valid standard concept for each invalid or non-standard one, using one multi-source BFS."""
    non_standard = source.concept.where(~is_valid_standard()).select("concept_id")
    reversed_edges = valid_links(source.concept_relationship, *link_types).selectExpr(
        "dst AS src", "src AS dst"
    )
    standard = (
        source.concept.where(is_valid_standard())
        .selectExpr("concept_id", "concept_id AS standard_id")
        .distinct()
    )
    edges = filter_by_known_concepts(reversed_edges, non_standard, ["dst"]).distinct()
    visited = breadth_first_search(edges, standard, standard_id=F.min("standard_id"))
    return non_standard.distinct().join(visited.where("hops > 0"), "concept_id", "left")


def find_root_paths(source: Source) -> DataFrame:
    """Return each concept's shortest `id_path` from a root, breaking ties by smallest parent id."""
    links = materialize(get_hierarchy_links(source).where("src <> dst"))
    concepts = source.concept.select("concept_id").distinct()
    roots = concepts.join(
        links.selectExpr("dst AS concept_id").distinct(), "concept_id", "anti"
    )
    visited = breadth_first_search(
        links,
        roots.selectExpr(
            "concept_id",
            "concept_id AS root_id",
            "CAST(concept_id AS STRING) AS id_path",
        ),
        root_id=F.min_by("root_id", "src"),
        id_path=F.concat_ws("/", F.min_by("id_path", "src"), "dst"),
    )
    drop_scratch_tables(links)
    return concepts.join(visited, "concept_id", "left").selectExpr(
        "concept_id", "root_id", "hops AS depth", "id_path"
    )


def replacement_chains(source: Source, link_type: str = SUPERSEDED_BY) -> DataFrame:
    """Follow each retired concept's smallest-id successor and label the chain 'resolved', 'dead_end' or 'cycle'.

    Uses pointer jumping: each iteration appends to every pending chain the chain of its current endpoint, doubling
    its length. If any pending chain can terminate, at least one does so in the next iteration, so once an
    iteration terminates none, all remaining chains lead into cycles.
    """
    concepts = source.concept.select("concept_id", is_valid().alias("valid")).distinct()
    links = skew_join(
        valid_links(source.concept_relationship, link_type),
        concepts,
        {"dst": "concept_id"},
    )
    successors = links.groupBy(F.col("src").alias("concept_id"))
    successors = successors.agg(
        F.min("dst").alias("successor"), F.min_by("valid", "dst").alias("arrived")
    )
    chains = concepts.where("NOT valid").join(successors, "concept_id", "left")
    chains = chains.selectExpr(
        "concept_id",
        "CASE WHEN successor IS NULL THEN 'dead_end' WHEN arrived THEN 'resolved' END AS status",
        "coalesce(successor, concept_id) AS final_id",
        "IF(successor IS NULL, 0, 1) AS hops",
    )
    is_pending = F.isnull("status")
    (chains, pending_count), prev_pending_count = (
        materialize_counted(chains, is_pending),
        None,
    )
    while pending_count not in (0, prev_pending_count):
        pending = chains.where(is_pending).selectExpr(
            "concept_id", "final_id AS at", "hops AS so_far"
        )
        extended = skew_join(pending, chains, {"at": "concept_id"})
        extended = extended.selectExpr(
            "concept_id", "status", "final_id", "so_far + hops AS hops"
        )
        prev_chains = chains
        prev_pending_count = pending_count
        chains, pending_count = materialize_counted(
            chains.where(~is_pending).unionByName(extended), is_pending
        )
        drop_scratch_tables(prev_chains)
    return union_all(
        [
            chains.where(~is_pending),
            chains.where(is_pending).selectExpr("concept_id", "'cycle' AS status"),
        ]
    )
