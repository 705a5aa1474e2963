"""Finding nodes, and going one hop from them.

A lookup takes either one value, which is pushed down to the scan, or a table of values, which is joined.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import NODE_KINDS, Graph
from termweave.operators.combining import (
    listing_join,
    prefilter_by_keys,
    node_join,
    skew_join,
    union_all,
)


def requested(lookups: DataFrame, *columns: str) -> DataFrame:
    """The distinct non-null values that lookups ask for, each with its `request_count`."""
    given = lookups.dropna(subset=list(columns))
    return given.groupBy(*columns).agg(
        F.count_distinct("lookup_id").alias("request_count")
    )


def _filter_by_column(
    concepts: DataFrame, column: str, wanted: int | str | DataFrame
) -> DataFrame:
    if isinstance(wanted, DataFrame):
        return skew_join(concepts, wanted, {column: wanted.columns[0]})
    return concepts.where(F.col(column) == wanted)


def find_concepts_by_id(concept_nodes: DataFrame, wanted: int | DataFrame) -> DataFrame:
    """The concepts with an id. A table holds distinct ids in its first column; its others are passed on."""
    return _filter_by_column(concept_nodes, "concept_id", wanted)


def find_concepts_by_name(
    concept_nodes: DataFrame, wanted: str | DataFrame
) -> DataFrame:
    """The concepts that bear a name exactly. Names are not unique."""
    return _filter_by_column(concept_nodes, "name", wanted)


def find_concepts_by_code(
    concept_nodes: DataFrame, wanted: str | DataFrame
) -> DataFrame:
    """The concepts that bear a code exactly, in any vocabulary."""
    return _filter_by_column(concept_nodes, "concept_code", wanted)


def find_nodes_by_label(graph: Graph, label: str) -> DataFrame:
    """The vertices that carry `label`. A stored graph in the lookup layout has an index for Standard."""
    narrowed = graph.replace(concept_nodes=graph.concepts_labelled(label))
    return narrowed.vertices().where(F.array_contains("labels", label))


def _resolve_seed_nodes(graph: Graph, concepts: int | DataFrame) -> DataFrame:
    return (
        concepts
        if isinstance(concepts, DataFrame)
        else find_concepts_by_id(graph.concept_nodes, concepts)
    )


def _prefilter_edges(
    edges: DataFrame, end: str, concepts: int | DataFrame
) -> DataFrame:
    """For a single id, only the edges with it at `end`, by a filter that reaches their scan."""
    return (
        edges
        if isinstance(concepts, DataFrame)
        else edges.where(F.col(end) == concepts)
    )


def _filter_edges_by_seeds(
    graph: Graph, edges: DataFrame, end: str, concepts: int | DataFrame | None
) -> DataFrame:
    if concepts is None:
        return edges
    return skew_join(
        _prefilter_edges(edges, end, concepts),
        _resolve_seed_nodes(graph, concepts),
        {end: "concept_id"},
        "semi",
    )


def _join_neighbor_nodes(
    edges: DataFrame, nodes: DataFrame, key: str, concepts: int | DataFrame | None
) -> DataFrame:
    """Join edges to the nodes at their far end. For a single id, only its neighbours' nodes are read."""
    if concepts is None:
        return node_join(edges.select("src", "dst", "rel_type"), nodes, key)
    return skew_join(
        edges,
        prefilter_by_keys(nodes, key, edges) if isinstance(concepts, int) else nodes,
        key,
    )


def out_neighbors(graph: Graph, concepts: int | DataFrame | None = None) -> DataFrame:
    """One row per edge that leaves a concept, one of a table of `concepts` or any id, with the node it leads to.

    `neighbor_id` is that node's concept id, which domains and vocabularies have too, or else its own key.
    """
    edges = {
        "Concept": graph.concept_edges(),
        "Domain": graph.in_domain_edges,
        "Vocabulary": graph.from_vocabulary_edges,
    }

    def hop(kind: str) -> DataFrame:
        table, key = NODE_KINDS[kind]
        nodes = graph[table].selectExpr(
            f"{key} AS dst", "concept_id AS neighbor_concept_id", "name"
        )
        leaving = _filter_edges_by_seeds(graph, edges[kind], "src", concepts)
        join = (
            partial(_join_neighbor_nodes, concepts=concepts)
            if kind == "Concept"
            else listing_join
        )
        return join(leaving, nodes, "dst").selectExpr(
            "src AS concept_id",
            "rel_type",
            f"'{kind}' AS neighbor_kind",
            "coalesce(CAST(neighbor_concept_id AS STRING), CAST(dst AS STRING)) AS neighbor_id",
            "name AS neighbor_name",
        )

    return union_all(map(hop, edges))


def find_descendant_edges(
    graph: Graph, concepts: int | DataFrame | None = None
) -> DataFrame:
    """One row per HAS_ANCESTOR edge that arrives at `concepts`, as in `out_neighbors`, with where it comes from."""
    arriving = _filter_edges_by_seeds(graph, graph.hierarchy_edges(), "dst", concepts)
    named = _join_neighbor_nodes(
        arriving,
        graph.concept_nodes.selectExpr("concept_id AS src", "name"),
        "src",
        concepts,
    )
    return named.selectExpr(
        "dst AS concept_id", "src AS descendant_id", "name AS descendant_name"
    )


def descendants(graph: Graph, concepts: int | DataFrame) -> DataFrame:
    """`descendant_edges`, and a row with nulls for each concept that has none."""
    found = find_descendant_edges(graph, concepts)
    seeds = _resolve_seed_nodes(graph, concepts).select("concept_id")
    # An outer join from the concepts could not be split at the root of the hierarchy.
    return union_all(
        [found, seeds.join(found.select("concept_id").distinct(), "concept_id", "anti")]
    )


def ancestors(graph: Graph, concepts: int | DataFrame) -> DataFrame:
    """One row per HAS_ANCESTOR edge that leaves a concept, or one of a table of them, with where it leads."""
    edges = _prefilter_edges(graph.hierarchy_edges(), "src", concepts)
    edges = edges.selectExpr("src AS concept_id", "dst AS ancestor_id", "min_levels")
    above = graph.concept_nodes.selectExpr(
        "concept_id AS ancestor_id",
        "name AS ancestor_name",
        "domain_id AS ancestor_domain_id",
    )
    leaving = skew_join(
        edges,
        _resolve_seed_nodes(graph, concepts).select("concept_id", "name"),
        "concept_id",
    )
    named = _join_neighbor_nodes(leaving, above, "ancestor_id", concepts)
    return named.select("concept_id", "name", *above.columns, "min_levels")
