"""Compute incremental graph updates from concept and link revisions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import edge_type
from termweave.model import Graph, Source
from termweave.operators import graph as build
from termweave.operators.combining import (
    filter_by_known_concepts,
    id_join,
    plain_join,
    skew_join,
    union_all,
)
from termweave.operators.staging import with_synonyms
from termweave.runtime.scratch import materialize_counted

REVISED_CONCEPTS = "revised_concepts"
REVISED_LINKS = "revised_links"

# The deleted subset of the revised concepts. A separate table is known to be small even when there are many upserts.
DELETED_CONCEPTS = "deleted_concepts"

_LINK = ["src", "dst", "relationship_id"]

# Tables whose rows each derive from a single concept, mapped to the column that holds its id.
_CONCEPT_KEY_COLUMNS = {
    "concept_nodes": "concept_id",
    "in_domain_edges": "src",
    "from_vocabulary_edges": "src",
}


@dataclass(frozen=True)
class GraphDelta:
    """The `keys` of revised concepts and links whose rows are removed, and the replacement rows `added` to each table.

    Tables unaffected by the revision have no entry.
    """

    keys: Mapping[str, DataFrame]
    added: Mapping[str, DataFrame]


def exclude_revised_rows(
    table: str,
    df: DataFrame,
    keys: Mapping[str, DataFrame],
    key_filter: Column | None = None,
) -> DataFrame:
    """Drop the rows of a graph table that are invalidated by `keys`, or only by the keys that match `key_filter`.

    No shuffle is needed as long as the keys are small enough to broadcast.
    """
    if REVISED_CONCEPTS in keys and table in _CONCEPT_KEY_COLUMNS:
        df = id_join(
            df,
            keys[REVISED_CONCEPTS],
            {_CONCEPT_KEY_COLUMNS[table]: "concept_id"},
            "anti",
            key_filter,
        )
    if REVISED_CONCEPTS in keys and table in ("semantic_edges", "ancestor_edges"):
        deleted_concepts = (
            keys[DELETED_CONCEPTS]
            if DELETED_CONCEPTS in keys
            else keys[REVISED_CONCEPTS].where("deleted")
        )
        for endpoint in ("src", "dst"):
            df = id_join(
                df, deleted_concepts, {endpoint: "concept_id"}, "anti", key_filter
            )
    if REVISED_LINKS in keys and table == "semantic_edges":
        df = plain_join(df, keys[REVISED_LINKS], _LINK, "anti", key_filter)
    return df


def filter_incident_edges(
    edges: DataFrame, concepts: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Return edges with an endpoint in `concepts` or a (`src`, `dst`) in `pairs`. Both must already be deduplicated."""
    joins_by_flag = {
        f"at_{endpoint}": (
            id_join,
            concepts.select("concept_id"),
            {endpoint: "concept_id"},
        )
        for endpoint in ("src", "dst")
    }
    if pairs is not None:
        joins_by_flag["between"] = skew_join, pairs, ["src", "dst"]
    flagged_edges = edges
    for flag, (join_fn, keys, on) in joins_by_flag.items():
        flagged_edges = join_fn(
            flagged_edges, keys.withColumn(flag, F.lit(True)), on, "left"
        )
    return flagged_edges.where(" OR ".join(joins_by_flag)).select(edges.columns)


def compute_graph_delta(
    graph: Graph,
    source: Source,
    concept_changes: DataFrame | None,
    link_changes: DataFrame,
    style: str = "bulk",
) -> GraphDelta:
    """Compute the delta that makes `graph` match a full reload, given at most one change per concept and per link.

    `source` holds the synonym, link and ancestor rows from before the changes. Orphaned rows are picked up when
    their missing concept is inserted, and the source's links are read only if there are such inserts.
    """
    rel_type = edge_type("relationship_id", style)
    keys = {REVISED_LINKS: build.build_semantic_candidates(link_changes).select(_LINK)}
    candidates = {
        "semantic_edges": build.build_semantic_candidates(
            link_changes.where("NOT deleted"), rel_type
        )
    }
    concept_ids, added = graph.concept_nodes.select("concept_id"), {}
    if concept_changes is not None:
        keys[REVISED_CONCEPTS] = concept_changes.select("concept_id", "deleted")
        upserts = concept_changes.where("NOT deleted")
        synonyms = filter_by_known_concepts(
            source.concept_synonym, upserts, ["concept_id"]
        )
        added = {
            "concept_nodes": build.concept_nodes(with_synonyms(upserts, synonyms)),
            "in_domain_edges": build.in_domain_edges(upserts, graph.domain_nodes),
            "from_vocabulary_edges": build.from_vocabulary_edges(
                upserts, graph.domain_nodes, graph.vocabulary_nodes
            ),
        }
        updated_ids = filter_by_known_concepts(concept_ids, upserts, ["concept_id"])
        inserted_ids, insert_count = materialize_counted(
            upserts.select("concept_id").join(updated_ids, "concept_id", "anti")
        )
        concept_ids = union_all(
            [
                exclude_revised_rows("concept_nodes", concept_ids, keys),
                upserts.select("concept_id"),
            ]
        )

        def filter_backfill_edges(edges: DataFrame) -> DataFrame:
            return (
                filter_incident_edges(edges, inserted_ids)
                if insert_count
                else edges.limit(0)
            )

        backfill_links = filter_backfill_edges(
            build.build_semantic_candidates(source.concept_relationship, rel_type)
        )
        candidates = {
            "semantic_edges": union_all(
                [
                    candidates["semantic_edges"],
                    exclude_revised_rows("semantic_edges", backfill_links, keys),
                ]
            ),
            "ancestor_edges": filter_backfill_edges(
                build.build_ancestor_candidates(source.concept_ancestor)
            ),
        }
    return GraphDelta(
        keys,
        added
        | {
            table: filter_by_known_concepts(edges, concept_ids)
            for table, edges in candidates.items()
        },
    )
