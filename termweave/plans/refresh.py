"""Incrementally refresh the stored graph from later releases, without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Graph, Source
from termweave.operators.combining import is_safely_broadcastable, skew_join
from termweave.operators.comparisons import summarize_edge_changes
from termweave.operators.grouping import latest_per_key
from termweave.operators.refresh import compute_graph_delta, filter_incident_edges
from termweave.operators.revisions import (
    VERSION_COLUMNS,
    apply_changes,
    to_change_records,
)
from termweave.runtime.parallel import run_in_parallel
from termweave.runtime.scratch import materialize_counted, short_lived_tables
from termweave.schemas import LINK_KEY, InputError
from termweave.sources.graph_store import GraphStore

# Side tables that log every revision applied since the last full load.
_CONCEPTS = "applied_concept_revisions"
_LINKS = "applied_link_revisions"
_KEYS = {_CONCEPTS: ("concept_id",), _LINKS: LINK_KEY}


def apply_revisions(
    source: Source,
    concept_revisions: DataFrame,
    link_revisions: DataFrame,
    store: GraphStore,
) -> Graph:
    """Apply revisions in a single commit to the graph that was loaded from `source`, and return the graph.

    Revisions may be batched arbitrarily and arrive out of order; stale or already applied ones are ignored. The
    graph keeps its edge type style and its layout. A graph imported from bulk files lacks the raw link names
    that revisions are keyed on, so it raises `InputError`.
    """
    graph = store.read()
    if not store.has_link_names:
        raise InputError(
            f"The graph at {store.tables.location} was imported from bulk files; load it to refresh it"
        )
    incoming = {
        _CONCEPTS: to_change_records(concept_revisions),
        _LINKS: to_change_records(link_revisions),
    }
    applied = {
        log_table: store.tables.read(log_table, default=changes.limit(0))
        for log_table, changes in incoming.items()
    }

    def find_new_changes(log_table: str) -> tuple[DataFrame, int]:
        candidates = skew_join(
            applied[log_table], incoming[log_table], _KEYS[log_table], "semi"
        ).withColumn("applied", F.lit(True))
        candidates = candidates.unionByName(
            incoming[log_table].withColumn("applied", F.lit(False))
        )
        latest = latest_per_key(
            candidates, _KEYS[log_table], [*VERSION_COLUMNS, "applied"]
        )
        return materialize_counted(latest.where("NOT applied").drop("applied"))

    with short_lived_tables():
        (concept_changes, concept_count), (link_changes, link_count) = run_in_parallel(
            store.tables.spark, incoming, find_new_changes
        ).values()
        if concept_count or link_count:
            prior_link_changes = latest_per_key(
                applied[_LINKS], LINK_KEY, VERSION_COLUMNS
            )
            source = source.replace(
                concept_relationship=apply_changes(
                    source.concept_relationship, prior_link_changes, LINK_KEY
                )
            )
            delta = compute_graph_delta(
                graph,
                source,
                concept_changes if concept_count else None,
                link_changes,
                store.style,
            )
            store.revise(delta, {_CONCEPTS: concept_changes, _LINKS: link_changes})
    return store.read()


def refresh_graph(
    source: Source,
    concept_revisions: DataFrame,
    link_revisions: DataFrame,
    location: str,
) -> DataFrame:
    """Run `apply_revisions` on the graph at `location` and return a summary of changes per edge type.

    The summary is evaluated lazily and must be read before the graph is modified again.
    """
    store = GraphStore(concept_revisions.sparkSession, location)
    before = store.read()
    after = apply_revisions(source, concept_revisions, link_revisions, store)
    if not (
        is_safely_broadcastable(concept_revisions)
        and is_safely_broadcastable(link_revisions)
    ):
        # Filtering to affected edges could take three shuffles, two of them skewed by hubs. A full diff takes one.
        return summarize_edge_changes(
            before.semantic_edges, before.semantic_edges, after.semantic_edges
        )
    concept_ids = concept_revisions.select("concept_id").distinct()
    link_pairs = link_revisions.selectExpr(
        "concept_id_1 AS src", "concept_id_2 AS dst"
    ).distinct()
    affected_edges = (
        filter_incident_edges(graph.semantic_edges, concept_ids, link_pairs)
        for graph in (before, after)
    )
    return summarize_edge_changes(before.semantic_edges, *affected_edges)
