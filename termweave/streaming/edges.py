"""Streaming ingestion of graph edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.combining import (
    filter_by_known_concepts,
    skew_join,
    union_all,
    union_with_table_name,
)
from termweave.operators.graph import (
    build_ancestor_candidates,
    build_semantic_candidates,
    with_missing_endpoint_reason,
)
from termweave.operators.revisions import VERSION_COLUMNS, to_change_records
from termweave.runtime.scratch import materialize
from termweave.sources.graph_store import GraphStore
from termweave.sources.store import Changes, TableStore
from termweave.streaming.feeds import deduplicate_stream, start_store_stream

REJECTED_EDGES = "rejected_edges"
READY_LINKS = "ready_links"
WAITING_LINKS = "waiting_links"
_ARRIVED_CONCEPTS = "arrived_concepts"


def load_edges(
    relationships: DataFrame,
    ancestors: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the two streams to `semantic_edges` and `ancestor_edges`, which may belong to a stored graph.

    Rows with an endpoint missing from `concepts` are written to `REJECTED_EDGES` with the rejection reason.
    """
    # Compact first: pending refreshes would also mask the new edges of a concept that was deleted and re-created.
    GraphStore(store.spark, store.location).compact()
    edges_by_table = {
        "semantic_edges": build_semantic_candidates(relationships),
        "ancestor_edges": build_ancestor_candidates(ancestors),
    }

    def build_changes(batch_df: DataFrame) -> Changes:
        # Validation reads the batch twice, so materialize it to derive the edge types only once.
        validated_df = materialize(
            with_missing_endpoint_reason(materialize(batch_df, store.spark), concepts)
        )
        valid_edges_by_table = {
            table: validated_df.where(
                f"reason IS NULL AND graph_table = '{table}'"
            ).select(edges_df.columns)
            for table, edges_df in edges_by_table.items()
        }
        return Changes(
            append={
                **valid_edges_by_table,
                REJECTED_EDGES: validated_df.where("reason IS NOT NULL"),
            }
        )

    return start_store_stream(
        store,
        "edges",
        union_with_table_name(edges_by_table, "graph_table"),
        build_changes,
        interval,
    )


def buffer_links_until_ready(
    link_revisions: DataFrame,
    concept_revisions: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new link to `READY_LINKS` once both endpoints exist, buffering it in `WAITING_LINKS` until then.

    An endpoint exists if it is in the loaded `concepts` or has arrived in `concept_revisions`. Deletes are
    ignored. A link may wait indefinitely, so the buffer is a table rather than stream-stream join state.
    """
    links_df = deduplicate_stream(
        to_change_records(link_revisions).where("NOT deleted").drop("deleted"),
        "revision_id",
    )
    links_df = links_df.withColumnsRenamed(
        {"concept_id_1": "src", "concept_id_2": "dst"}
    )
    concept_arrivals_df = (
        to_change_records(concept_revisions)
        .where("NOT deleted")
        .select("concept_id", "released_at")
    )
    loaded_ids_df = concepts.select("concept_id")

    def build_changes(batch_df: DataFrame) -> Changes:
        batch_df = materialize(batch_df, store.spark)
        first_seen_df = (
            batch_df.dropna(subset="concept_id")
            .groupBy("concept_id")
            .agg(F.min("released_at").alias("since"))
        )
        new_concepts_df = first_seen_df.join(loaded_ids_df, "concept_id", "anti")
        arrived_concepts_df = store.read(
            _ARRIVED_CONCEPTS, default=loaded_ids_df.limit(0)
        )
        known_ids_df = union_all(
            df.select("concept_id")
            for df in (loaded_ids_df, arrived_concepts_df, batch_df)
        )
        new_links_df = batch_df.dropna(subset="revision_id").select(links_df.columns)
        candidates_df = new_links_df.unionByName(
            store.read(WAITING_LINKS, default=new_links_df.limit(0))
        )
        endpoints_df = candidates_df.selectExpr(
            "stack(2, src, dst) AS concept_id"
        ).distinct()
        validated_df = materialize(
            with_missing_endpoint_reason(
                candidates_df,
                filter_by_known_concepts(known_ids_df, endpoints_df, ["concept_id"]),
            )
        )
        return Changes(
            append={
                _ARRIVED_CONCEPTS: new_concepts_df,
                READY_LINKS: validated_df.where("reason IS NULL").drop("reason"),
            },
            replace={
                WAITING_LINKS: validated_df.where("reason IS NOT NULL").drop("reason")
            },
        )

    return start_store_stream(
        store,
        "pending_links",
        union_all([links_df, concept_arrivals_df]),
        build_changes,
        interval,
    )


def get_link_readiness(store: TableStore) -> DataFrame:
    """Return each link's `ready_at`, based on release times, and its `status`.

    The status is 'immediate', 'waited', or 'orphan' if an endpoint is still missing. `ready_at` is computed at
    read time because a late-arriving revision can show that a concept existed earlier.
    """
    ready_df, waiting_df, arrived_concepts_df = map(
        store.snapshot().get, (READY_LINKS, WAITING_LINKS, _ARRIVED_CONCEPTS)
    )
    for endpoint in ("src", "dst"):
        first_seen_df = arrived_concepts_df.groupBy("concept_id").agg(
            F.min("since").alias(f"{endpoint}_since")
        )
        ready_df = skew_join(ready_df, first_seen_df, {endpoint: "concept_id"}, "left")
    ready_df = ready_df.select(
        *VERSION_COLUMNS,
        "src",
        "dst",
        F.greatest("released_at", "src_since", "dst_since").alias("ready_at"),
    )
    return union_all([ready_df, waiting_df]).selectExpr(
        "revision_id",
        "src AS concept_id_1",
        "dst AS concept_id_2",
        """CASE WHEN ready_at IS NULL THEN 'orphan'
                WHEN ready_at = released_at THEN 'immediate' ELSE 'waited' END AS status""",
        "ready_at",
    )
