"""Queries that run a streaming job until all available input is processed, then read the result from its store.

Pass the `location` of an earlier run to resume from its checkpoint and process only the files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.naming import format_labels
from termweave.operators.combining import union_with_table_name
from termweave.operators.statistics import count_edges_by_type
from termweave.plans.load import load_source
from termweave.queries import sql
from termweave.runtime.scratch import scratch_path
from termweave.schemas import LIST_DELIMITER
from termweave.sources.graph_store import GraphStore
from termweave.sources.parquet import read_source
from termweave.sources.store import TableStore
from termweave.streaming import download, edges, lookups, nodes, refresh
from termweave.streaming.feeds import read_table_stream


def _open_store(spark: SparkSession, location: str | None) -> TableStore:
    return TableStore(spark, location or scratch_path(spark, "stream"))


def stream_download_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream raw download lines into typed tables and a quarantine table, and count them by file and status."""
    store = _open_store(spark, location)
    download.ingest_lines(
        read_table_stream(spark, folder, "download_line"), store
    ).awaitTermination()
    return download.count_ingested_lines(store)


STREAM_DOWNLOAD_INGEST_SQL = f"""
WITH {sql.PARSED_LINES} SELECT file_name, status, count(*) AS line_count FROM parsed_lines GROUP BY ALL
"""


def stream_edge_load(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream the relationship and ancestor rows into their edge tables, and return the stored edges."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    streams = (
        read_table_stream(spark, folder, table)
        for table in ("concept_relationship", "concept_ancestor")
    )
    edges.load_edges(*streams, concepts, store).awaitTermination()
    edges_by_family = {
        family: store.read(f"{family}_edges").select("src", "dst", "rel_type")
        for family in ("semantic", "ancestor")
    }
    return union_with_table_name(edges_by_family, "family")


STREAM_EDGE_LOAD_SQL = (
    f"WITH {sql.CONCEPT_EDGES} SELECT family, src, dst, rel_type FROM concept_edges"
)


def stream_pending_edges(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stream new links and concepts, buffer each link until both endpoints exist, and return when it became ready."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    streams = (
        read_table_stream(spark, folder, table)
        for table in ("relationship_revision", "concept_revision")
    )
    edges.buffer_links_until_ready(*streams, concepts, store).awaitTermination()
    return edges.get_link_readiness(store)


STREAM_PENDING_EDGES_SQL = """
WITH existing AS (
    SELECT concept_id, min(since) AS since
    FROM (SELECT concept_id, released_at AS since FROM concept_revision WHERE change_kind <> 'delete'
          UNION ALL SELECT concept_id, TIMESTAMP '-infinity' FROM concept)
    GROUP BY concept_id),
links AS (
    SELECT DISTINCT revision_id, concept_id_1, concept_id_2, released_at,
           if(a.since IS NULL OR b.since IS NULL, NULL, greatest(released_at, a.since, b.since)) AS ready_at
    FROM relationship_revision
    LEFT JOIN existing a ON a.concept_id = concept_id_1 LEFT JOIN existing b ON b.concept_id = concept_id_2
    WHERE change_kind <> 'delete')
SELECT revision_id, concept_id_1, concept_id_2,
       CASE WHEN ready_at IS NULL THEN 'orphan' WHEN ready_at = released_at THEN 'immediate' ELSE 'waited' END
           AS status,
       ready_at
FROM links
"""


def stream_node_counts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Aggregate the concept stream into node counts per label combination, and return the stored counts."""
    store = _open_store(spark, location)
    nodes.count_nodes(
        read_table_stream(spark, folder, "concept"), store
    ).awaitTermination()
    return store.read(nodes.NODE_COUNTS)


STREAM_NODE_COUNTS_SQL = f"""
WITH {sql.GRAPH} SELECT labels, count(*) AS node_count FROM nodes WHERE kind = 'Concept' GROUP BY labels
"""


def stream_concept_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the concept revision stream into the node table, and return the current, non-deleted nodes."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    nodes.upsert_nodes(
        read_table_stream(spark, folder, "concept_revision"), concepts, store
    ).awaitTermination()
    current = nodes.current_nodes(store).read()
    return current.select(
        "concept_id",
        "name",
        format_labels().alias("labels"),
        "invalid_reason",
        "revision_id",
    )


STREAM_CONCEPT_UPSERT_SQL = f"""
WITH {sql.MERGED_CONCEPTS}
SELECT concept_id, concept_name AS name, {sql.LABELS} AS labels, invalid_reason, revision_id FROM merged_concepts
"""


def stream_graph_refresh(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the concept and relationship revision streams to a stored graph, then count its edges by type."""
    store = _open_store(spark, location)
    source = read_source(spark, folder)
    if not store.snapshot():
        load_source(source, store.location)
    streams = (
        read_table_stream(spark, folder, table)
        for table in ("concept_revision", "relationship_revision")
    )
    refresh.follow_revisions(*streams, source, store).awaitTermination()
    return count_edges_by_type(GraphStore(spark, store.location).read())


STREAM_GRAPH_REFRESH_SQL = sql.with_latest_release(
    f"WITH {sql.GRAPH} SELECT rel_type, count(*) AS edge_count FROM edges GROUP BY rel_type"
)


def stream_synonym_fold(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Aggregate the synonym stream into a sorted list per concept, and return the lists as delimited strings."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    nodes.aggregate_synonyms(
        read_table_stream(spark, folder, "concept_synonym"), concepts, store
    ).awaitTermination()
    synonym_lists = nodes.current_synonyms(store).read()
    return synonym_lists.select(
        "concept_id",
        F.array_join("names", LIST_DELIMITER).alias("synonyms"),
        F.size("names").cast("long").alias("synonym_rows"),
    )


STREAM_SYNONYM_FOLD_SQL = f"""
SELECT concept_id, string_agg(concept_synonym_name, '|' ORDER BY concept_synonym_name) AS synonyms,
       count(*) AS synonym_rows
FROM concept_synonym WHERE {sql.known("concept_id")} GROUP BY concept_id
"""


def stream_lookup_resolution(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Resolve the lookup stream against the loaded concepts, and return one stored result per lookup."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    lookups.resolve_lookups(
        read_table_stream(spark, folder, "concept_lookup"), concepts, store
    ).awaitTermination()
    return store.read(lookups.LOOKUP_ANSWERS)


STREAM_LOOKUP_RESOLUTION_SQL = f"""
WITH {sql.CONCEPTS},
asked AS (
    SELECT DISTINCT *, CASE WHEN concept_id IS NOT NULL THEN 'id' WHEN concept_code IS NOT NULL THEN 'code'
                            WHEN concept_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
    FROM concept_lookup),
matches AS (
    SELECT lookup_id, concept_id AS id FROM asked JOIN concepts USING (concept_id)
    UNION ALL SELECT lookup_id, concepts.concept_id FROM asked JOIN concepts USING (concept_code)
    WHERE matched_by = 'code' AND coalesce(asked.vocabulary_id = concepts.vocabulary_id, true)
    UNION ALL SELECT lookup_id, concepts.concept_id FROM asked JOIN concepts USING (concept_name)
    WHERE matched_by = 'name')
SELECT lookup_id, matched_by, count(id) AS match_count, min(id) AS matched_id
FROM asked LEFT JOIN matches USING (lookup_id) GROUP BY ALL
"""


def stream_daily_lookup_misses(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Aggregate the lookup stream into daily counts of unmatched codes, which indicate when to reload the graph."""
    store = _open_store(spark, location)
    concepts = read_source(spark, folder).concept
    lookups.count_daily_misses(
        read_table_stream(spark, folder, "concept_lookup"), concepts, store
    ).awaitTermination()
    return store.read(lookups.DAILY_MISSES)


STREAM_DAILY_LOOKUP_MISSES_SQL = """
SELECT requested_at::DATE AS request_day, vocabulary_id, count(*) AS lookup_count,
       count(*) - count(borne) AS miss_count
FROM (SELECT DISTINCT * FROM concept_lookup WHERE vocabulary_id IS NOT NULL AND concept_code IS NOT NULL)
LEFT JOIN (SELECT DISTINCT vocabulary_id, concept_code, true AS borne FROM concept) USING (vocabulary_id, concept_code)
GROUP BY ALL
"""
