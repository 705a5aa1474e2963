"""Queries over later releases: revision merges, incremental graph refresh, diffs and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.model import GRAPH_TABLES
from termweave.operators import revisions
from termweave.operators.combining import union_with_table_name
from termweave.operators.comparisons import find_mapping_changes
from termweave.operators.profiles import SAMPLE_CONCEPT_ID
from termweave.plans.derive import write_concept_history
from termweave.plans.load import load_source
from termweave.plans.lookup import run_lookup
from termweave.plans.merge import merge_concepts, merge_relationships
from termweave.plans.refresh import apply_revisions, refresh_graph
from termweave.plans.validate import reconcile_graph
from termweave.queries import sql
from termweave.runtime.scratch import materialize, scratch_path
from termweave.schemas import CONCEPT, RESOLVES_TO
from termweave.sources.graph_store import GraphStore
from termweave.sources.parquet import read_source

_PROPERTIES = CONCEPT.names[1:]


def merge_concept_revisions(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Write the concept table, merge all revisions into it in arrival order, and return the result."""
    source = read_source(spark, folder)
    revision_batches = revisions.split_revision_batches(
        source.concept_revision, num_batches
    )
    return merge_concepts(
        source.concept, revision_batches, scratch_path(spark, "merged")
    )


MERGE_CONCEPT_REVISIONS_SQL = f"WITH {sql.MERGED_CONCEPTS} FROM merged_concepts"


def merge_relationship_revisions(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Write the relationship table, merge all revisions into it in arrival order, and return the result."""
    source = read_source(spark, folder)
    revision_batches = revisions.split_revision_batches(
        source.relationship_revision, num_batches
    )
    return merge_relationships(
        source.concept_relationship, revision_batches, scratch_path(spark, "merged")
    )


MERGE_RELATIONSHIP_REVISIONS_SQL = f"WITH {sql.MERGED_LINKS} FROM merged_links"


def graph_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the graph, apply all revisions incrementally, and report the changes per edge type."""
    source = read_source(spark, folder)
    location = scratch_path(spark, "graph")
    load_source(source, location)
    return refresh_graph(
        source, source.concept_revision, source.relationship_revision, location
    )


GRAPH_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.CONCEPT_EDGES}, {sql.MERGED_CONCEPTS}, {sql.MERGED_LINKS},
ids AS (SELECT concept_id FROM merged_concepts),
pairs AS (
    SELECT rel_type, src, dst, count(*) FILTER (is_old) AS old_edges, count(*) FILTER (NOT is_old) AS new_edges
    FROM (SELECT rel_type, src, dst, true AS is_old FROM concept_edges WHERE family = 'semantic'
          UNION ALL SELECT {sql.REL_TYPE}, concept_id_1, concept_id_2, false FROM merged_links
          WHERE concept_id_1 IN (FROM ids) AND concept_id_2 IN (FROM ids))
    GROUP BY ALL)
SELECT rel_type, sum(old_edges)::BIGINT AS edges_before, sum(new_edges)::BIGINT AS edges_after,
       count(*) FILTER (old_edges = 0) AS pairs_added, count(*) FILTER (new_edges = 0) AS pairs_removed
FROM pairs GROUP BY rel_type
"""


def indexed_graph_lifecycle(
    spark: SparkSession,
    folder: str,
    concept_id: int = SAMPLE_CONCEPT_ID,
    code: str = "00001",
) -> DataFrame:
    """Load the graph with the lookup layout and run one lookup of each type before and after a refresh."""
    source = read_source(spark, folder)
    location = scratch_path(spark, "graph")
    requests = {
        "id": concept_id,
        "code": code,
        "standard": None,
        "out": concept_id,
        "in": concept_id,
    }

    def run_all_lookups() -> DataFrame:
        results = {
            request: run_lookup(spark, location, request, value)
            for request, value in requests.items()
        }
        return union_with_table_name(results, "request")

    load_source(source, location, lookup_layout=True)
    initial_results = materialize(run_all_lookups())
    apply_revisions(
        source,
        source.concept_revision,
        source.relationship_revision,
        GraphStore(spark, location),
    )
    return union_with_table_name(
        {"loaded": initial_results, "refreshed": run_all_lookups()}, "phase"
    )


_LOOKUP_RESULTS_QUERY = f"""
WITH {sql.GRAPH}, hits AS (
    SELECT 'id' AS request, {SAMPLE_CONCEPT_ID}::BIGINT AS concept_id, NULL::VARCHAR AS rel_type
    UNION ALL SELECT 'code', concept_id, NULL FROM concepts WHERE concept_code = '00001'
    UNION ALL SELECT 'standard', concept_id, NULL FROM concepts
    WHERE standard_concept = 'S' OR {sql.label("domain_id")} = 'Standard'
    UNION ALL SELECT 'out', dst, rel_type FROM concept_edges WHERE src = {SAMPLE_CONCEPT_ID}
    UNION ALL SELECT 'in', src, rel_type FROM concept_edges
    WHERE dst = {SAMPLE_CONCEPT_ID} AND rel_type = 'HAS_ANCESTOR')
SELECT request, concept_id, concept_name AS name, rel_type FROM hits JOIN concepts USING (concept_id)
"""
INDEXED_GRAPH_LIFECYCLE_SQL = f"""
SELECT 'loaded' AS phase, * FROM ({_LOOKUP_RESULTS_QUERY}) UNION ALL SELECT 'refreshed', * FROM ({sql.with_latest_release(_LOOKUP_RESULTS_QUERY)})
"""


def graph_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Load the graph and count each table's matching, missing and unexpected rows against the latest release."""
    source = read_source(spark, folder)
    location = scratch_path(spark, "graph")
    load_source(source, location)
    latest_release = revisions.build_latest_release(source)
    # Materialize the revised tables because reconciliation reads them several times.
    revised_tables = {
        table: materialize(latest_release[table])
        for table in ("concept", "concept_relationship")
    }
    return reconcile_graph(latest_release.replace(**revised_tables), location)


_GRAPH_ROWS_QUERY = f"""
    WITH {sql.GRAPH}
    SELECT 'concept_nodes' AS graph_table, {sql.quoted_record([*CONCEPT.names, "synonyms"])} AS content FROM staged
    UNION ALL SELECT graph_table, node_key FROM nodes WHERE kind <> 'Concept'
    UNION ALL SELECT graph_table, edges::VARCHAR FROM edges"""
GRAPH_STALENESS_SQL = f"""
WITH stored AS ({_GRAPH_ROWS_QUERY}), newest AS ({sql.with_latest_release(_GRAPH_ROWS_QUERY)}),
verdicts AS (
    SELECT graph_table, 'matching' AS verdict FROM (FROM stored INTERSECT ALL FROM newest)
    UNION ALL SELECT graph_table, 'missing' FROM (FROM newest EXCEPT ALL FROM stored)
    UNION ALL SELECT graph_table, 'unexpected' FROM (FROM stored EXCEPT ALL FROM newest))
SELECT graph_table, count(*) FILTER (verdict = 'matching') AS matching,
       count(*) FILTER (verdict = 'missing') AS missing, count(*) FILTER (verdict = 'unexpected') AS unexpected
FROM unnest({list(GRAPH_TABLES)}) AS names(graph_table) LEFT JOIN verdicts USING (graph_table) GROUP BY graph_table
"""


def mapping_drift(
    spark: SparkSession, folder: str, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Return the standard concept mappings added or removed in the latest release, with the cause of each change.

    Data that was mapped with the loaded release must be updated to reflect these changes.
    """
    source = read_source(spark, folder)
    return find_mapping_changes(
        source, revisions.build_latest_release(source), link_type
    )


_MAPPING_FACTS_QUERY = f"""
    WITH {sql.MAPPINGS}
    SELECT 'link' AS fact, concept_id, target_id FROM mappings
    UNION SELECT 'concept', concept_id, NULL FROM concept
    UNION SELECT 'target', concept_id, NULL FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL"""
MAPPING_DRIFT_SQL = f"""
WITH loaded AS ({_MAPPING_FACTS_QUERY}), newest AS ({sql.with_latest_release(_MAPPING_FACTS_QUERY)}),
changes AS (
    SELECT *, 'gained' AS change FROM (FROM newest EXCEPT FROM loaded)
    UNION ALL SELECT *, 'lost' FROM (FROM loaded EXCEPT FROM newest))
SELECT concept_id, target_id, change,
       CASE WHEN concept_id IN (SELECT concept_id FROM changes WHERE fact = 'concept') THEN 'concept'
            WHEN target_id IN (SELECT concept_id FROM changes WHERE fact = 'target') THEN 'target'
            ELSE 'link' END AS cause
FROM changes WHERE fact = 'link'
"""


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concepts added, removed or changed between the loaded release and the latest release."""
    source = read_source(spark, folder)
    return revisions.compute_release_diff(source.concept, source.concept_revision)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in _PROPERTIES
)
RELEASE_DIFF_SQL = f"""
WITH {sql.CONCEPTS}, {sql.MERGED_CONCEPTS}
SELECT concept_id,
       CASE WHEN a.concept_id IS NULL THEN 'added' WHEN b.concept_id IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       if(difference = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
       a.concept_name AS old_name, b.concept_name AS new_name
FROM concepts a FULL JOIN merged_concepts b USING (concept_id) WHERE changed_columns IS DISTINCT FROM ''
"""


def concept_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 table with every concept version and its publication period."""
    return write_concept_history(
        read_source(spark, folder), scratch_path(spark, "history")
    )


CONCEPT_HISTORY_SQL = f"""
WITH {sql.CONCEPTS},
states AS (
    SELECT *, if(change_kind = 'delete', NULL, {sql.quoted_record(_PROPERTIES)}) AS state
    FROM (FROM concepts UNION ALL BY NAME FROM concept_revision)
    QUALIFY row_number() OVER (PARTITION BY concept_id, released_at ORDER BY revision_id DESC) = 1),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY concept_id ORDER BY released_at NULLS FIRST)),
periods AS (
    SELECT *, lead(released_at) OVER (PARTITION BY concept_id ORDER BY released_at NULLS FIRST) AS published_to
    FROM changes)
SELECT concept_id, (row_number() OVER (PARTITION BY concept_id ORDER BY released_at NULLS FIRST))::INT AS version_no,
       released_at AS published_from, published_to, {", ".join(_PROPERTIES)}
FROM periods WHERE state IS NOT NULL
"""


def lookup_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each lookup by id to the concept version that was current at request time (as-of join)."""
    source = read_source(spark, folder)
    return revisions.resolve_lookups_as_of(
        source.concept_lookup, source.concept, source.concept_revision
    )


LOOKUP_AS_OF_REQUEST_SQL = f"""
WITH {sql.CONCEPTS}, states AS (FROM concepts UNION BY NAME FROM concept_revision)
SELECT lookup_id, asked.concept_id,
       CASE WHEN states.concept_id IS NULL THEN 'unknown' WHEN change_kind = 'delete' THEN 'deleted' ELSE 'found' END
           AS status,
       revision_id, if(status = 'found', states.concept_name, NULL) AS name,
       if(status = 'found', standard_concept, NULL) AS standard_concept,
       if(status = 'found', invalid_reason, NULL) AS invalid_reason
FROM concept_lookup asked
LEFT JOIN states ON states.concept_id = asked.concept_id AND coalesce(released_at, '-infinity') <= requested_at
WHERE asked.concept_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY released_at DESC, revision_id DESC) = 1
"""
