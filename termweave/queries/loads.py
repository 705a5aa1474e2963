"""Queries that run the graph load, rewrite, validation and clear jobs and report on their output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.naming import is_standard, format_labels
from termweave.model import EDGE_TABLES, HAS_ANCESTOR, NODE_KINDS
from termweave.operators.combining import union_with_table_name
from termweave.operators.graph import staging_view
from termweave.operators.grouping import count_table_rows
from termweave.operators.profiles import SAMPLE_CONCEPT_ID
from termweave.operators.statistics import degrees, count_nodes_by_label_combination
from termweave.plans.bulk import SKIPPED_EDGES
from termweave.plans.load import (
    clear_graph,
    optimize_graph_layout,
    load_graph,
    load_graph_as_of,
    load_source,
    quarantine_dropped_edges,
)
from termweave.plans.migration import Migration
from termweave.plans.validate import validate_graph
from termweave.queries import sql
from termweave.queries.exports import extracted_folder
from termweave.runtime.scratch import materialize, scratch_path
from termweave.schemas import GRAPH_SOURCES
from termweave.sources.csv_datasets import read_staging
from termweave.sources.graph_store import GraphStore, report_path
from termweave.sources.parquet import read_source


def graph_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract, load the graph, overwrite it with a second load, and return all stored nodes and edges."""
    staging_folder = extracted_folder(spark, folder)
    location = scratch_path(spark, "graph")
    load_graph(spark, staging_folder, location)
    graph = load_graph(spark, staging_folder, location)
    nodes = {
        table: graph[table].select(
            F.col(key).cast("string").alias("src"), format_labels().alias("tag")
        )
        for table, key in NODE_KINDS.values()
    }
    edges = {
        table: graph[table].selectExpr(
            "CAST(src AS STRING) AS src",
            "CAST(dst AS STRING) AS dst",
            "rel_type AS tag",
        )
        for table in EDGE_TABLES
    }
    return union_with_table_name({**edges, **nodes}, "graph_table")


GRAPH_FULL_RELOAD_SQL = f"""
WITH {sql.GRAPH}
SELECT graph_table, src::VARCHAR AS src, dst, rel_type AS tag FROM edges
UNION ALL SELECT graph_table, node_key, NULL, labels FROM nodes
"""

_REPORT_COUNTS_SCHEMA = """
    node_counts_by_label_combination MAP<STRING, BIGINT>,
    relationship_counts_by_type MAP<STRING, BIGINT>,
    sample_concept_verification STRUCT<
        relationships_summary: MAP<STRING, STRUCT<count: BIGINT>>, ancestors_summary: STRUCT<count: BIGINT>>
"""


def validation_report(
    spark: SparkSession, folder: str, sample_id: int = SAMPLE_CONCEPT_ID
) -> DataFrame:
    """Load and validate the graph, then read back and return the counts from the JSON report."""
    location = scratch_path(spark, "graph")
    load_source(read_source(spark, folder), location)
    validate_graph(spark, location, sample_id)
    sections = spark.read.json(
        report_path(location), _REPORT_COUNTS_SCHEMA, multiLine=True
    ).selectExpr(
        f"""stack(4,
            'nodes', node_counts_by_label_combination,
            'edges', relationship_counts_by_type,
            'sample_out', transform_values(sample_concept_verification.relationships_summary, (_, v) -> v.count),
            'sample_in', map('{HAS_ANCESTOR}', sample_concept_verification.ancestors_summary.count)
        ) AS (section, totals)"""
    )
    return sections.selectExpr("section", "explode(totals) AS (entry, total)").where(
        "total > 0"
    )


VALIDATION_REPORT_SQL = f"""
WITH {sql.GRAPH}
SELECT 'nodes' AS section, labels AS entry, count(*) AS total FROM nodes GROUP BY labels
UNION ALL SELECT 'edges', rel_type, count(*) FROM edges GROUP BY rel_type
UNION ALL SELECT 'sample_out', rel_type, count(*) FROM edges WHERE src = {SAMPLE_CONCEPT_ID} GROUP BY rel_type
UNION ALL SELECT 'sample_in', rel_type, count(*) FROM concept_edges
WHERE dst = {SAMPLE_CONCEPT_ID} AND rel_type = 'HAS_ANCESTOR' GROUP BY rel_type
"""


def graph_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Load the graph, run the lookup layout optimization twice, and return each concept with its out-degrees."""
    location = scratch_path(spark, "graph")
    load_source(read_source(spark, folder), location)
    optimize_graph_layout(spark, location)
    graph = optimize_graph_layout(spark, location)
    concepts = graph.concept_nodes.select(
        "concept_id", "concept_code", is_standard().alias("is_standard")
    )
    return concepts.join(
        degrees(graph).select("concept_id", "semantic_out", "ancestor_out"),
        "concept_id",
    )


GRAPH_LAYOUT_SQL = f"""
WITH {sql.GRAPH}
SELECT concept_id, concept_code, standard_concept IS NOT DISTINCT FROM 'S' AS is_standard,
       count(*) FILTER (family = 'semantic') AS semantic_out, count(*) FILTER (family = 'ancestor') AS ancestor_out
FROM concepts LEFT JOIN concept_edges ON src = concept_id GROUP BY ALL
"""


def graph_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clear the graph, returning each table's row count before and after clearing."""
    location = scratch_path(spark, "graph")
    before = materialize(
        count_table_rows(
            load_source(read_source(spark, folder), location), "graph_table"
        )
    )
    after = count_table_rows(clear_graph(spark, location), "graph_table")
    return before.toDF("graph_table", "rows_before").join(
        after.toDF("graph_table", "rows_after"), "graph_table"
    )


GRAPH_CLEAR_SQL = f"""
WITH {sql.GRAPH}, {sql.TABLE_COUNTS}
SELECT graph_table, row_count AS rows_before, 0::BIGINT AS rows_after FROM table_counts
"""


def online_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Run the online migration, stopping after the extract and resuming, and return row counts for each stage."""
    source = read_source(spark, folder, verify=True)
    migration = Migration(spark, scratch_path(spark, "migration"))
    migration.online(source, stop_after="extract")
    migration.online(source)
    stages = {
        "source": {table: source[table] for table in GRAPH_SOURCES},
        "staging": read_staging(spark, migration.staging_folder),
        "graph": GraphStore(spark, migration.location).read(),
    }
    return union_with_table_name(
        {
            stage: count_table_rows(tables, "dataset")
            for stage, tables in stages.items()
        },
        "stage",
    )


ONLINE_MIGRATION_SQL = f"""
WITH {sql.GRAPH}, {sql.TABLE_COUNTS}
SELECT 'graph' AS stage, graph_table AS dataset, row_count FROM table_counts
UNION ALL SELECT 'staging', 'concepts_optimized', count(*) FROM concepts
UNION ALL SELECT 'staging', 'domain', count(*) FROM concept_domain
UNION ALL SELECT 'staging', 'vocabulary', count(*) FROM vocabulary
UNION ALL SELECT 'staging', 'concept_relationship', count(*) FROM concept_relationship
UNION ALL SELECT 'staging', 'concept_ancestor', count(*) FROM concept_ancestor
""" + "".join(
    f"UNION ALL SELECT 'source', '{table}', count(*) FROM {table}\n"
    for table in GRAPH_SOURCES
)


def offline_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Run the offline migration and return counts of loaded nodes, loaded edges and skipped edges."""
    migration = Migration(spark, scratch_path(spark, "migration"))
    migration.offline(read_source(spark, folder, verify=True))
    store = GraphStore(spark, migration.location)
    graph = store.read()
    edges = union_with_table_name(
        {"loaded": graph.edges(), "skipped": store.tables.read(SKIPPED_EDGES)},
        "outcome",
    )
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("loaded", "skipped")
    ]
    sections = {
        "nodes": count_nodes_by_label_combination(graph).selectExpr(
            "labels AS entry", "node_count AS loaded", "0L AS skipped"
        ),
        "edges": edges.groupBy(F.col("rel_type").alias("entry")).agg(*outcome_counts),
    }
    return union_with_table_name(sections, "section")


OFFLINE_MIGRATION_SQL = f"""
WITH {sql.GRAPH}, records AS (
    SELECT 'IN_DOMAIN' AS entry, domain_id IN (SELECT domain_id FROM concept_domain) AS resolved FROM concepts
    UNION ALL SELECT 'FROM_VOCABULARY', vocabulary_id IN (SELECT vocabulary_id FROM vocabulary) FROM concepts
    UNION ALL SELECT {sql.REL_TYPE}, {sql.known("concept_id_1", "concept_id_2")} FROM concept_relationship
    UNION ALL SELECT 'HAS_ANCESTOR', {sql.known("ancestor_concept_id", "descendant_concept_id")}
    FROM concept_ancestor)
SELECT 'edges' AS section, entry, count(*) FILTER (resolved) AS loaded, count(*) FILTER (NOT resolved) AS skipped
FROM records GROUP BY entry
UNION ALL SELECT 'nodes', labels, count(*), 0 FROM nodes GROUP BY labels
"""


def graph_as_of(
    spark: SparkSession, folder: str, as_of_date: date = date(2020, 1, 1)
) -> DataFrame:
    """Load a point-in-time snapshot of the graph as of the given date and return its semantic edges."""
    graph = load_graph_as_of(
        read_source(spark, folder), as_of_date, scratch_path(spark, "graph")
    )
    return graph.semantic_edges.select(
        "src", "dst", "rel_type", "valid_start", "valid_end"
    )


GRAPH_AS_OF_SQL = f"""
WITH {sql.CONCEPT_EDGES},
in_force AS (SELECT concept_id FROM concept WHERE DATE '2020-01-01' BETWEEN valid_start_date AND valid_end_date)
SELECT src, dst, rel_type, valid_start, valid_end FROM concept_edges
WHERE DATE '2020-01-01' BETWEEN valid_start AND valid_end AND src IN (FROM in_force) AND dst IN (FROM in_force)
"""


def dropped_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the edges that a load would drop and return them with the rejection reason."""
    return quarantine_dropped_edges(
        staging_view(read_source(spark, folder)), scratch_path(spark, "quarantine")
    )


DROPPED_EDGES_SQL = f"""
WITH {sql.CONCEPTS},
placed AS (
    SELECT *, CASE WHEN domain_id NOT IN (SELECT domain_id FROM concept_domain) THEN 'unknown_domain'
                   WHEN vocabulary_id NOT IN (SELECT vocabulary_id FROM vocabulary) THEN 'unknown_vocabulary'
              END AS reason
    FROM concepts),
links AS (
    SELECT *, {sql.known("src")} AS has_src, {sql.known("dst")} AS has_dst FROM (
        SELECT 'semantic' AS family, concept_id_1 AS src, concept_id_2 AS dst, relationship_id
        FROM concept_relationship
        UNION ALL SELECT 'ancestor', descendant_concept_id, ancestor_concept_id, NULL FROM concept_ancestor))
SELECT family, src, dst::VARCHAR AS dst, relationship_id,
       CASE WHEN has_src THEN 'missing_dst' WHEN has_dst THEN 'missing_src' ELSE 'missing_both' END AS reason
FROM links WHERE NOT (has_src AND has_dst)
UNION ALL SELECT 'in_domain', concept_id, domain_id, NULL, reason FROM placed WHERE reason = 'unknown_domain'
UNION ALL SELECT 'from_vocabulary', concept_id, vocabulary_id, NULL, reason FROM placed WHERE reason IS NOT NULL
"""
