"""Queries for graph nodes, labels and edges, computed directly from the source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.naming import (
    EDGE_TYPE_STYLES,
    edge_type,
    format_labels,
    node_label,
)
from termweave.model import Graph
from termweave.operators.audits import build_spelling_map
from termweave.operators.combining import union_with_table_name
from termweave.operators.graph import graph_view
from termweave.queries import sql
from termweave.schemas import LIST_DELIMITER
from termweave.sources.parquet import read_source


def _build_graph_view(spark: SparkSession, folder: str) -> Graph:
    return graph_view(read_source(spark, folder))


def concept_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return Concept nodes with typed properties, formatting the synonym and label arrays as delimited strings."""
    nodes = _build_graph_view(spark, folder).concept_nodes
    synonym_count = F.size("synonyms").cast("long")
    return nodes.select(
        *nodes.drop("synonyms", "labels").columns,
        F.when(synonym_count > 0, F.array_join("synonyms", LIST_DELIMITER)).alias(
            "synonyms"
        ),
        synonym_count.alias("synonym_count"),
        format_labels().alias("labels"),
    )


CONCEPT_NODES_SQL = f"WITH {sql.GRAPH} SELECT * RENAME (concept_name AS name), {sql.LABELS} AS labels FROM staged"


def concept_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's labels: Concept, its domain label and, for standard concepts, Standard."""
    return _build_graph_view(spark, folder).concept_nodes.select(
        "concept_id", format_labels().alias("labels")
    )


CONCEPT_LABELS_SQL = (
    f"WITH {sql.CONCEPTS} SELECT concept_id, {sql.LABELS} AS labels FROM concepts"
)


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of all Concept, Domain and Vocabulary nodes."""
    return (
        _build_graph_view(spark, folder)
        .vertices()
        .withColumn("labels", format_labels())
    )


GRAPH_VERTICES_SQL = f"""
WITH {sql.GRAPH}
SELECT kind, node_key, name, concept_id, labels, vocabulary_reference, vocabulary_version
FROM nodes LEFT JOIN vocabulary ON kind = 'Vocabulary' AND node_key = vocabulary_id
"""


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the four edge families, with nulls for properties a family does not have."""
    return _build_graph_view(spark, folder).edges()


GRAPH_EDGES_SQL = f"""
WITH {sql.GRAPH}
SELECT src, dst_kind, dst, rel_type, valid_start, valid_end, invalid_reason, min_levels, max_levels FROM edges
"""


def in_domain_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return an edge from each concept to its domain, if the domain exists."""
    return _build_graph_view(spark, folder).in_domain_edges


IN_DOMAIN_EDGES_SQL = (
    f"WITH {sql.GRAPH} SELECT src, dst, rel_type FROM edges WHERE dst_kind = 'Domain'"
)


def from_vocabulary_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return an edge from each concept to its vocabulary, if both its domain and its vocabulary exist."""
    return _build_graph_view(spark, folder).from_vocabulary_edges


FROM_VOCABULARY_EDGES_SQL = f"WITH {sql.GRAPH} SELECT src, dst, rel_type FROM edges WHERE dst_kind = 'Vocabulary'"


def semantic_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return a typed edge for each relationship row where both concepts exist."""
    return _build_graph_view(spark, folder).semantic_edges.drop("relationship_id")


SEMANTIC_EDGES_SQL = f"""
WITH {sql.CONCEPT_EDGES}
SELECT src, dst, rel_type, valid_start, valid_end, invalid_reason FROM concept_edges WHERE family = 'semantic'
"""


def ancestor_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return a descendant-to-ancestor edge for each ancestor row where both concepts exist."""
    return _build_graph_view(spark, folder).ancestor_edges


ANCESTOR_EDGES_SQL = f"""
WITH {sql.CONCEPT_EDGES}
SELECT src, dst, rel_type, min_levels, max_levels FROM concept_edges WHERE family = 'ancestor'
"""


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw domain ID to its standardized label and report collisions."""
    return build_spelling_map(
        read_source(spark, folder).concept, "domain_id", node_label
    )


STANDARDIZE_LABELS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY standardized) AS spellings
FROM (SELECT domain_id AS raw, {sql.label("domain_id")} AS standardized, count(*) AS row_count
      FROM concept GROUP BY domain_id)
"""


def standardize_reltypes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw relationship ID to its edge type under each naming style and report collisions."""
    links = read_source(spark, folder).concept_relationship
    spelling_maps = {
        style: build_spelling_map(
            links, "relationship_id", partial(edge_type, style=style)
        )
        for style in EDGE_TYPE_STYLES
    }
    return union_with_table_name(spelling_maps, "style")


STANDARDIZE_RELTYPES_SQL = f"""
WITH spelled AS (SELECT relationship_id AS raw, count(*) AS row_count FROM concept_relationship GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY style, standardized) AS spellings
FROM (SELECT 'bulk' AS style, raw, {sql.edge_type("raw")} AS standardized, row_count FROM spelled
      UNION ALL SELECT 'online', raw, {sql.online_edge_type("raw")}, row_count FROM spelled)
"""
