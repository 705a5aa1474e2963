"""Lookup queries for the requests in `concept_lookup`, and profile queries over all concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.naming import format_labels
from termweave.model import Graph, Source
from termweave.operators import lookups, profiles
from termweave.operators.combining import filter_by_known_concepts
from termweave.operators.graph import graph_view, graph_view_from_concepts
from termweave.operators.grouping import with_group_aggregates
from termweave.operators.search import get_concept_texts, search_terms
from termweave.queries import sql
from termweave.runtime.scratch import materialize
from termweave.schemas import LIST_DELIMITER
from termweave.sources.parquet import read_source


def _open(spark: SparkSession, folder: str) -> tuple[Source, Graph]:
    # Skip endpoint validation: every traversal below already joins both edge endpoints to their nodes.
    source = read_source(spark, folder)
    return source, graph_view(source, check_ends=False)


def _concepts_requested_by_id(source: Source) -> DataFrame:
    return filter_by_known_concepts(
        source.concept_lookup.select("concept_id").distinct(),
        source.concept,
        ["concept_id"],
    )


def _request_counts_sql(column: str) -> str:
    return f"(SELECT {column}, count(DISTINCT lookup_id) AS request_count FROM concept_lookup GROUP BY {column})"


def concept_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, labels and synonym count of each concept requested by id."""
    source = read_source(spark, folder)
    matches = lookups.find_concepts_by_id(
        profiles.summarize_source_concepts(source),
        lookups.requested(source.concept_lookup, "concept_id"),
    )
    return matches.select(
        "concept_id",
        "request_count",
        "name",
        format_labels().alias("labels"),
        "synonym_count",
    )


CONCEPT_BY_ID_SQL = f"""
WITH {sql.GRAPH}
SELECT concept_id, request_count, concept_name AS name, {sql.LABELS} AS labels, synonym_count
FROM staged JOIN {_request_counts_sql("concept_id")} USING (concept_id)
"""


def concept_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concepts whose name exactly matches a requested name."""
    source, graph = _open(spark, folder)
    matches = lookups.find_concepts_by_name(
        graph.concept_nodes, lookups.requested(source.concept_lookup, "concept_name")
    )
    return matches.select(
        "concept_id",
        "name",
        "domain_id",
        "vocabulary_id",
        "concept_code",
        "standard_concept",
        "request_count",
    )


CONCEPT_BY_NAME_SQL = f"""
WITH {sql.CONCEPTS}
SELECT concept_id, concept_name AS name, domain_id, vocabulary_id, concept_code, standard_concept, request_count
FROM concepts JOIN {_request_counts_sql("concept_name")} USING (concept_name)
"""


def concept_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concepts that match a requested code in any vocabulary, with the match count per code."""
    source, graph = _open(spark, folder)
    matches = lookups.find_concepts_by_code(
        graph.concept_nodes, lookups.requested(source.concept_lookup, "concept_code")
    )
    matches = matches.select(
        "concept_id", "concept_code", "vocabulary_id", "name", "request_count"
    )
    return with_group_aggregates(matches, ["concept_code"], match_count=F.count("*"))


CONCEPT_BY_CODE_SQL = f"""
WITH {sql.CONCEPTS}
SELECT concept_id, concept_code, vocabulary_id, concept_name AS name, request_count,
       count(*) OVER (PARTITION BY concept_code) AS match_count
FROM concepts JOIN {_request_counts_sql("concept_code")} USING (concept_code)
"""


def nodes_by_label(
    spark: SparkSession, folder: str, label: str = "Standard"
) -> DataFrame:
    """Return all nodes with the given label."""
    _, graph = _open(spark, folder)
    return lookups.find_nodes_by_label(graph, label).select(
        "kind", "node_key", "name", format_labels().alias("labels")
    )


NODES_BY_LABEL_SQL = f"""
WITH {sql.GRAPH}
SELECT kind, node_key, name, labels FROM nodes WHERE list_contains(string_split(labels, ':'), 'Standard')
"""


def out_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outgoing edges of each concept requested by id, with their destination nodes of any kind."""
    source, graph = _open(spark, folder)
    return lookups.out_neighbors(graph, _concepts_requested_by_id(source))


OUT_NEIGHBORS_SQL = f"""
WITH {sql.GRAPH}
SELECT src AS concept_id, rel_type, kind AS neighbor_kind, nodes.concept_id::VARCHAR AS neighbor_id,
       name AS neighbor_name
FROM edges JOIN nodes ON kind = dst_kind AND node_key = dst
WHERE src IN (SELECT concept_id FROM concept_lookup)
"""


def descendants_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descendants of each concept requested by id, or one row with null descendant columns if none exist."""
    source, graph = _open(spark, folder)
    return lookups.descendants(graph, _concepts_requested_by_id(source))


DESCENDANTS_OF_SQL = f"""
WITH {sql.GRAPH}
SELECT seed.concept_id, src AS descendant_id, below.concept_name AS descendant_name
FROM concepts seed
LEFT JOIN concept_edges ON dst = seed.concept_id AND rel_type = 'HAS_ANCESTOR'
LEFT JOIN concepts below ON below.concept_id = src
WHERE seed.concept_id IN (SELECT concept_id FROM concept_lookup)
"""


def ancestors_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ancestors of each concept requested by name."""
    source, graph = _open(spark, folder)
    names = source.concept_lookup.select("concept_name").distinct()
    return lookups.ancestors(
        graph, lookups.find_concepts_by_name(graph.concept_nodes, names)
    )


ANCESTORS_OF_SQL = f"""
WITH {sql.GRAPH}
SELECT src AS concept_id, seed.concept_name AS name, dst AS ancestor_id, above.concept_name AS ancestor_name,
       above.domain_id AS ancestor_domain_id, min_levels
FROM concept_edges JOIN concepts seed ON seed.concept_id = src JOIN concepts above ON above.concept_id = dst
WHERE rel_type = 'HAS_ANCESTOR' AND seed.concept_name IN (SELECT concept_name FROM concept_lookup)
"""


def relationships_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge count and first three neighbor names per concept and outgoing edge type."""
    source, graph = _open(spark, folder)
    concepts = materialize(
        graph.concept_nodes.select("concept_id", "name", "domain_id", "vocabulary_id")
    )
    return profiles.relationships_summary(
        graph_view_from_concepts(source, concepts)
    ).select(
        "concept_id",
        "rel_type",
        F.col("count").alias("edge_count"),
        F.array_join("sample_neighbors", LIST_DELIMITER).alias("sample_neighbors"),
    )


RELATIONSHIPS_SUMMARY_SQL = f"""
WITH {sql.GRAPH}
SELECT src AS concept_id, rel_type, count(*) AS edge_count, array_to_string(min(name, 3), '|') AS sample_neighbors
FROM edges JOIN nodes ON kind = dst_kind AND node_key = dst GROUP BY src, rel_type
"""


def ancestors_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's incoming HAS_ANCESTOR edge count and the first five names of those edges' source nodes."""
    source, graph = _open(spark, folder)
    return profiles.ancestors_summary(
        graph, source.distinct_concepts.select("concept_id")
    ).select(
        "concept_id",
        F.col("count").alias("ancestor_count"),
        F.array_join("sample_ancestors", LIST_DELIMITER).alias("sample_ancestors"),
    )


_INCOMING_CTE = """incoming AS (
    SELECT seed.concept_id, count(src) AS ancestor_count,
           coalesce(array_to_string(min(below.concept_name, 5), '|'), '') AS sample_ancestors
    FROM concepts seed
    LEFT JOIN concept_edges ON dst = seed.concept_id AND rel_type = 'HAS_ANCESTOR'
    LEFT JOIN concepts below ON below.concept_id = src
    GROUP BY seed.concept_id)"""
ANCESTORS_SUMMARY_SQL = f"WITH {sql.GRAPH}, {_INCOMING_CTE} FROM incoming"


def concept_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's validation profile: labels, synonym count, edge counts by type and hierarchy summary."""
    counts_expr = "transform(map_entries(relationships_summary), entry -> concat(entry.key, '=', entry.value.count))"
    return profiles.build_source_profiles(
        read_source(spark, folder), neighbor_names=0
    ).select(
        "concept_id",
        "name",
        format_labels().alias("labels"),
        "synonym_count",
        F.array_join(F.expr(counts_expr), ",").alias("relationships"),
        F.col("ancestors_summary.count").alias("ancestor_count"),
        F.array_join("ancestors_summary.sample_ancestors", LIST_DELIMITER).alias(
            "sample_ancestors"
        ),
    )


CONCEPT_PROFILE_SQL = f"""
WITH {sql.GRAPH}, {_INCOMING_CTE}, outgoing AS (
    SELECT src AS concept_id, string_agg(rel_type || '=' || edge_count, ',' ORDER BY rel_type) AS counts
    FROM (SELECT src, rel_type, count(*) AS edge_count FROM edges GROUP BY ALL) GROUP BY src)
SELECT concept_id, concept_name AS name, {sql.LABELS} AS labels, synonym_count,
       coalesce(counts, '') AS relationships, ancestor_count, sample_ancestors
FROM staged JOIN incoming USING (concept_id) LEFT JOIN outgoing USING (concept_id)
"""


def term_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five concepts whose name or synonym contains all words of each query, fewest extra words first."""
    source = read_source(spark, folder)
    queries = (
        source.concept_lookup.selectExpr("concept_name AS query_text")
        .dropna()
        .distinct()
    )
    return search_terms(queries, get_concept_texts(source))


TERM_SEARCH_SQL = f"""
WITH texts AS (
    SELECT concept_id, concept_name AS text FROM concept
    UNION SELECT concept_id, concept_synonym_name FROM concept_synonym WHERE {sql.known("concept_id")}
    UNION SELECT NULL, concept_name FROM concept_lookup),
words AS (
    SELECT concept_id, text, len(list) AS size, unnest(list) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all({sql.ascii_lower("text")}, '[a-z0-9]+')) AS list FROM texts)),
matches AS (
    SELECT asked.text AS query_text, term.concept_id, (term.size - asked.size)::INT AS extra
    FROM words asked JOIN words term USING (word)
    WHERE asked.concept_id IS NULL AND term.concept_id IS NOT NULL
    GROUP BY asked.text, asked.size, term.concept_id, term.text, term.size HAVING count(*) = asked.size)
SELECT query_text, (row_number() OVER (PARTITION BY query_text ORDER BY min(extra), concept_id))::INT AS place,
       concept_id, min(extra) AS extra_words
FROM matches GROUP BY query_text, concept_id QUALIFY place <= 5
"""
