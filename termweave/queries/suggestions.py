"""Curation queries: fuzzy name matching and predictions from models trained on the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.learning.domains import predict_domains
from termweave.learning.embeddings import embed_concepts
from termweave.learning.link_types import predict_link_types
from termweave.learning.mapping_suggestions import suggest_mappings
from termweave.learning.missing_links import suggest_missing_links
from termweave.operators.fuzzy import find_closest_concepts
from termweave.operators.near_duplicates import find_near_duplicates
from termweave.queries import sql
from termweave.sources.parquet import read_source


def near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find concept name pairs with a trigram Jaccard similarity of at least 0.8, as merge or mapping candidates."""
    return find_near_duplicates(read_source(spark, folder).concept, "concept_name")


NEAR_DUPLICATE_NAMES_SQL = """
WITH names AS (
    SELECT DISTINCT lower(trim(regexp_replace(concept_name, '[^A-Za-z0-9]+', ' ', 'g'))) AS name FROM concept),
grams AS (
    SELECT name, len(list) AS size, unnest(list) AS gram
    FROM (SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS list FROM names))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
"""


def fuzzy_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Find the closest concept within an edit distance of two for each requested name that has no exact match."""
    source = read_source(spark, folder)
    requested_df = source.concept_lookup.select("concept_name").dropna().distinct()
    unmatched_df = requested_df.join(
        source.concept.select("concept_name").distinct(), "concept_name", "anti"
    )
    return find_closest_concepts(unmatched_df.toDF("query_text"), source.concept)


# DuckDB computes edit distance over bytes, so each pair's characters are first re-encoded as single bytes.
FUZZY_NAME_LOOKUP_SQL = f"""
WITH asked AS (
    SELECT query_text, string_split({sql.ascii_lower("query_text")}, '') AS q
    FROM (SELECT concept_name AS query_text FROM concept_lookup EXCEPT SELECT concept_name FROM concept)),
names AS (
    SELECT DISTINCT concept_id, concept_name AS name, string_split({sql.ascii_lower("concept_name")}, '') AS n
    FROM concept),
compared AS (
    SELECT *, list_distinct(q || n) AS alphabet FROM asked JOIN names ON len(n) BETWEEN len(q) - 2 AND len(q) + 2
    WHERE levenshtein(lower(query_text), lower(name)) <= 8)
SELECT query_text, concept_id, name,
       levenshtein(coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN q IF c <> ''], ''), ''),
                   coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN n IF c <> ''], ''), ''))::INT
           AS distance
FROM compared WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY distance, concept_id) = 1
"""


def predict_concept_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a domain for every concept, training on the names of concepts with a known domain."""
    source = read_source(spark, folder)
    return predict_domains(source.distinct_concepts, source.concept_domain)


def suggest_standard_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three standard concepts per source concept, based on text features and existing mappings."""
    return suggest_mappings(read_source(spark, folder))


def predict_relationship_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a known relationship type for every link, based on the kinds of concepts each type connects."""
    return predict_link_types(read_source(spark, folder))


def predict_missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing links using rules mined from the graph, ranked per concept."""
    return suggest_missing_links(read_source(spark, folder))


def concept_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an embedding per concept from its links and ancestors, for similarity search and as model features."""
    return embed_concepts(read_source(spark, folder))
