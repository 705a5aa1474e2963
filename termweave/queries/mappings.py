"""Queries for code mapping and concept set expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import mappings
from termweave.operators.lookups import requested
from termweave.queries import sql
from termweave.schemas import RESOLVES_TO
from termweave.sources.parquet import read_source


def map_codes_to_standard(
    spark: SparkSession, folder: str, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Map each requested source code to its standard concepts, keeping unmapped and unknown codes."""
    source = read_source(spark, folder)
    codes = requested(source.concept_lookup, "vocabulary_id", "concept_code")
    return mappings.translate_codes(codes, source, link_type)


MAP_CODES_TO_STANDARD_SQL = f"""
WITH {sql.CONCEPTS}, {sql.MAPPINGS},
codes AS (
    SELECT vocabulary_id, concept_code, count(DISTINCT lookup_id) AS request_count FROM concept_lookup
    WHERE vocabulary_id IS NOT NULL AND concept_code IS NOT NULL GROUP BY ALL),
targets AS (
    SELECT DISTINCT bearer.vocabulary_id, bearer.concept_code, target_id, target.concept_name AS target_name,
                    target.domain_id AS target_domain_id
    FROM concepts bearer JOIN mappings USING (concept_id) JOIN concepts target ON target.concept_id = target_id)
SELECT vocabulary_id, concept_code, request_count,
       CASE WHEN target_id IS NOT NULL THEN 'mapped' WHEN borne THEN 'unmapped' ELSE 'unknown_code' END AS status,
       target_id, target_name, target_domain_id
FROM codes LEFT JOIN targets USING (vocabulary_id, concept_code)
LEFT JOIN (SELECT DISTINCT vocabulary_id, concept_code, true AS borne FROM concept) USING (vocabulary_id, concept_code)
"""


def mapping_coverage(
    spark: SparkSession, folder: str, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Compute the fraction of concepts that map to a standard concept, per vocabulary and domain."""
    return mappings.compute_mapping_coverage(read_source(spark, folder), link_type)


MAPPING_COVERAGE_SQL = f"""
WITH {sql.CONCEPTS}, {sql.MAPPINGS}
SELECT vocabulary_id, domain_id, count(*) AS concept_count,
       count(*) FILTER (standard_concept = 'S') AS standard_count, count(targets) AS mapped_count,
       count(*) FILTER (targets > 1) AS multi_mapped_count, count(targets) / count(*) AS coverage
FROM concepts LEFT JOIN (SELECT concept_id, count(*) AS targets FROM mappings GROUP BY ALL) USING (concept_id)
GROUP BY vocabulary_id, domain_id
"""


def vocabulary_crosswalk(
    spark: SparkSession,
    folder: str,
    from_vocabulary: str = "KDX9",
    to_vocabulary: str = "KDX10",
    link_type: str = RESOLVES_TO,
) -> DataFrame:
    """Build a crosswalk between two vocabularies by joining their codes on shared standard concepts."""
    return mappings.build_crosswalk(
        read_source(spark, folder), from_vocabulary, to_vocabulary, link_type
    )


VOCABULARY_CROSSWALK_SQL = f"""
WITH {sql.CONCEPTS}, {sql.MAPPINGS}, mapped AS (
    SELECT *, list_sort(list(target_id) OVER (PARTITION BY concept_id)) AS targets
    FROM concepts JOIN mappings USING (concept_id))
SELECT a.concept_id AS from_id, b.concept_id AS to_id, a.concept_code AS from_code, b.concept_code AS to_code,
       count(*) AS shared_targets, a.targets = b.targets AS same_targets
FROM mapped a JOIN mapped b USING (target_id)
WHERE a.vocabulary_id = 'KDX9' AND b.vocabulary_id = 'KDX10' GROUP BY ALL
"""


def concept_set_expansion(
    spark: SparkSession, folder: str, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Expand each requester's concept set with its descendants, then with the source concepts that map to either."""
    source = read_source(spark, folder)
    return mappings.expand_concept_sets(
        source.concept_lookup, "requester", source, link_type
    )


CONCEPT_SET_EXPANSION_SQL = f"""
WITH {sql.VALID_LINKS},
chosen AS (
    SELECT DISTINCT requester, concept_id FROM concept_lookup
    WHERE requester IS NOT NULL AND {sql.known("concept_id")}),
core AS (
    FROM chosen
    UNION SELECT requester, descendant_concept_id FROM chosen JOIN concept_ancestor ON ancestor_concept_id = concept_id
    WHERE {sql.known("descendant_concept_id")}),
sources AS (
    SELECT requester, src FROM core JOIN valid_links ON dst = concept_id AND relationship_id = 'Resolves to')
SELECT *, 'requested' AS origin FROM chosen
UNION ALL SELECT *, 'descendant' FROM (FROM core EXCEPT FROM chosen)
UNION ALL SELECT *, 'source' FROM (FROM sources EXCEPT FROM core)
"""
