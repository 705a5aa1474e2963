"""Data quality checks to run before a load or bulk import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import audits, import_checks
from termweave.operators.bulk import build_bulk_datasets
from termweave.operators.graph import staging_view
from termweave.queries import sql
from termweave.schemas import SCHEMAS
from termweave.sources.parquet import read_source

_LARGE_TABLES = (
    "concept",
    "concept_synonym",
    "concept_relationship",
    "concept_ancestor",
)


def source_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a missing concept, domain, vocabulary, class or relationship type."""
    return audits.find_foreign_key_violations(read_source(spark, folder))


SOURCE_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
               count(*) AS row_count
        FROM {table} WHERE {column} NOT IN (SELECT {key} FROM {target}) GROUP BY {column}"""
    for (target, key), referencing_columns in audits.FOREIGN_KEYS.items()
    for table, columns in referencing_columns.items()
    for column in columns
)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the large source tables, including values with CSV quoting or encoding risks."""
    source = read_source(spark, folder)
    return audits.profile_columns({table: source[table] for table in _LARGE_TABLES})


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                count(*) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count,
                count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
                count(*) FILTER (regexp_matches(v, '[,"\n\r]')) AS needs_quoting,
                count(*) FILTER (regexp_matches(v, '[^\x00-\x7f]')) AS non_ascii
         FROM (SELECT {column}::VARCHAR AS v FROM {table})"""
    for table in _LARGE_TABLES
    for column in SCHEMAS[table].names
)


def validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count concepts and links with inconsistent validity dates and flags."""
    return audits.count_validity_issues(read_source(spark, folder))


VALIDITY_AUDIT_SQL = f"""
WITH {sql.CONCEPTS}, checked AS (
    SELECT 'concept' AS table_name, vocabulary_id AS group_id, valid_start_date, valid_end_date, invalid_reason,
           if(invalid_reason IS NOT NULL AND standard_concept = 'S', 'invalid_standard', NULL) AS own_issue
    FROM concepts
    UNION ALL
    SELECT 'concept_relationship', relationship_id, valid_start_date, valid_end_date, invalid_reason,
           if(invalid_reason IS NULL
              AND concept_id_2 IN (SELECT concept_id FROM concept WHERE concept.invalid_reason IS NOT NULL),
              'valid_to_invalid', NULL)
    FROM (SELECT DISTINCT * FROM concept_relationship)),
issues AS (
    SELECT table_name, group_id, unnest([
        own_issue,
        if(valid_end_date < valid_start_date, 'ends_before_start', NULL),
        if(invalid_reason IS NOT NULL AND valid_end_date >= '2099-12-31', 'invalid_but_open', NULL),
        if(invalid_reason IS NULL AND valid_end_date < '2099-12-31', 'ended_without_reason', NULL)]) AS issue
    FROM checked)
SELECT *, count(*) AS row_count FROM issues WHERE issue IS NOT NULL GROUP BY ALL
"""


def parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the parallel edges a load would create, distinguishing exact duplicates from conflicting versions."""
    return audits.find_parallel_edges(read_source(spark, folder))


PARALLEL_EDGES_SQL = f"""
SELECT concept_id_1 AS src, concept_id_2 AS dst, {sql.REL_TYPE} AS rel_type, count(*) AS edge_count,
       count(DISTINCT relationship_id) AS spellings,
       count(DISTINCT (valid_start_date, valid_end_date, invalid_reason)) AS versions
FROM concept_relationship WHERE {sql.known("concept_id_1", "concept_id_2")} GROUP BY ALL HAVING count(*) > 1
"""


def missing_reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid links that can only be traversed one way because their declared reverse is missing or invalid."""
    source = read_source(spark, folder)
    return audits.find_missing_reverse_links(
        source.concept_relationship, source.relationship_type
    )


MISSING_REVERSE_EDGES_SQL = """
WITH links AS (SELECT DISTINCT * EXCLUDE (valid_start_date, valid_end_date) FROM concept_relationship)
SELECT link.concept_id_1, link.concept_id_2, link.relationship_id, reverse_relationship_id,
       if(count(back.relationship_id) = 0, 'absent', 'withdrawn') AS problem
FROM links link JOIN relationship_type USING (relationship_id)
LEFT JOIN links back ON back.concept_id_1 = link.concept_id_2 AND back.concept_id_2 = link.concept_id_1
                    AND back.relationship_id = reverse_relationship_id
WHERE link.invalid_reason IS NULL
GROUP BY ALL HAVING count(back.relationship_id) FILTER (back.invalid_reason IS NULL) = 0
"""


def synonym_split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find concepts whose synonym list in the graph has duplicates or is split on an embedded delimiter."""
    return audits.find_malformed_synonym_lists(read_source(spark, folder))


SYNONYM_SPLIT_AUDIT_SQL = f"""
SELECT concept_id, source_count, len(pieces) AS list_count, len([p FOR p IN pieces IF p = '']) AS empty_pieces,
       len(list_distinct(pieces)) AS distinct_pieces
FROM (SELECT concept_id, count(*) AS source_count, string_split(string_agg(concept_synonym_name, '|'), '|') AS pieces
      FROM concept_synonym WHERE {sql.known("concept_id")} GROUP BY concept_id)
WHERE list_count > source_count OR list_count > distinct_pieces
"""


def ambiguous_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find names and synonyms that match multiple concepts after normalizing ASCII case and whitespace."""
    return audits.find_ambiguous_terms(read_source(spark, folder))


AMBIGUOUS_TERMS_SQL = rf"""
WITH {sql.CONCEPTS}, terms AS (
    SELECT DISTINCT concept_id, trim(regexp_replace({sql.ascii_lower("text")}, '[ \t\n\r]+', ' ', 'g'), ' ') AS term
    FROM (SELECT concept_id, concept_name AS text FROM concept
          UNION SELECT concept_id, concept_synonym_name FROM concept_synonym))
SELECT term, count(*) AS concept_count, count(*) FILTER (standard_concept = 'S') AS standard_count,
       count(DISTINCT domain_id) AS domain_count, min(concept_id) AS first_concept_id
FROM terms JOIN concepts USING (concept_id) WHERE term <> '' GROUP BY term HAVING count(*) > 1
"""


def load_path_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare edge counts per type between the bulk files and an online load, which uses its own naming rule."""
    return import_checks.compare_load_paths(staging_view(read_source(spark, folder)))


LOAD_PATH_PARITY_SQL = f"""
WITH {sql.CONCEPTS},
placed AS (SELECT *, domain_id IN (SELECT domain_id FROM concept_domain) AS in_domain FROM concepts),
candidates AS (
    SELECT 'IN_DOMAIN' AS bulk, 'IN_DOMAIN' AS online, in_domain AS kept FROM placed
    UNION ALL SELECT 'FROM_VOCABULARY', 'FROM_VOCABULARY',
                     in_domain AND vocabulary_id IN (SELECT vocabulary_id FROM vocabulary) FROM placed
    UNION ALL SELECT 'HAS_ANCESTOR', 'HAS_ANCESTOR', {sql.known("ancestor_concept_id", "descendant_concept_id")}
    FROM concept_ancestor
    UNION ALL SELECT {sql.REL_TYPE}, {sql.online_edge_type("relationship_id")},
                     {sql.known("concept_id_1", "concept_id_2")} FROM concept_relationship)
SELECT rel_type, coalesce(online_edges, 0) AS online_edges, coalesce(bulk_edges, 0) AS bulk_edges,
       coalesce(common_edges, 0) AS common_edges
FROM (SELECT online AS rel_type, count(*) AS online_edges FROM candidates WHERE kept GROUP BY ALL)
FULL JOIN (SELECT bulk AS rel_type, count(*) AS bulk_edges, count(*) FILTER (kept AND online = bulk) AS common_edges
           FROM candidates GROUP BY bulk) USING (rel_type)
"""


def bulk_import_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bulk records that an importer with a single shared ID space would reject, by dataset and reason."""
    return import_checks.count_shared_id_space_errors(
        build_bulk_datasets(staging_view(read_source(spark, folder)))
    )


BULK_IMPORT_PREFLIGHT_SQL = f"""
WITH {sql.CONCEPTS},
node_records AS (
    SELECT 'nodes_concept' AS dataset, concept_id::VARCHAR AS id, domain_id AS named FROM concepts
    UNION ALL SELECT 'nodes_domain', domain_id, NULL FROM concept_domain
    UNION ALL SELECT 'nodes_vocabulary', vocabulary_id, NULL FROM vocabulary),
edge_records AS (
    SELECT 'rels_semantic' AS dataset, concept_id_1 AS src, concept_id_2::VARCHAR AS dst, relationship_id AS named
    FROM concept_relationship
    UNION ALL SELECT 'rels_ancestor', descendant_concept_id, ancestor_concept_id::VARCHAR, NULL FROM concept_ancestor
    UNION ALL SELECT 'rels_in_domain', concept_id, domain_id, NULL FROM concepts
    UNION ALL SELECT 'rels_from_vocabulary', concept_id, vocabulary_id, NULL FROM concepts),
holders AS (SELECT id, count(*) AS nodes FROM node_records GROUP BY id),
problems AS (
    SELECT dataset, unnest([if(nodes > 1, 'duplicate_id', NULL),
                            if(NOT regexp_matches(named, '[A-Za-z0-9]'), 'empty_label', NULL)]) AS problem
    FROM node_records JOIN holders USING (id)
    UNION ALL
    SELECT dataset, unnest([if(NOT regexp_matches(named, '[A-Za-z0-9]'), 'empty_type', NULL),
                            if(a.id IS NULL OR b.id IS NULL, 'missing_end', NULL),
                            if(a.nodes > 1 OR b.nodes > 1, 'ambiguous_end', NULL)])
    FROM edge_records LEFT JOIN holders a ON a.id = src::VARCHAR LEFT JOIN holders b ON b.id = dst)
SELECT *, count(*) AS record_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""
