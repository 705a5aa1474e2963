"""Shared SQL fragments for the DuckDB versions of the queries."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from termweave.schemas import SCHEMAS
from termweave.sources.download import TABLE_FILES


def label(expr: str) -> str:
    """Return SQL that converts `expr` to a node label."""
    return f"array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_split_to_array({expr}, '[^A-Za-z0-9]+')], '')"


def edge_type(expr: str) -> str:
    """Return SQL that converts `expr` to an edge type using the bulk naming rule."""
    return f"upper(trim(regexp_replace({expr}, '[^A-Za-z0-9]+', '_', 'g'), '_'))"


def online_edge_type(expr: str) -> str:
    """Return SQL that converts `expr` to an edge type using the online naming rule."""
    return f"upper(regexp_replace({expr}, '[^A-Za-z0-9_]+', '_', 'g'))"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `expr`."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def plain_record(values: Iterable[str], separator: str = "','") -> str:
    """Return SQL that concatenates the values without quoting, rendering nulls as empty strings."""
    return (
        f"concat_ws({separator}, "
        + ", ".join(f"coalesce(({value})::VARCHAR, '')" for value in values)
        + ")"
    )


def quoted_record(values: Iterable[str]) -> str:
    """Return SQL that formats the values as a double-quoted CSV record, leaving nulls empty and unquoted."""
    return plain_record(
        f"""'"' || replace({value}::VARCHAR, '"', '""') || '"' """ for value in values
    )


def known(*id_columns: str) -> str:
    """Return a SQL predicate that checks that every id column references an existing concept."""
    return " AND ".join(
        f"{column} IN (SELECT concept_id FROM concept)" for column in id_columns
    )


REL_TYPE = edge_type("relationship_id")

LABELS = f"""array_to_string(list_sort(list_distinct(
    ['Concept', nullif({label("domain_id")}, ''), CASE WHEN standard_concept = 'S' THEN 'Standard' END])), ':')"""

CONCEPTS = "concepts AS (SELECT DISTINCT * FROM concept)"

STAGED_CONCEPTS = """staged AS (
    SELECT *, coalesce(len(string_split(synonyms, '|')), 0) AS synonym_count
    FROM concepts LEFT JOIN (
        SELECT concept_id, string_agg(concept_synonym_name, '|' ORDER BY concept_synonym_name) AS synonyms
        FROM concept_synonym GROUP BY concept_id) USING (concept_id))"""

NODES = f"""nodes AS (
    SELECT 'concept_nodes' AS graph_table, 'Concept' AS kind, concept_id::VARCHAR AS node_key,
           concept_name AS name, concept_id, {LABELS} AS labels
    FROM concepts
    UNION ALL SELECT 'domain_nodes', 'Domain', domain_id, domain_name, domain_concept_id, 'Domain'
    FROM concept_domain
    UNION ALL SELECT 'vocabulary_nodes', 'Vocabulary', vocabulary_id, vocabulary_name, vocabulary_concept_id,
                     'Vocabulary'
    FROM vocabulary)"""

CONCEPT_EDGES = f"""concept_edges AS (
    SELECT 'semantic' AS family, concept_id_1 AS src, concept_id_2 AS dst, {REL_TYPE} AS rel_type,
           valid_start_date AS valid_start, valid_end_date AS valid_end, invalid_reason, relationship_id
    FROM concept_relationship WHERE {known("concept_id_1", "concept_id_2")}
    UNION ALL BY NAME
    SELECT 'ancestor' AS family, descendant_concept_id AS src, ancestor_concept_id AS dst,
           'HAS_ANCESTOR' AS rel_type, min_levels_of_separation AS min_levels,
           max_levels_of_separation AS max_levels
    FROM concept_ancestor WHERE {known("descendant_concept_id", "ancestor_concept_id")})"""

EDGES = f"""{CONCEPT_EDGES}, edges AS (
    SELECT family || '_edges' AS graph_table, 'Concept' AS dst_kind, * REPLACE (dst::VARCHAR AS dst)
    FROM concept_edges
    UNION ALL BY NAME
    SELECT 'in_domain_edges' AS graph_table, 'Domain' AS dst_kind, concept_id AS src, domain_id AS dst,
           'IN_DOMAIN' AS rel_type
    FROM concepts JOIN concept_domain USING (domain_id)
    UNION ALL BY NAME
    SELECT 'from_vocabulary_edges' AS graph_table, 'Vocabulary' AS dst_kind, concept_id AS src,
           vocabulary_id AS dst, 'FROM_VOCABULARY' AS rel_type
    FROM concepts JOIN concept_domain USING (domain_id) JOIN vocabulary USING (vocabulary_id))"""

GRAPH = f"{CONCEPTS}, {STAGED_CONCEPTS}, {NODES}, {EDGES}"

TABLE_COUNTS = """table_counts AS (
    SELECT graph_table, count(present) AS row_count
    FROM unnest(['concept_nodes', 'domain_nodes', 'vocabulary_nodes', 'in_domain_edges',
                 'from_vocabulary_edges', 'semantic_edges', 'ancestor_edges']) AS names(graph_table)
    LEFT JOIN (SELECT graph_table, 1 AS present FROM nodes UNION ALL SELECT graph_table, 1 FROM edges)
        USING (graph_table)
    GROUP BY graph_table)"""

VALID_LINKS = f"""valid_links AS (
    SELECT DISTINCT concept_id_1 AS src, concept_id_2 AS dst, relationship_id FROM concept_relationship
    WHERE invalid_reason IS NULL AND {known("concept_id_1", "concept_id_2")})"""

MAPPINGS = f"""{VALID_LINKS}, mappings AS (
    SELECT src AS concept_id, dst AS target_id FROM valid_links
    WHERE relationship_id = 'Resolves to'
      AND dst IN (SELECT concept_id FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL))"""

MERGED_CONCEPTS = """merged_concepts AS (
    SELECT * EXCLUDE (released_at, change_kind) FROM (
        FROM (SELECT DISTINCT * FROM concept UNION ALL BY NAME FROM concept_revision)
        QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY released_at DESC, revision_id DESC) = 1)
    WHERE change_kind IS DISTINCT FROM 'delete')"""

MERGED_LINKS = """merged_links AS (
    FROM concept_relationship ANTI JOIN relationship_revision USING (concept_id_1, concept_id_2, relationship_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (released_at, change_kind) FROM (
        FROM relationship_revision
        QUALIFY row_number() OVER (PARTITION BY concept_id_1, concept_id_2, relationship_id
                                   ORDER BY released_at DESC, revision_id DESC) = 1)
    WHERE change_kind <> 'delete')"""


def with_latest_release(statement: str) -> str:
    """Return SQL that runs `statement` against the tables with all revisions applied."""
    return f"""
        WITH {MERGED_CONCEPTS}, {MERGED_LINKS} FROM (
            WITH concept AS (SELECT * EXCLUDE (revision_id) FROM merged_concepts),
                 concept_relationship AS (SELECT * EXCLUDE (revision_id) FROM merged_links)
            FROM ({statement}))"""


def _parsed_lines_sql(file_name: str) -> str:
    schema = SCHEMAS[TABLE_FILES[file_name]]
    parsers = {
        "string": "nullif({0}, '')",
        "bigint": "if(regexp_full_match({0}, '[0-9]{{1,18}}'), try_cast({0} AS BIGINT), NULL)",
        "int": "if(regexp_full_match({0}, '[0-9]{{1,9}}'), try_cast({0} AS INT), NULL)",
        "date": "if(regexp_full_match({0}, '[0-9]{{8}}') AND {0} >= '0001', try_strptime({0}, '%Y%m%d')::DATE, NULL)",
    }
    values = [
        parsers[field.dataType.simpleString()].format(f"fields[{pos}]")
        for pos, field in enumerate(schema, 1)
    ]
    null_checks = [
        f"{value} IS NULL" for value, field in zip(values, schema) if not field.nullable
    ]
    return f"""
        SELECT file_name, line_text, [{", ".join(f"{value}::VARCHAR" for value in values)}] AS stored,
               CASE WHEN len(fields) <> {len(schema)} THEN 'field_count'
                    WHEN {" OR ".join(null_checks) or "false"} THEN 'bad_value' ELSE 'loaded' END AS status
        FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM download_line)
        WHERE file_name = '{file_name}' AND line_text <> '' AND fields <> {schema.names}"""


PARSED_LINES = (
    f"parsed_lines AS ({' UNION ALL '.join(map(_parsed_lines_sql, TABLE_FILES))})"
)
