"""Queries that build and export the staging and bulk import datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.records import plain_record, quoted_record
from termweave.operators.bulk import build_bulk_datasets, parse_bulk_records
from termweave.operators.combining import union_all, union_with_table_name
from termweave.operators.graph import staging_view
from termweave.operators.import_checks import summarize_id_columns
from termweave.operators.staging import cast_to_strings, stage
from termweave.plans.bulk import export_bulk, export_vocabularies
from termweave.plans.extract import extract
from termweave.queries import sql
from termweave.runtime.scratch import scratch_path
from termweave.schemas import RESOLVES_TO, SCHEMAS, STAGING_COLUMNS
from termweave.sources.csv_datasets import read_bulk, read_staging, write_bulk
from termweave.sources.parquet import read_source


def extracted_folder(spark: SparkSession, folder: str) -> str:
    """Run the extract job into a new scratch folder and return its path."""
    staging_folder = scratch_path(spark, "staging")
    extract(read_source(spark, folder, verify=True), staging_folder)
    return staging_folder


def extract_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract job, then read back and return all records from the five staging datasets."""
    staging = read_staging(spark, extracted_folder(spark, folder))
    records = {
        name: df.select(quoted_record(df.columns).alias("record"))
        for name, df in staging.items()
    }
    return union_with_table_name(records, "dataset")


_STAGING_SOURCE_TABLES = {"concepts_optimized": "staged", "domain": "concept_domain"}
EXTRACT_TO_STAGING_SQL = f"WITH {sql.GRAPH} " + " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {sql.quoted_record(columns)} AS record FROM {_STAGING_SOURCE_TABLES.get(name, name)}"
    for name, columns in STAGING_COLUMNS.items()
)


def extract_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged concepts as strings, with each concept's synonyms concatenated into one column."""
    return cast_to_strings(stage(read_source(spark, folder)).concepts_optimized)


EXTRACT_CONCEPTS_SQL = (
    f"WITH {sql.GRAPH} SELECT COLUMNS(* EXCLUDE (synonym_count))::VARCHAR FROM staged"
)


def extract_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged relationships as strings."""
    return cast_to_strings(stage(read_source(spark, folder)).concept_relationship)


EXTRACT_RELATIONSHIPS_SQL = "SELECT COLUMNS(*)::VARCHAR FROM concept_relationship"


def extract_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged ancestor rows as strings, with the descendant column first."""
    return cast_to_strings(stage(read_source(spark, folder)).concept_ancestor)


EXTRACT_ANCESTORS_SQL = f"""
SELECT COLUMNS(*)::VARCHAR FROM (SELECT {", ".join(STAGING_COLUMNS["concept_ancestor"])} FROM concept_ancestor)
"""


def _load_bulk_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Return a bulk dataset with normalized column names: ':START_ID' becomes start_id, 'name:string' becomes name."""
    df = build_bulk_datasets(staging_view(read_source(spark, folder)))[dataset]
    return df.toDF(
        *(field.partition(":")[0] or field[1:].lower() for field in df.columns)
    )


def bulk_nodes_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Concept bulk import records, with synonyms and labels as delimited strings."""
    return _load_bulk_dataset(spark, folder, "nodes_concept")


BULK_NODES_CONCEPT_SQL = f"""
WITH {sql.CONCEPTS}, {sql.STAGED_CONCEPTS}
SELECT concept_id AS id, concept_name AS name, concept_code, standard_concept, invalid_reason,
       valid_start_date, valid_end_date, synonyms,
       concat('Concept;', {sql.label("domain_id")}, if(standard_concept = 'S', ';Standard', '')) AS label
FROM staged
"""


def bulk_rels_in_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return one IN_DOMAIN bulk import record per concept, even if its domain does not exist."""
    return _load_bulk_dataset(spark, folder, "rels_in_domain")


BULK_RELS_IN_DOMAIN_SQL = """
SELECT DISTINCT concept_id AS start_id, domain_id AS end_id, 'IN_DOMAIN' AS type FROM concept
"""


def bulk_rels_from_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one FROM_VOCABULARY bulk import record per concept, even if its vocabulary does not exist."""
    return _load_bulk_dataset(spark, folder, "rels_from_vocabulary")


BULK_RELS_FROM_VOCABULARY_SQL = """
SELECT DISTINCT concept_id AS start_id, vocabulary_id AS end_id, 'FROM_VOCABULARY' AS type FROM concept
"""


def bulk_rels_semantic(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bulk import record per relationship row."""
    return _load_bulk_dataset(spark, folder, "rels_semantic")


BULK_RELS_SEMANTIC_SQL = f"""
SELECT concept_id_1 AS start_id, concept_id_2 AS end_id, valid_start_date, valid_end_date, invalid_reason,
       {sql.REL_TYPE} AS type
FROM concept_relationship
"""


def bulk_rels_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bulk import record per ancestor row."""
    return _load_bulk_dataset(spark, folder, "rels_ancestor")


BULK_RELS_ANCESTOR_SQL = """
SELECT descendant_concept_id AS start_id, ancestor_concept_id AS end_id,
       min_levels_of_separation AS min_levels, max_levels_of_separation AS max_levels, 'HAS_ANCESTOR' AS type
FROM concept_ancestor
"""


def prepare_bulk_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract and bulk export jobs, then read back and return each dataset's header and records."""
    import_folder = scratch_path(spark, "bulk")
    export_bulk(spark, extracted_folder(spark, folder), import_folder)
    datasets = read_bulk(spark, import_folder)
    records = {
        name: df.select(plain_record(df.columns).alias("record"))
        for name, df in datasets.items()
    }
    headers = F.map_from_arrays(
        F.lit(list(datasets)), F.lit([",".join(df.columns) for df in datasets.values()])
    )
    header_rows = spark.range(1, numPartitions=1).select(
        F.explode(headers).alias("dataset", "record")
    )
    return union_all([header_rows, union_with_table_name(records, "dataset")])


_BULK_HEADERS_AND_RECORDS = {
    "nodes_domain": (
        ":ID,domain_name,domain_concept_id,:LABEL",
        "SELECT *, 'Domain' FROM concept_domain",
    ),
    "nodes_vocabulary": (
        f":ID,{','.join(SCHEMAS['vocabulary'].names[1:])},:LABEL",
        "SELECT *, 'Vocabulary' FROM vocabulary",
    ),
    "nodes_concept": (
        ":ID,name:string,concept_code:string,standard_concept:string,invalid_reason:string,"
        "valid_start_date:date,valid_end_date:date,synonyms:string[],:LABEL",
        BULK_NODES_CONCEPT_SQL,
    ),
    "rels_in_domain": (":START_ID,:END_ID,:TYPE", BULK_RELS_IN_DOMAIN_SQL),
    "rels_from_vocabulary": (":START_ID,:END_ID,:TYPE", BULK_RELS_FROM_VOCABULARY_SQL),
    "rels_semantic": (
        ":START_ID,:END_ID,valid_start_date:date,valid_end_date:date,invalid_reason:string,:TYPE",
        BULK_RELS_SEMANTIC_SQL,
    ),
    "rels_ancestor": (
        ":START_ID,:END_ID,min_levels:int,max_levels:int,:TYPE",
        BULK_RELS_ANCESTOR_SQL,
    ),
}
PREPARE_BULK_IMPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, '{header}' AS record
        UNION ALL SELECT '{name}', concat_ws(',', *COLUMNS(*))
        FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({records_sql}))"""
    for name, (header, records_sql) in _BULK_HEADERS_AND_RECORDS.items()
)


def bulk_id_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bulk files with one ID space per node kind, then read them back and summarize each ID column."""
    import_folder = scratch_path(spark, "bulk")
    write_bulk(
        build_bulk_datasets(stage(read_source(spark, folder)), id_spaces=True),
        import_folder,
    )
    return summarize_id_columns(read_bulk(spark, import_folder))


_ID_SPACES = {
    "Concept": "SELECT concept_id FROM concept",
    "Domain": "SELECT domain_id FROM concept_domain",
    "Vocabulary": "SELECT vocabulary_id FROM vocabulary",
}
_ID_COLUMNS = [
    ("nodes_concept", "ID", "Concept", "concepts", "concept_id"),
    ("nodes_domain", "ID", "Domain", "concept_domain", "domain_id"),
    ("nodes_vocabulary", "ID", "Vocabulary", "vocabulary", "vocabulary_id"),
    ("rels_in_domain", "START_ID", "Concept", "concepts", "concept_id"),
    ("rels_in_domain", "END_ID", "Domain", "concepts", "domain_id"),
    ("rels_from_vocabulary", "START_ID", "Concept", "concepts", "concept_id"),
    ("rels_from_vocabulary", "END_ID", "Vocabulary", "concepts", "vocabulary_id"),
    ("rels_semantic", "START_ID", "Concept", "concept_relationship", "concept_id_1"),
    ("rels_semantic", "END_ID", "Concept", "concept_relationship", "concept_id_2"),
    (
        "rels_ancestor",
        "START_ID",
        "Concept",
        "concept_ancestor",
        "descendant_concept_id",
    ),
    ("rels_ancestor", "END_ID", "Concept", "concept_ancestor", "ancestor_concept_id"),
]
BULK_ID_SPACES_SQL = f"WITH {sql.CONCEPTS} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, ':{keyword}({id_space})' AS id_column, count(*) AS record_count,
               count(DISTINCT id) AS distinct_ids,
               count(*) FILTER (id NOT IN ({_ID_SPACES[id_space]})) AS unresolved
        FROM (SELECT {column} AS id FROM {table})"""
    for dataset, keyword, id_space, table, column in _ID_COLUMNS
)


def vocabulary_subgraph_export(
    spark: SparkSession,
    folder: str,
    vocabularies: Sequence[str] = ("KDX9", "KDX10"),
    link_type: str = RESOLVES_TO,
) -> DataFrame:
    """Export self-contained bulk files for the given vocabularies and return each concept's exported edge counts."""
    import_folder = scratch_path(spark, "bulk")
    _, members = export_vocabularies(
        read_source(spark, folder), vocabularies, import_folder, link_type=link_type
    )
    datasets = read_bulk(spark, import_folder)
    edges = {
        name: parse_bulk_records(datasets[f"rels_{name}"])
        for name in ("from_vocabulary", "semantic", "ancestor")
    }
    edge_counts = union_with_table_name(edges, "family").groupBy(
        F.col("src").cast("long").alias("concept_id")
    )
    edge_counts = edge_counts.agg(
        F.expr("max(IF(family = 'from_vocabulary', dst, NULL)) AS vocabulary_id"),
        F.expr("count_if(family = 'semantic') AS semantic_out"),
        F.expr("count_if(family = 'ancestor') AS ancestor_out"),
    )
    return edge_counts.join(members, "concept_id").select(
        "concept_id", "vocabulary_id", "reason", "semantic_out", "ancestor_out"
    )


VOCABULARY_SUBGRAPH_EXPORT_SQL = f"""
WITH {sql.CONCEPTS}, {sql.VALID_LINKS}, {sql.CONCEPT_EDGES},
chosen AS (SELECT concept_id FROM concepts WHERE vocabulary_id IN ('KDX9', 'KDX10')),
targets AS (SELECT dst FROM valid_links WHERE relationship_id = 'Resolves to' AND src IN (FROM chosen)),
above AS (SELECT dst FROM concept_edges WHERE family = 'ancestor' AND src IN (FROM chosen UNION FROM targets)),
members AS (
    SELECT concept_id, vocabulary_id,
           CASE WHEN concept_id IN (FROM chosen) THEN 'chosen' WHEN concept_id IN (FROM targets) THEN 'target'
                WHEN concept_id IN (FROM above) THEN 'ancestor' END AS reason
    FROM concepts),
inside AS (FROM concept_edges WHERE dst IN (SELECT concept_id FROM members WHERE reason IS NOT NULL))
SELECT concept_id, vocabulary_id, reason, count(*) FILTER (family = 'semantic') AS semantic_out,
       count(*) FILTER (family = 'ancestor') AS ancestor_out
FROM members LEFT JOIN inside ON src = concept_id WHERE reason IS NOT NULL GROUP BY ALL
"""
