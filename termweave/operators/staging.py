"""Transform the six source tables into the five staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source, Staging
from termweave.operators.combining import filter_by_known_concepts
from termweave.schemas import (
    CONCEPT,
    GRAPH_SOURCES,
    LIST_DELIMITER,
    SCHEMAS,
    STAGING_COLUMNS,
    require_columns,
)


def synonym_lists(synonyms: DataFrame) -> DataFrame:
    """Collect the synonyms of each `concept_id` into a sorted `names` array, keeping duplicates.

    The array is stored as a single node property, so this is the only group that must fit in one row.
    """
    return synonyms.groupBy("concept_id").agg(
        F.sort_array(F.collect_list("concept_synonym_name")).alias("names")
    )


def filter_known_synonyms(source: Source) -> DataFrame:
    """Return the synonym rows whose concept exists, to avoid collecting arrays that would later be dropped."""
    return filter_by_known_concepts(
        source.concept_synonym, source.concept, ["concept_id"]
    )


def with_synonyms(concepts: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Add each concept's `synonyms` as a delimited string, or null if it has none."""
    delimited_names = F.when(F.size("names") > 0, F.array_join("names", LIST_DELIMITER))
    return concepts.join(
        synonym_lists(synonyms).select("concept_id", delimited_names.alias("synonyms")),
        "concept_id",
        "left",
    )


def stage(source: Source) -> Staging:
    """Check the source for required columns and build the staging tables. Rows are not filtered for validity.

    Identical concept rows are deduplicated. Conflicting rows with the same id are kept so that the load rejects them.
    Extra columns in the domain and vocabulary tables are passed through.
    """
    for table in GRAPH_SOURCES:
        require_columns(source[table], table, SCHEMAS[table].names)
    return Staging(
        concepts_optimized=with_synonyms(
            source.concept.select(CONCEPT.names).distinct(),
            filter_known_synonyms(source),
        ),
        domain=source.concept_domain,
        vocabulary=source.vocabulary,
        concept_relationship=source.concept_relationship.select(
            STAGING_COLUMNS["concept_relationship"]
        ),
        concept_ancestor=source.concept_ancestor.select(
            STAGING_COLUMNS["concept_ancestor"]
        ),
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to the string form used in files: integers in decimal, dates as YYYY-MM-DD."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns)
    )
