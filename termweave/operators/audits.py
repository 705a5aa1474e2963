"""Data quality checks for source table issues that a load would mask or propagate to the graph."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import edge_type, is_standard
from termweave.functions.text import split_list, term
from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    listing_join,
    skew_join,
    union_all,
    union_with_table_name,
)
from termweave.operators.grouping import count_by_condition, with_group_aggregates
from termweave.operators.links import is_valid
from termweave.operators.staging import cast_to_strings
from termweave.schemas import LINK_KEY, OPEN_END_DATE

# (Referenced table, key column) -> foreign key columns of each referencing table.
FOREIGN_KEYS = {
    ("concept", "concept_id"): {
        "concept_synonym": ["concept_id", "language_concept_id"],
        "concept_relationship": ["concept_id_1", "concept_id_2"],
        "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
        "concept_domain": ["domain_concept_id"],
        "vocabulary": ["vocabulary_concept_id"],
        "concept_class": ["concept_class_concept_id"],
        "relationship_type": ["relationship_concept_id"],
    },
    ("concept_domain", "domain_id"): {"concept": ["domain_id"]},
    ("vocabulary", "vocabulary_id"): {"concept": ["vocabulary_id"]},
    ("concept_class", "concept_class_id"): {"concept": ["concept_class_id"]},
    ("relationship_type", "relationship_id"): {
        "concept_relationship": ["relationship_id"],
        "relationship_type": ["reverse_relationship_id"],
    },
}


def _count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `table_name`, `column_name` and `value`, scanning each table once."""
    unpivoted = {
        name: df.unpivot([], df.columns, "column_name", "value")
        for name, df in tables.items()
    }
    return (
        union_with_table_name(unpivoted, "table_name")
        .groupBy("table_name", "column_name", "value")
        .count()
    )


def build_spelling_map(
    df: DataFrame, column: str, standardize: Callable[[str], Column]
) -> DataFrame:
    """Map each `raw` value to its `standardized` name, its `row_count` and the number of `spellings` of that name."""
    counts = df.groupBy(F.col(column).alias("raw")).agg(F.count("*").alias("row_count"))
    mapped = counts.select("raw", standardize("raw").alias("standardized"), "row_count")
    # Referencing row_count keeps both uses of the aggregate identical, so Spark scans the table only once.
    return with_group_aggregates(
        mapped, ["standardized"], spellings=F.count_if(F.col("row_count") > 0)
    )


def find_foreign_key_violations(source: Source) -> DataFrame:
    """Return each value of a `FOREIGN_KEYS` column that is missing from the referenced table, with its row count."""

    def find_orphans(target: str, key: str) -> DataFrame:
        fk_columns = FOREIGN_KEYS[target, key]
        value_counts = _count_values(
            {
                table: source[table].select(columns)
                for table, columns in fk_columns.items()
            }
        )
        return skew_join(
            value_counts, source[target].select(key), {"value": key}, "anti"
        ).selectExpr(
            "table_name",
            "column_name",
            "CAST(value AS STRING) AS missing_value",
            "count AS row_count",
        )

    return union_all(find_orphans(target, key) for target, key in FOREIGN_KEYS)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute statistics for every column, with values cast to strings. Each distinct value is evaluated once."""
    spark = next(iter(tables.values())).sparkSession
    column_structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(0).alias("count"),
        )
        for table, df in tables.items()
        for column in df.columns
    ]
    # Zero-count placeholder rows keep the columns of empty tables in the profile.
    placeholders = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*column_structs))
    )
    value_counts = union_all(
        [
            _count_values({name: cast_to_strings(df) for name, df in tables.items()}),
            placeholders,
        ]
    )
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        count_rows_where(value.rlike('[,"\n\r]')).alias("needs_quoting"),
        count_rows_where(F.octet_length(value) > F.length(value)).alias("non_ascii"),
    )


def count_validity_issues(source: Source) -> DataFrame:
    """Count the distinct concepts and links with inconsistent validity dates and flags."""
    is_invalid = ~is_valid()
    is_open = F.col("valid_end_date") >= F.lit(OPEN_END_DATE).cast("date")
    common_checks = {
        "ends_before_start": F.col("valid_end_date") < F.col("valid_start_date"),
        "invalid_but_open": is_invalid & is_open,
        "ended_without_reason": ~is_invalid & ~is_open,
    }

    def count_issues(
        df: DataFrame, group_col: str, **extra_checks: Column
    ) -> DataFrame:
        renamed = df.withColumnRenamed(group_col, "group_id")
        return count_by_condition(
            renamed,
            ["group_id"],
            {**common_checks, **extra_checks},
            "issue",
            "row_count",
        )

    retired = (
        source.concept.where(is_invalid)
        .selectExpr("concept_id", "true AS to_retired")
        .distinct()
    )
    links = skew_join(
        source.concept_relationship, retired, {"concept_id_2": "concept_id"}, "left"
    )
    valid_to_invalid = ~is_invalid & F.col("to_retired").isNotNull()
    invalid_standard = is_invalid & is_standard()
    # Most rows pass every check, so filter them out before deduplicating.
    has_issue = F.greatest(*common_checks.values())
    concepts = source.concept.where(has_issue | invalid_standard).distinct()
    links = links.where(has_issue | valid_to_invalid).distinct()
    tables = {
        "concept": count_issues(
            concepts, "vocabulary_id", invalid_standard=invalid_standard
        ),
        "concept_relationship": count_issues(
            links, "relationship_id", valid_to_invalid=valid_to_invalid
        ),
    }
    return union_with_table_name(tables, "table_name")


def find_parallel_edges(source: Source) -> DataFrame:
    """Find semantic edges with the same endpoints and type, and count their distinct `spellings` and `versions`."""
    endpoint_cols = ["concept_id_1", "concept_id_2"]
    links = source.concept_relationship
    # Duplicate pairs are rare, so find them first and compute the two distinct counts only on those rows.
    duplicate_pairs = filter_by_known_concepts(
        links.groupBy(*endpoint_cols).count().where("count > 1").select(endpoint_cols),
        source.concept,
        endpoint_cols,
    )
    groups = skew_join(links, duplicate_pairs, endpoint_cols, "semi").groupBy(
        F.col("concept_id_1").alias("src"),
        F.col("concept_id_2").alias("dst"),
        edge_type("relationship_id").alias("rel_type"),
    )
    return groups.agg(
        F.count("*").alias("edge_count"),
        F.count_distinct("relationship_id").alias("spellings"),
        F.count_distinct(
            F.struct("valid_start_date", "valid_end_date", "invalid_reason")
        ).alias("versions"),
    ).where("edge_count > 1")


def find_missing_reverse_links(
    relationships: DataFrame, relationship_types: DataFrame
) -> DataFrame:
    """Find valid links of a known type whose reverse link is 'absent' (no rows) or 'withdrawn' (only invalid rows)."""
    links = relationships.groupBy(*LINK_KEY).agg(F.bool_or(is_valid()).alias("valid"))
    reverse_types = relationship_types.select(
        "relationship_id", "reverse_relationship_id"
    )
    forward_links = listing_join(links.where("valid"), reverse_types, "relationship_id")
    reverse_links = links.selectExpr(
        "concept_id_2 AS concept_id_1",
        "concept_id_1 AS concept_id_2",
        "relationship_id AS reverse_relationship_id",
        "valid AS reverse_valid",
    )
    joined = forward_links.join(
        reverse_links,
        ["concept_id_1", "concept_id_2", "reverse_relationship_id"],
        "left",
    )
    return joined.where("reverse_valid IS NOT TRUE").selectExpr(
        *LINK_KEY,
        "reverse_relationship_id",
        "IF(reverse_valid IS NULL, 'absent', 'withdrawn') AS problem",
    )


def find_malformed_synonym_lists(source: Source) -> DataFrame:
    """Find concepts whose synonym list has duplicate elements, or extra ones caused by a delimiter inside a name."""
    elements = source.concept_synonym.select(
        "concept_id",
        F.posexplode(split_list("concept_synonym_name")).alias("position", "piece"),
    )
    counts = elements.groupBy("concept_id").agg(
        F.count_if(F.col("position") == 0).alias("source_count"),
        F.count("*").alias("list_count"),
        F.count_if(F.col("piece") == "").alias("empty_pieces"),
        F.count_distinct("piece").alias("distinct_pieces"),
    )
    malformed = counts.where("list_count > least(source_count, distinct_pieces)")
    return filter_by_known_concepts(malformed, source.concept, ["concept_id"])


def find_ambiguous_terms(source: Source) -> DataFrame:
    """Find normalized names and synonyms that map to more than one concept."""
    concept_cols = ["concept_id", "domain_id", is_standard().alias("standard")]
    synonyms = source.concept_synonym.select(
        "concept_id", term("concept_synonym_name").alias("term")
    )
    term_dfs = [
        source.concept.select(*concept_cols, term("concept_name").alias("term")),
        skew_join(
            synonyms, source.concept.select(*concept_cols).distinct(), "concept_id"
        ),
    ]
    by_domain = union_all(term_dfs).distinct().groupBy("term", "domain_id")
    by_domain = by_domain.agg(
        F.count("*").alias("concepts"),
        F.count_if("standard").alias("standards"),
        F.min("concept_id").alias("first"),
    )
    terms = by_domain.groupBy("term").agg(
        F.sum("concepts").alias("concept_count"),
        F.sum("standards").alias("standard_count"),
        F.count("*").alias("domain_count"),
        F.min("first").alias("first_concept_id"),
    )
    return terms.where("concept_count > 1 AND term <> ''")
