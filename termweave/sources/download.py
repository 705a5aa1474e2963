"""Parse the publisher's download, which has one tab-separated, unquoted file per table.

Quotes are literal characters, whitespace is not trimmed, empty fields are null and dates are YYYYMMDD.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from termweave.operators.combining import union_all
from termweave.runtime import files
from termweave.schemas import SCHEMAS
from termweave.sources.parquet import empty_table

# File name -> source table name.
TABLE_FILES = {
    "CONCEPT.csv": "concept",
    "VOCABULARY.csv": "vocabulary",
    "DOMAIN.csv": "concept_domain",
    "CONCEPT_CLASS.csv": "concept_class",
    "CONCEPT_RELATIONSHIP.csv": "concept_relationship",
    "RELATIONSHIP.csv": "relationship_type",
    "CONCEPT_SYNONYM.csv": "concept_synonym",
    "CONCEPT_ANCESTOR.csv": "concept_ancestor",
    "DRUG_STRENGTH.csv": "drug_strength",
}

# Table of rejected lines, stored verbatim with a `reason` of 'field_count' or 'bad_value'.
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "reason", "line_text")]
)

# Maximum number of digits that each integer type can always hold without overflow.
_MAX_DIGITS = {LongType(): 18, IntegerType(): 9}


def read_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each existing, non-empty table file as `line_text`. A file may also be a directory of part files."""
    non_empty_files = (
        name
        for name in TABLE_FILES
        if files.has_content(spark, files.join_path(folder, name))
    )
    return {
        name: spark.read.text(files.join_path(folder, name)).toDF("line_text")
        for name in non_empty_files
    }


def _cast_field_sql(field_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that casts `field_sql` to `data_type`, or yields null if it is empty or malformed."""
    if data_type == DateType():
        date_sql = f"concat_ws('-', left({field_sql}, 4), substr({field_sql}, 5, 2), right({field_sql}, 2))"
        return rf"IF({field_sql} RLIKE r'^(?!0000)\d{{8}}\z', try_cast({date_sql} AS DATE), NULL)"
    if data_type in _MAX_DIGITS:
        return rf"IF({field_sql} RLIKE r'^\d{{1,{_MAX_DIGITS[data_type]}}}\z', try_cast({field_sql} AS {data_type.simpleString()}), NULL)"
    return f"nullif({field_sql}, '')"


def _parse_and_validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into typed columns and add a rejection `reason`, which is null for valid lines."""
    columns_sql = ", ".join(
        f"{_cast_field_sql(f'get(fields, {i})', field.dataType)} AS {field.name}"
        for i, field in enumerate(schema)
    )
    # Only string columns are nullable, so a malformed value always produces a null in a required column.
    null_check_sql = (
        " OR ".join(f"{field.name} IS NULL" for field in schema if not field.nullable)
        or "false"
    )
    reason = F.when(F.col("field_count") != len(schema), "field_count").when(
        F.expr(null_check_sql), "bad_value"
    )
    # The inline() generator blocks predicate pushdown, which would otherwise duplicate the parsing expressions.
    return (
        lines_df.where(~F.col("line_text").isin("", "\t".join(schema.names)))
        .select("line_text", F.split("line_text", "\t").alias("fields"))
        .selectExpr(
            "line_text",
            f"inline(array(struct(size(fields) AS field_count, {columns_sql})))",
        )
        .withColumn("reason", reason)
    )


def parse_download(
    spark: SparkSession, lines_by_file: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Parse each file's `line_text` into a typed table and collect all rejected lines in the `QUARANTINE` table.

    Empty lines and header lines are skipped anywhere in a file.
    """
    tables = {}
    rejected_dfs = [empty_table(spark, QUARANTINE_SCHEMA)]
    for file_name, lines_df in lines_by_file.items():
        schema = SCHEMAS[TABLE_FILES[file_name]]
        parsed_df = _parse_and_validate_lines(lines_df, schema).withColumn(
            "file_name", F.lit(file_name)
        )
        tables[TABLE_FILES[file_name]] = parsed_df.where("reason IS NULL").select(
            schema.names
        )
        rejected_dfs.append(
            parsed_df.where("reason IS NOT NULL").select(QUARANTINE_SCHEMA.names)
        )
    return {**tables, QUARANTINE: union_all(rejected_dfs)}
