"""Parquet-backed source tables: one file or directory named `<table>.parquet` per table."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termweave.model import Source
from termweave.runtime import files
from termweave.schemas import SCHEMAS, InputError, require_columns

_MANIFEST_FILE = "ingest.json"


def table_path(folder: str, table: str) -> str:
    """Return the path of `table` within a source folder."""
    return files.join_path(folder, f"{table}.parquet")


def write_manifest(
    spark: SparkSession, folder: str, missing_tables: list[str] | None
) -> None:
    """Record the tables missing from the download ingested into `folder`. None marks the ingest as in progress."""
    files.write_text(
        spark,
        files.join_path(folder, _MANIFEST_FILE),
        json.dumps({"missing_tables": missing_tables}),
    )


def read_manifest(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the tables missing from the download ingested into `folder`, or None if it has no ingest manifest."""
    manifest_json = files.read_text(spark, files.join_path(folder, _MANIFEST_FILE))
    if manifest_json is None:
        return None
    missing_tables = json.loads(manifest_json or "{}").get("missing_tables")
    if missing_tables is None:
        raise InputError(
            f"The ingest into {folder} has not finished, so its tables may mix two downloads"
        )
    return missing_tables


def read_source(spark: SparkSession, folder: str, verify: bool = False) -> Source:
    """Lazily read the tables in `folder` using their declared schemas.

    With `verify`, each table's stored schema is read instead, at the cost of one small job. A missing table
    or column then raises `InputError`, and extra columns are preserved.

    Tables that the ingest manifest lists as missing are read as empty, even if an earlier ingest left data behind.
    """

    def read_with_declared_schema(table: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))

    def read_and_validate(table: str) -> DataFrame:
        path = table_path(folder, table)
        if not files.exists(spark, path):
            raise InputError(f"The source table {table} is missing: nothing at {path}")
        return require_columns(spark.read.parquet(path), table, SCHEMAS[table].names)

    source = Source(
        **{
            table: partial(
                read_and_validate if verify else read_with_declared_schema, table
            )
            for table in SCHEMAS
        }
    )
    missing_tables = read_manifest(spark, folder) or []
    return source.replace(
        **{
            table: partial(empty_table, spark, SCHEMAS[table])
            for table in missing_tables
        }
    )


def write_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite `table` in `folder` with `df` and return a DataFrame that reads the written files."""
    path = table_path(folder, table)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
