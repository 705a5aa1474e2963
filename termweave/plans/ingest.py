"""Ingest a downloaded folder of tab-separated files into typed source tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termweave.model import Source
from termweave.runtime import files
from termweave.runtime.parallel import run_in_parallel
from termweave.schemas import InputError
from termweave.sources.download import (
    QUARANTINE,
    QUARANTINE_SCHEMA,
    TABLE_FILES,
    parse_download,
    read_lines,
)
from termweave.sources.parquet import (
    read_manifest,
    read_source,
    table_path,
    write_manifest,
    write_table,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The result of an ingest. Tables whose files are listed in `missing_files` are read as empty."""

    source: Source
    quarantine: DataFrame
    missing_files: list[str]

    @property
    def tables_by_file(self) -> dict[str, DataFrame]:
        """The typed tables keyed by file name, excluding missing files."""
        return {
            file_name: self.source[table]
            for file_name, table in TABLE_FILES.items()
            if file_name not in self.missing_files
        }


def ingest_download(
    spark: SparkSession, download_folder: str, target: str
) -> IngestResult:
    """Write a typed table for each table file in the download, and a `quarantine` table of malformed lines.

    A missing or empty file is logged and skipped. Its table is then read as empty, even if an earlier download
    included it. The job is idempotent.
    """
    if not files.exists(spark, download_folder):
        raise InputError(f"There is no download at {download_folder}")
    lines_by_file = read_lines(spark, download_folder)
    missing_files = [
        file_name for file_name in TABLE_FILES if file_name not in lines_by_file
    ]
    for file_name in missing_files:
        _log.warning("%s is not in the download and is skipped", file_name)
    tables = parse_download(spark, lines_by_file)
    write_manifest(spark, target, None)
    run_in_parallel(
        spark, tables, lambda table: write_table(tables[table], target, table)
    )
    write_manifest(
        spark, target, [TABLE_FILES[file_name] for file_name in missing_files]
    )
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> IngestResult:
    """Read the output of the last ingest into `target`. Raise `InputError` if it is missing or incomplete."""
    missing_tables = read_manifest(spark, target)
    if missing_tables is None:
        raise InputError(f"No download has been ingested into {target}")
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(
        table_path(target, QUARANTINE)
    )
    missing_files = [
        file_name for file_name, table in TABLE_FILES.items() if table in missing_tables
    ]
    return IngestResult(read_source(spark, target), quarantine, missing_files)
