"""Read and write the staging and bulk CSV datasets: UTF-8, a header in every file, and RFC 4180 quoting.

A dataset is a directory named `<dataset>.csv` that contains part files. A single file with that name can also be read.
Part files may be compressed, as indicated by an extension such as `.csv.gz`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termweave.model import Staging
from termweave.operators.bulk import EDGE_DATASETS, NODE_DATASETS
from termweave.operators.staging import cast_to_strings
from termweave.runtime import files
from termweave.runtime.parallel import run_in_parallel
from termweave.schemas import (
    LIST_DELIMITER,
    STAGING_COLUMNS,
    InputError,
    require_columns,
)

DEFAULT_CHUNK_SIZE = 100_000

# Multiline CSV files are not splittable, so the part file size determines read parallelism.
STAGING_PART_ROWS = 250_000

# Spark reads a quoted empty field as null unless nullValue is set to a string that never occurs in the data.
_NULL_SENTINEL = uuid4().hex


def _path(folder: str, dataset: str) -> str:
    return files.join_path(folder, f"{dataset}.csv")


def _write(
    datasets: Mapping[str, DataFrame],
    folder: str,
    chunk_size: int,
    empty_text: str,
    compression: str,
) -> None:
    if chunk_size < 1:
        raise ValueError(
            f"A file must be allowed at least one record, not {chunk_size}"
        )

    def write_dataset(name: str) -> None:
        cast_to_strings(datasets[name]).write.option(
            "maxRecordsPerFile", chunk_size
        ).csv(
            _path(folder, name),
            mode="overwrite",
            compression=compression,
            header=True,
            escape='"',
            emptyValue=empty_text,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    run_in_parallel(next(iter(datasets.values())).sparkSession, datasets, write_dataset)


def _read(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    def read_dataset(name: str) -> DataFrame:
        path = _path(folder, name)
        if not files.exists(spark, path):
            raise InputError(f"The dataset {name} is missing: nothing at {path}")
        return spark.read.csv(
            path,
            mode="FAILFAST",
            header=True,
            enforceSchema=False,
            escape='"',
            # Defaults to the NUL character, which the parser would then drop from quoted values.
            charToEscapeQuoteEscaping='"',
            multiLine=True,
            nullValue=_NULL_SENTINEL,
        )

    return run_in_parallel(spark, datasets, read_dataset)


def write_staging(
    staging: Staging,
    folder: str,
    chunk_size: int = STAGING_PART_ROWS,
    compression: str = "none",
) -> None:
    """Overwrite the five staging datasets. Nulls are written as empty fields and empty strings as a pair of quotes."""
    _write(staging, folder, chunk_size, empty_text='""', compression=compression)


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Read the five staging datasets as strings, resolving columns by header name."""
    datasets = _read(spark, folder, STAGING_COLUMNS)
    return Staging(
        **{
            name: require_columns(df, name, STAGING_COLUMNS[name])
            for name, df in datasets.items()
        }
    )


@dataclass(frozen=True)
class BulkFiles:
    """File paths of a bulk export. Each file has its own header row."""

    node_files: list[str]
    edge_files: list[str]

    def importer_arguments(self) -> list[str]:
        """Return the command-line arguments for loading these files with an offline importer."""
        return [
            "--delimiter=,",
            f"--array-delimiter={LIST_DELIMITER}",
            "--multiline-fields=true",
            *(f"--nodes={path}" for path in self.node_files),
            *(f"--relationships={path}" for path in self.edge_files),
        ]


def write_bulk(
    datasets: Mapping[str, DataFrame],
    folder: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    compression: str = "none",
) -> BulkFiles:
    """Overwrite the seven bulk datasets, with at most `chunk_size` records per file.

    Nulls and empty strings are both written as empty fields.
    """
    _write(datasets, folder, chunk_size, empty_text="", compression=compression)
    spark = datasets["nodes_concept"].sparkSession

    def list_part_files(name: str) -> list[str]:
        path = _path(folder, name)
        return sorted(
            files.join_path(path, uri.rpartition("/")[2])
            for uri in spark.read.text(path).inputFiles()
        )

    part_files = run_in_parallel(spark, datasets, list_part_files)
    return BulkFiles(
        node_files=[path for name in NODE_DATASETS for path in part_files[name]],
        edge_files=[path for name in EDGE_DATASETS for path in part_files[name]],
    )


def read_bulk(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the seven bulk datasets as strings, using their header fields as column names."""
    return _read(spark, folder, [*NODE_DATASETS, *EDGE_DATASETS])
