"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and protects it from executor loss. It also gives the optimizer
accurate size statistics, so that a small search frontier is broadcast and a large one is shuffled.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termweave.runtime.files import TemporaryFolder
from termweave.runtime.session import is_local_mode

_lock = threading.Lock()
_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _folders:
            _folders[cache_key] = TemporaryFolder(
                spark, checkpoint_dir or tempfile.gettempdir()
            )
        return _folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Data written there is kept until the application exits."""
    return _get_scratch_folder(spark).new_path(prefix)


def materialize(
    rows: DataFrame,
    session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `session` if given."""
    spark = session or rows.sparkSession
    folder = _get_scratch_folder(spark)
    path = folder.new_path("table")
    rows.write.partitionBy(*partition_by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _tables[table] = folder, path
    _scoped_tables.get([]).append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


def materialize_counted(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass. If `where` is given, count only the matching rows."""
    table, metrics = materialize_with_metrics(
        rows, count=F.count("*") if where is None else F.count_if(where)
    )
    return table, metrics["count"]


def scan_together(tables: list[DataFrame]) -> DataFrame:
    """Union scratch tables with the same schema in a single scan, so the plan doesn't grow with the table count."""
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_tables[table][1] for table in tables))
    )


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if table in _tables:
            folder, path = _tables.pop(table)
            folder.release(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, drop the scratch tables that this thread materialized inside the block."""
    token = _scoped_tables.set([])
    try:
        yield
    finally:
        drop_scratch_tables(*_scoped_tables.get())
        _scoped_tables.reset(token)
