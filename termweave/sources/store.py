"""A Parquet table store with atomic multi-table commits.

Spark can neither overwrite a table that it is reading nor write two tables in one transaction. Each table
therefore alternates between two directories (slots), and a small manifest, written last, points to the current
one. A job that fails partway leaves the committed tables readable, and a retry overwrites its partial output.
A store supports only one writer at a time.

    <location>/manifest-0.json, manifest-1.json    the last two commits
    <location>/<table>/a, b                        the current and the previous copy
    <location>/<table>/a/_appended/<level>-<n>     batches appended to that copy; eight per level compact into one
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from termweave.model import Tables
from termweave.operators.combining import union_all
from termweave.runtime import files
from termweave.runtime.parallel import run_in_parallel
from termweave.schemas import InputError
from termweave.sources.parquet import empty_table

_ALTERNATE_SLOT = {"a": "b", "b": "a"}

# ID columns compress far better with this codec than with Spark's default. A codec set on the session overrides it.
_DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class Changes:
    """The writes that make up one commit. Appending to a table that doesn't exist creates it.

    `writers` maps a replaced table to a function that configures its writer, for example to partition it.
    `properties` are small metadata values that persist until a later commit overwrites them.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    writers: Mapping[str, Callable[[DataFrame], DataFrameWriter]] = field(
        default_factory=dict
    )
    properties: Mapping[str, Any] = field(default_factory=dict)


class TableStore:
    """Reads and atomically commits the tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def appended_batches(self, table: str) -> int:
        """Return the number of batches appended to `table` since it was last replaced."""
        return self._manifest()["tables"].get(table, {}).get("appended", 0)

    def progress(self, stream_name: str) -> int:
        """Return the last batch ID committed for `stream_name`, or -1 if there is none."""
        return self._manifest()["progress"].get(stream_name, -1)

    def properties(self) -> dict[str, Any]:
        """Return the store properties as of the last commit."""
        return self._manifest()["properties"]

    def generation(self) -> int:
        """Return the number of times the store has been reset with `start_over`."""
        return self._manifest()["generation"]

    def read(self, table: str, default: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last commit. If it doesn't exist, return `default` if given or raise `InputError`."""
        df = self.snapshot().get(table, default)
        if df is None:
            raise InputError(f"No table {table} is stored at {self.location}")
        return df

    def snapshot(self) -> Tables:
        """Return a consistent snapshot of all tables as of the last commit."""
        entries = self._manifest()["tables"]
        return Tables(
            **{
                table: partial(self._open, table, entry)
                for table, entry in entries.items()
            }
        )

    def commit(
        self,
        changes: Changes,
        progress: Mapping[str, int] | None = None,
        start_over: bool = False,
    ) -> None:
        """Write all changes in parallel, then publish them atomically along with a stream's `progress`.

        With `start_over`, begin a new generation and clear the existing progress and properties.
        """
        manifest = self._manifest()
        if start_over:
            manifest |= {
                "generation": manifest["generation"] + 1,
                "progress": {},
                "properties": {},
            }
        entries = manifest["tables"]
        dfs = {**changes.append, **changes.replace}
        paths = {}
        for table in dfs:
            if table in changes.replace or table not in entries:
                slot = (
                    _ALTERNATE_SLOT[entries[table]["copy"]] if table in entries else "a"
                )
                entries[table] = {
                    "copy": slot,
                    "appended": 0,
                    "schema": dfs[table].schema.jsonValue(),
                }
                paths[table] = self._paths(table, entries[table])[0]
            else:
                paths[table], dfs[table] = self._next_batch(
                    table, entries[table], dfs[table]
                )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )

        def write_table(table: str) -> None:
            writer = (
                changes.writers[table](dfs[table])
                if table in changes.writers
                else dfs[table].write
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                paths[table], compression=codec
            )

        run_in_parallel(self.spark, dfs, write_table)
        manifest["commit"] += 1
        manifest["progress"].update(progress or {})
        manifest["properties"].update(changes.properties)
        files.write_text(
            self.spark,
            self._manifest_path(manifest["commit"] % 2),
            json.dumps(manifest),
        )

    def compact(self, table: str) -> None:
        """Rewrite a table and its appended batches as a single copy."""
        self.commit(Changes(replace={table: self.read(table)}))

    def empty_previous_copies(self) -> None:
        """Truncate the previous copy of each table. This invalidates DataFrames opened earlier."""
        entries = self._manifest()["tables"]

        def truncate_previous_copy(table: str) -> None:
            path = files.join_path(
                self.location, table, _ALTERNATE_SLOT[entries[table]["copy"]]
            )
            if files.exists(self.spark, path):
                empty_table(
                    self.spark, StructType.fromJson(entries[table]["schema"])
                ).write.parquet(path, "overwrite")

        run_in_parallel(self.spark, entries, truncate_previous_copy)

    def _next_batch(
        self, table: str, entry: dict[str, Any], batch_df: DataFrame
    ) -> tuple[str, DataFrame]:
        """Increment the batch count and return the batch's path and rows, including any batches compacted into it.

        Compaction is tiered: each level matches one octal digit of the count, and a carry merges it into the next.
        Both the number of directories and the number of rewrites per row are therefore logarithmic in the count.
        """
        old_paths = set(self._paths(table, entry))
        entry["appended"] += 1
        new_paths = set(self._paths(table, entry))
        if paths_to_compact := sorted(old_paths - new_paths):
            existing_df = self.spark.read.schema(
                StructType.fromJson(entry["schema"])
            ).parquet(*paths_to_compact)
            batch_df = union_all([batch_df, existing_df])
        return (new_paths - old_paths).pop(), batch_df

    def _open(self, table: str, entry: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        base_path, *batch_paths = self._paths(table, entry)
        # The base copy may be partitioned while its appended batches are not, so scan them separately.
        scans = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in ([base_path], batch_paths)
            if paths
        ]
        return union_all(scans).select(schema.names)

    def _paths(self, table: str, entry: dict[str, Any]) -> list[str]:
        base_path = files.join_path(self.location, table, entry["copy"])
        octal_digits = enumerate(reversed(f"{entry['appended']:o}"))
        batch_dirs = (
            f"{level}-{index}"
            for level, digit in octal_digits
            for index in range(int(digit))
        )
        return [
            base_path,
            *(
                files.join_path(base_path, "_appended", batch_dir)
                for batch_dir in batch_dirs
            ),
        ]

    def _manifest_path(self, parity: int) -> str:
        return files.join_path(self.location, f"manifest-{parity}.json")

    def _manifest(self) -> dict[str, Any]:
        empty_manifest = {
            "commit": 0,
            "generation": 0,
            "tables": {},
            "progress": {},
            "properties": {},
        }
        manifests = [empty_manifest]
        for parity in (0, 1):
            try:
                manifests.append(
                    json.loads(
                        files.read_text(self.spark, self._manifest_path(parity)) or ""
                    )
                )
            except json.JSONDecodeError:
                # Missing, or truncated by an interrupted write; the other file holds the last complete commit.
                continue
        return empty_manifest | max(manifests, key=lambda manifest: manifest["commit"])
