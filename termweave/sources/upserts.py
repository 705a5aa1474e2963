"""A stored table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import prefilter_by_keys, skew_join, union_all
from termweave.operators.grouping import latest_per_key
from termweave.sources.store import Changes, TableStore


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in `store` that keeps the change with the highest `version` for each key.

    A change record has the table's columns, the `version` columns and a boolean `deleted`. The cost of a merge
    depends only on the batch size: the batch is appended to a pending table and applied at read time, and the
    table is compacted every `compact_every` batches. Versions and tombstones survive compaction, so the result
    is the same regardless of how changes are batched, ordered or duplicated.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    compact_every: int = 16

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self.name in self.store.snapshot()

    def start(self, initial_df: DataFrame, change_template: DataFrame) -> None:
        """Write the initial rows, which any change supersedes. `change_template` supplies the change record schema."""
        empty_changes_df = change_template.limit(0)
        base_df = union_all([initial_df, empty_changes_df]).withColumn(
            "deleted", F.lit(False)
        )
        self.store.commit(
            Changes(replace={self.name: base_df, self._pending: empty_changes_df})
        )

    def merging(self, changes_df: DataFrame) -> Changes:
        """Build the commit that merges one batch of change records, compacting the table when due."""
        if self.store.appended_batches(self._pending) + 1 < self.compact_every:
            return Changes(
                append={
                    self._pending: latest_per_key(changes_df, self.keys, self.version)
                }
            )
        compacted_df = self._resolved(changes_df).sortWithinPartitions(*self.keys)
        return Changes(
            replace={self.name: compacted_df, self._pending: changes_df.limit(0)}
        )

    def read(self) -> DataFrame:
        """Return the current rows. The `version` columns are null for rows that have never changed."""
        return self._resolved().where(~F.col("deleted")).drop("deleted")

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in `keys_df`, using the key values or their range for data skipping."""
        return skew_join(
            prefilter_by_keys(self.read(), self.keys[0], keys_df),
            keys_df,
            self.keys,
            "semi",
        )

    def _resolved(self, *extra_changes: DataFrame) -> DataFrame:
        snapshot = self.store.snapshot()
        base_df = snapshot[self.name]
        pending_df = union_all([snapshot[self._pending], *extra_changes])
        matched_df = skew_join(
            base_df.where(F.col(self.version[0]).isNotNull()),
            pending_df,
            self.keys,
            "semi",
        )
        latest_df = latest_per_key(
            union_all([matched_df, pending_df]), self.keys, self.version
        )
        return union_all([skew_join(base_df, pending_df, self.keys, "anti"), latest_df])
