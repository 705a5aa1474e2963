"""Streaming ingestion of raw lines from a download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.combining import union_all
from termweave.runtime.scratch import materialize
from termweave.sources.download import QUARANTINE, TABLE_FILES, parse_download
from termweave.sources.store import Changes, TableStore
from termweave.streaming.feeds import start_store_stream


def ingest_lines(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Parse each `line_text` and append it to the typed table for its `file_name`, or to `QUARANTINE` with a reason."""

    def build_changes(batch_df: DataFrame) -> Changes:
        # Partition by file so that each table scans only its own lines.
        batch_df = materialize(batch_df, store.spark, partition_by=["file_name"])
        file_names = batch_df.agg(F.collect_set("file_name")).first()[0]
        lines_by_file = {
            name: batch_df.where(F.col("file_name") == name) for name in file_names
        }
        return Changes(append=parse_download(store.spark, lines_by_file))

    table_lines_df = lines.where(F.col("file_name").isin(*TABLE_FILES)).select(
        "file_name", "line_text"
    )
    return start_store_stream(
        store, "download", table_lines_df, build_changes, interval
    )


def count_ingested_lines(store: TableStore) -> DataFrame:
    """Return the stored `line_count` per `file_name` and `status`, which is 'loaded' or the quarantine reason."""
    snapshot = store.snapshot()
    status_dfs = [snapshot[QUARANTINE].selectExpr("file_name", "reason AS status")]
    for file_name, table in TABLE_FILES.items():
        if table in snapshot:
            status_dfs.append(
                snapshot[table].selectExpr(
                    f"'{file_name}' AS file_name", "'loaded' AS status"
                )
            )
    return (
        union_all(status_dfs)
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("line_count"))
    )
