"""The source and sink shared by all streaming jobs: a Parquet file stream and exactly-once commits to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.runtime import files
from termweave.runtime.scratch import short_lived_tables
from termweave.runtime.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    unless_configured,
)
from termweave.schemas import SCHEMAS, InputError
from termweave.sources.parquet import table_path
from termweave.sources.store import Changes, TableStore

# Maximum micro-batch input size per cluster core, used when no file limit is given.
_BATCH_BYTES_PER_CORE = 256 << 20

# Deduplication state never expires, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing files and any added later."""
    path = table_path(folder, table)
    if not files.exists(spark, path):
        raise InputError(f"The feed {table} is missing: nothing at {path}")
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source accepts a single file only as a glob pattern.
    return reader.parquet(
        path if files.is_folder(spark, path) else table_path(folder, f"{{{table}}}")
    )


def deduplicate_stream(
    df: DataFrame, key: str, watermark_delay: str = "1 hour"
) -> DataFrame:
    """Keep one row per `key`. Duplicates can arrive arbitrarily late, so seen keys are retained without a watermark.

    Deduplication shuffles all rows for a key to one task. To limit skew, a salted pre-deduplication step keeps one
    row per key and input partition, and expires its state after `watermark_delay`. Its watermark uses the
    micro-batch start time rather than event time, so no row is ever dropped as late.
    """
    salted_df = df.withColumns(
        {"_salt": F.spark_partition_id(), "_read_at": F.current_timestamp()}
    )
    pre_deduplicated_df = salted_df.withWatermark(
        "_read_at", watermark_delay
    ).dropDuplicatesWithinWatermark([key, "_salt"])
    return pre_deduplicated_df.drop("_salt", "_read_at").dropDuplicates([key])


def checkpoint_path(store: TableStore, name: str) -> str:
    """Return the checkpoint location of a stream that writes to `store`. Each store generation gets a new one."""
    return files.join_path(store.location, "checkpoints", str(store.generation()), name)


def start_store_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    build_changes: Callable[[DataFrame], Changes],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits `build_changes(batch_df)` to `store` exactly once per micro-batch.

    Each commit records the query ID and batch ID, so a batch that Spark replays after a restart is detected and
    skipped. Any batch other than the last committed one or the next means that the checkpoint or the store was
    lost, replaced or rolled back. The query then fails, since continuing would lose or duplicate rows.
    With a trigger `interval` such as '1 minute' the query runs indefinitely; otherwise it stops once caught up.

    Stateful queries run without adaptive query execution. `materialize(batch_df, store.spark)` moves a batch back
    into the store's own session, where skewed keys are split. These temporary tables are dropped after the commit.
    """
    query_id_property = f"stream {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_id = store.progress(name)
        if store.properties().get(
            query_id_property, query_id
        ) != query_id or batch_id - last_batch_id not in (0, 1):
            raise InputError(
                f"The checkpoint of the stream {name} does not belong to the tables at {store.location}"
            )
        if batch_id == last_batch_id:
            # Stateful operators only update their state when the batch is computed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables():
            changes = replace(
                build_changes(batch_df), properties={query_id_property: query_id}
            )
            store.commit(changes, progress={name: batch_id})

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with unless_configured(
        store.spark,
        {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(store.spark)),
        },
    ):
        return writer.option("checkpointLocation", checkpoint_path(store, name)).start()
