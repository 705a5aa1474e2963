"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes. A key is assigned to the first node clockwise from
its hash whose shard has spare capacity. All keys on the arc before a node probe the same sequence of shards, so
overflow is resolved on per-arc counts and each row only needs its rank within its arc. No UDFs are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.crowds import salt_skewed_keys
from termweave.llm.texts import wrap_rows, unwrap_rows
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_metrics,
    scan_together,
)
from termweave.runtime.session import get_shuffle_partitions

# Limits the size of the ring tables, which are broadcast and sorted in a single task.
_MAX_RING_POINTS = 1 << 20
_RING_START, _RING_END = -(1 << 63), (1 << 63) - 1


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return one row per arc of the ring, with its inclusive range from `start` to `point` and its `owner` shard."""
    nodes = spark.range(num_shards, numPartitions=1).select(
        F.col("id").cast("int").alias("owner"),
        F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("replica"),
    )
    points = nodes.select("owner", F.xxhash64("owner", "replica").alias("point"))
    wraparound = points.agg(
        F.min_by("owner", "point").alias("owner"), F.lit(_RING_END).alias("point")
    )
    start = F.coalesce(
        F.lag("point").over(Window.orderBy("point")) + 1, F.lit(_RING_START)
    )
    return points.unionByName(wraparound).withColumn("start", start)


def _assign_pending_rows(arc_state: DataFrame) -> DataFrame:
    """Assign each arc's `waiting` rows to the next shard with capacity (`target`), filling it in ring order."""
    first_available = F.min(
        F.when(
            F.expr("load < capacity"), F.struct("point", "owner", "load", "capacity")
        )
    )
    target = F.coalesce(
        first_available.over(Window.orderBy(F.desc("point"))),
        first_available.over(Window.partitionBy()),
    )
    preceding_rows = F.sum("waiting").over(
        Window.partitionBy("target.owner").orderBy("point")
    ) - F.col("waiting")
    assignments = arc_state.withColumn("target", target).withColumn(
        "first_slot", F.col("target.load") + preceding_rows
    )
    return assignments.withColumn(
        "taken", F.expr("least(waiting, greatest(target.capacity - first_slot, 0))")
    )


def _allocate_shard_ranges(arc_state: DataFrame) -> DataFrame:
    """Map each arc's rank ranges to a `shard`. Every iteration except the last fills at least one more shard."""
    iterations, pending = [], True
    while pending:
        assignments, metrics = materialize_with_metrics(
            _assign_pending_rows(arc_state), waiting=F.expr("sum(waiting - taken)")
        )
        iterations.append(assignments)
        pending = metrics["waiting"]
        added_load = assignments.groupBy("target.owner").agg(
            F.sum("taken").alias("gain")
        )
        arc_state = assignments.join(
            F.broadcast(added_load), "owner", "left"
        ).selectExpr(
            "point",
            "owner",
            "capacity",
            "load + coalesce(gain, 0) AS load",
            "waiting - taken AS waiting",
            "placed + taken AS placed",
        )
    rank_ranges = scan_together(iterations).where("taken > 0")
    rank_ranges = materialize(
        rank_ranges.selectExpr(
            "point", "placed", "taken", "target.owner AS shard", "first_slot"
        )
    )
    drop_scratch_tables(*iterations)
    return rank_ranges


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    crowd: int = 10_000,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard. Rows are shuffled once.

    Total capacity is `1 + slack` times the row count, split evenly across shards. With no slack, shard sizes differ
    by at most one row. More slack means fewer keys overflow and fewer move when shards or rows are added.

    Every row is assigned, including duplicates and null keys. Rows with the same key stay on one shard until it is
    full, and are ordered by a hash of their content. Keys with more than `crowd` rows are salted across several
    tasks, so the order of their rows also depends on the input order.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > _MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs between 1 and {_MAX_RING_POINTS} points, and a slack of 0 or more"
        )
    spark = df.sparkSession
    arcs = materialize(build_hash_ring(spark, num_shards, virtual_nodes))

    # Equal-width sectors turn the arc range lookup into an equi-join and split long arcs into smaller windows.
    shift = (
        64
        - max(
            num_shards * virtual_nodes, 16 * get_shuffle_partitions(spark)
        ).bit_length()
    )
    sectors = F.explode(
        F.sequence(F.shiftright("start", shift), F.shiftright("point", shift))
    )
    hashed = salt_skewed_keys(
        wrap_rows(df, position=F.xxhash64(key)), "position", crowd
    )
    hashed = hashed.withColumn("sector", F.shiftright("position", shift))
    hashed = hashed.join(
        F.broadcast(arcs.select("start", "point", sectors.alias("sector"))), "sector"
    )
    hashed = hashed.where("position BETWEEN start AND point")

    partition_keys = ["point", "sector", "lane"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("point").orderBy("sector", "lane")
    ) - F.col("count")
    partition_counts, metrics = materialize_with_metrics(
        hashed.groupBy(*partition_keys).count().withColumn("earlier", rank_offset),
        total=F.sum("count"),
    )
    base_capacity, remainder = divmod(
        math.ceil((metrics["total"] or 0) * (1 + slack)), num_shards
    )
    arc_counts = partition_counts.groupBy("point").agg(F.sum("count").alias("waiting"))
    arc_state = arcs.join(F.broadcast(arc_counts), "point", "left").selectExpr(
        "point",
        "owner",
        f"{base_capacity}L + int(owner < {remainder}) AS capacity",
        "0L AS load",
        "coalesce(waiting, 0) AS waiting",
        "0L AS placed",
    )

    # Spark can't hash map columns, so cast rows that contain one to a string first.
    content = (
        F.col("row").cast("string")
        if "map<" in df.schema.simpleString()
        else F.col("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("position", F.xxhash64(content))
    )
    # The window partitions are not skewed, and a plain join on the same keys avoids shuffling the rows again.
    ranked = (
        hashed.withColumn("place", row_number)
        .join(partition_counts, partition_keys)
        .withColumn("rank", F.expr("earlier + place - 1"))
    )
    assigned = ranked.join(
        F.broadcast(_allocate_shard_ranges(arc_state)), "point"
    ).where("rank >= placed AND rank < placed + taken")
    return unwrap_rows(
        assigned, shard=F.col("shard"), slot=F.expr("first_slot + rank - placed")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
