"""Collect task-level shuffle metrics from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the maximum shuffle rows read by a single task."""

    shuffled_rows: int
    shuffled_bytes: int
    most_read: int


def measure_shuffle(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run `action` and return its shuffle metrics. The event log is written to `log_dir`, which must be empty."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as event_log:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]
    return ShuffleMetrics(
        shuffled_rows=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        shuffled_bytes=sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        most_read=max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
    )
