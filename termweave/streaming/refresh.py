"""Incremental refresh of an entire stored graph from revision streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.model import Source
from termweave.operators.combining import union_with_table_name
from termweave.plans.refresh import apply_revisions
from termweave.runtime.scratch import materialize
from termweave.sources.graph_store import GraphStore
from termweave.sources.store import Changes, TableStore
from termweave.streaming.feeds import start_store_stream


def follow_revisions(
    concept_revisions: DataFrame,
    link_revisions: DataFrame,
    source: Source,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of revisions to the graph in `store`, which was loaded from `source`."""
    feeds = {"concepts": concept_revisions, "links": link_revisions}

    def build_changes(batch_df: DataFrame) -> Changes:
        batch_df = materialize(batch_df, store.spark)
        revision_dfs = (
            batch_df.where(F.col("feed") == name).select(feed_df.columns)
            for name, feed_df in feeds.items()
        )
        # The refresh makes its own commit and is idempotent, so replaying it after a restart is safe.
        apply_revisions(source, *revision_dfs, GraphStore(store.spark, store.location))
        return Changes()

    return start_store_stream(
        store,
        "revisions",
        union_with_table_name(feeds, "feed"),
        build_changes,
        interval,
    )
