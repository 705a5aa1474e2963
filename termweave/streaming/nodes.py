"""Streaming jobs that maintain concept nodes, node counts and synonym lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.functions.naming import concept_labels, format_labels
from termweave.operators.combining import filter_by_known_concepts
from termweave.operators.revisions import VERSION_COLUMNS, to_change_records
from termweave.operators.staging import synonym_lists
from termweave.runtime.scratch import materialize
from termweave.schemas import CONCEPT
from termweave.sources.parquet import empty_table
from termweave.sources.store import Changes, TableStore
from termweave.sources.upserts import UpsertTable
from termweave.streaming.feeds import deduplicate_stream, start_store_stream

NODE_COUNTS = "node_counts"


def count_nodes(
    concepts: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `NODE_COUNTS`: the `node_count` per combination of `labels`, counting each concept once."""
    nodes_df = deduplicate_stream(
        concepts.select("concept_id", "domain_id", "standard_concept"), "concept_id"
    )
    counts_df = nodes_df.groupBy(format_labels(concept_labels()).alias("labels")).agg(
        F.count("*").alias("node_count")
    )
    return start_store_stream(
        store,
        NODE_COUNTS,
        counts_df,
        lambda batch_df: Changes(replace={NODE_COUNTS: batch_df}),
        interval,
        "complete",
    )


def current_nodes(store: TableStore) -> UpsertTable:
    """Return the table maintained by `upsert_nodes`."""
    return UpsertTable(store, "current_nodes", ["concept_id"], VERSION_COLUMNS)


def upsert_nodes(
    revisions: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert labeled nodes into `current_nodes`, seeded from `concepts`. Revisions may be late or duplicated."""

    def to_nodes(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("concept_name", "name").withColumn(
            "labels", concept_labels()
        )

    table = current_nodes(store)
    changes_df = to_nodes(to_change_records(revisions))
    if not table.exists():
        table.start(
            to_nodes(concepts.select(CONCEPT.names).distinct()),
            empty_table(store.spark, changes_df.schema),
        )
    return start_store_stream(store, table.name, changes_df, table.merging, interval)


def current_synonyms(store: TableStore) -> UpsertTable:
    """Return the table maintained by `aggregate_synonyms`: a sorted array of synonym `names` per `concept_id`."""
    return UpsertTable(store, "synonym_lists", ["concept_id"], ["folded_in"])


def aggregate_synonyms(
    synonyms: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the synonym lists of the known `concepts`. Each batch reads and writes only the lists it extends."""
    table = current_synonyms(store)

    def with_change_columns(synonym_lists_df: DataFrame) -> DataFrame:
        version = F.lit(store.progress(table.name) + 1).cast("long")
        return synonym_lists_df.withColumns(
            {"folded_in": version, "deleted": F.lit(False)}
        )

    def build_changes(batch_df: DataFrame) -> Changes:
        incoming_df = materialize(
            synonym_lists(filter_by_known_concepts(batch_df, concepts, ["concept_id"])),
            store.spark,
        )
        existing_df = table.rows_for(incoming_df).selectExpr(
            "concept_id", "names AS earlier"
        )
        merged_df = incoming_df.join(existing_df, "concept_id", "left")
        merged_df = merged_df.selectExpr(
            "concept_id",
            "sort_array(concat(coalesce(earlier, array()), names)) AS names",
        )
        return table.merging(with_change_columns(merged_df))

    if not table.exists():
        empty_df = with_change_columns(
            synonym_lists(empty_table(store.spark, synonyms.schema))
        )
        table.start(empty_df, empty_df)
    return start_store_stream(
        store,
        table.name,
        synonyms.select("concept_id", "concept_synonym_name"),
        build_changes,
        interval,
    )
