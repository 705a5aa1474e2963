"""Upsert later releases into stored copies of the concept and relationship tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from termweave.operators.revisions import VERSION_COLUMNS, to_change_records
from termweave.schemas import LINK_KEY, SCHEMAS
from termweave.sources.parquet import empty_table
from termweave.sources.store import TableStore
from termweave.sources.upserts import UpsertTable


def _merge(
    table_name: str,
    keys: Sequence[str],
    revision_table: str,
    initial_df: DataFrame,
    batches: Iterable[DataFrame],
    location: str,
) -> DataFrame:
    store = TableStore(initial_df.sparkSession, location)
    table = UpsertTable(store, table_name, keys, VERSION_COLUMNS)
    if not table.exists():
        table.start(
            initial_df,
            to_change_records(empty_table(store.spark, SCHEMAS[revision_table])),
        )
    for batch in batches:
        store.commit(table.merging(to_change_records(batch)))
    return table.read().drop("released_at")


def merge_concepts(
    concepts: DataFrame, batches: Iterable[DataFrame], location: str
) -> DataFrame:
    """Upsert batches of concept revisions into the table at `location`, initialized from deduplicated `concepts`.

    Returns the table with each row's latest `revision_id`. Each batch is one commit, so an interrupted merge
    leaves a readable table. A late or replayed batch never overwrites a newer revision.
    """
    return _merge(
        "concept",
        ["concept_id"],
        "concept_revision",
        concepts.distinct(),
        batches,
        location,
    )


def merge_relationships(
    relationships: DataFrame, batches: Iterable[DataFrame], location: str
) -> DataFrame:
    """Upsert link revisions as in `merge_concepts`. Revised links have at most one row; others keep any duplicates."""
    return _merge(
        "concept_relationship",
        LINK_KEY,
        "relationship_revision",
        relationships,
        batches,
        location,
    )
