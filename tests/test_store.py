"""Tests for table store commits and keyed upserts."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from termweave.operators.revisions import (
    VERSION_COLUMNS,
    split_revision_batches,
    to_change_records,
)
from termweave.plans.merge import merge_concepts
from termweave.queries.releases import (
    MERGE_CONCEPT_REVISIONS_SQL,
    MERGE_RELATIONSHIP_REVISIONS_SQL,
)
from termweave.schemas import LINK_KEY, InputError
from termweave.sources.store import Changes, TableStore
from termweave.sources.upserts import UpsertTable
from tests.support.comparing import assert_matches_sql
from tests.support.session import get_final_plan


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path)


def ids(store: TableStore, table_name: str) -> list[int]:
    return sorted(row.id for row in store.read(table_name).collect())


def test_table_supports_append_and_overwrite_from_itself(spark, store):
    store.commit(Changes(append={"t": spark.range(2)}))
    store.commit(Changes(append={"t": spark.range(1, 3)}))
    assert (ids(store, "t"), store.appended_batches("t")) == ([0, 1, 1, 2], 1)
    store.compact("t")
    assert (ids(store, "t"), store.appended_batches("t")) == ([0, 1, 1, 2], 0)
    for _ in range(2):
        store.commit(
            Changes(replace={"t": store.read("t").selectExpr("id + 10 AS id")})
        )
    assert ids(store, "t") == [20, 21, 21, 22]


def test_appended_batches_are_compacted_into_few_directories(spark, store, tmp_path):
    for i in range(76):
        store.commit(Changes(append={"t": spark.range(i, i + 1, numPartitions=1)}))
    assert ids(store, "t") == list(range(76))
    assert (
        len({path.rpartition("/")[0] for path in store.read("t").inputFiles()})
        == 1 + 1 + 1 + 3
    )
    assert len(list(tmp_path.glob("t/a/_appended/*"))) <= 15


def test_failed_commit_publishes_nothing(spark, store):
    store.commit(
        Changes(replace={"t": spark.range(1), "u": spark.range(1)}),
        progress={"feed": 0},
    )
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("long").alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        store.commit(
            Changes(append={"t": spark.range(5, 7)}, replace={"u": failing_df}),
            progress={"feed": 1},
        )
    assert (ids(store, "t"), ids(store, "u"), store.progress("feed")) == ([0], [0], 0)
    store.commit(Changes(append={"t": spark.range(8, 9)}))
    assert ids(store, "t") == [0, 8]


def test_truncated_manifest_falls_back_to_previous_commit(spark, store, tmp_path):
    store.commit(Changes(replace={"t": spark.range(1)}))
    store.commit(Changes(replace={"t": spark.range(2)}))
    latest_manifest = max(
        tmp_path.glob("manifest-*.json"),
        key=lambda path: json.loads(path.read_text())["commit"],
    )
    latest_manifest.write_text(latest_manifest.read_text()[:25])
    assert ids(store, "t") == [0]


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(InputError, match="No table t"):
        store.read("t")


@pytest.mark.parametrize("compact_every", [2, 16])
def test_upsert_handles_out_of_order_and_replayed_batches(
    folders, odd_source, store, compact_every
):
    table = UpsertTable(store, "links", LINK_KEY, VERSION_COLUMNS, compact_every)
    batches = [
        to_change_records(batch_df)
        for batch_df in split_revision_batches(odd_source.relationship_revision, 3)
    ]
    table.start(odd_source.concept_relationship, batches[0])
    for batch_index in (2, 0, 2, 1, 0):
        store.commit(table.merging(batches[batch_index]))
    assert_matches_sql(
        table.read().drop("released_at"),
        folders["odd"],
        MERGE_RELATIONSHIP_REVISIONS_SQL,
    )


def test_failed_merge_can_be_retried(folders, odd_source, tmp_path):
    batches = split_revision_batches(odd_source.concept_revision, 3)
    failing_df = batches[1].withColumn(
        "concept_name", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        merge_concepts(odd_source.concept, [batches[0], failing_df], tmp_path)
    assert not merge_concepts(odd_source.concept, [], tmp_path).isEmpty()
    assert_matches_sql(
        merge_concepts(odd_source.concept, batches, tmp_path),
        folders["odd"],
        MERGE_CONCEPT_REVISIONS_SQL,
    )


@pytest.mark.parametrize(
    ("count", "pushed"), [(3, "In(id, [5"), (300, "GreaterThanOrEqual(id,5)")]
)
def test_key_lookup_pushes_filter_down_to_scan(spark, store, count, pushed):
    table = UpsertTable(store, "t", ["id"], ["version"])
    table.start(
        spark.range(1_000).toDF("id"),
        spark.range(0).selectExpr("id", "1 AS version", "false AS deleted"),
    )
    result_df = table.rows_for(spark.range(5, 5 + count))
    assert sorted(row.id for row in result_df.collect()) == list(range(5, 5 + count))
    assert pushed in get_final_plan(result_df)
