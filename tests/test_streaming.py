"""Tests for streaming jobs across incremental input, restarts and crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from termweave.operators.graph import graph_view
from termweave.plans.load import clear_graph, load_source
from termweave.queries import streams
from termweave.sources.graph_store import GraphStore
from termweave.sources.store import Changes, TableStore
from termweave.streaming import edges, feeds, nodes
from termweave.streaming.feeds import read_table_stream
from tests.support.comparing import assert_matches_sql, to_multiset, collect_graph_rows
from tests.support.odd_vocabulary import generate_edge_case_vocabulary
from tests.support.tables import (
    THREE_CONCEPTS,
    append_parquet_file,
    concept,
    link,
    write_source,
)

FEEDS = {
    "stream_download_ingest": ["download_line"],
    "stream_edge_load": ["concept_relationship", "concept_ancestor"],
    "stream_pending_edges": ["relationship_revision", "concept_revision"],
    "stream_node_counts": ["concept"],
    "stream_concept_upsert": ["concept_revision"],
    "stream_graph_refresh": ["concept_revision", "relationship_revision"],
    "stream_synonym_fold": ["concept_synonym"],
    "stream_lookup_resolution": ["concept_lookup"],
    "stream_daily_lookup_misses": ["concept_lookup"],
}


def make_failing_commit(after_publishing: bool):
    original_commit = TableStore.commit

    def failing_commit(store, *args, **kwargs):
        if after_publishing:
            original_commit(store, *args, **kwargs)
        raise RuntimeError("crash made up for the test")

    return failing_commit


@pytest.mark.parametrize("name", FEEDS)
def test_stream_is_exactly_once_across_crashes(spark, tmp_path, monkeypatch, name):
    query = getattr(streams, name)
    reference_sql = getattr(streams, f"{name.upper()}_SQL")
    tables = generate_edge_case_vocabulary(seed=2)
    source_dir = write_source(
        tmp_path / "source",
        **{
            **tables,
            **{table_name: tables[table_name][0::3] for table_name in FEEDS[name]},
        },
    )
    store_path = str(tmp_path / "store")
    assert_matches_sql(query(spark, source_dir, store_path), source_dir, reference_sql)

    for batch_index, after_publishing in ((1, False), (2, True)):
        for table_name in FEEDS[name]:
            append_parquet_file(
                source_dir, table_name, tables[table_name][batch_index::3]
            )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "commit", make_failing_commit(after_publishing))
            query(spark, source_dir, store_path)
        assert_matches_sql(
            query(spark, source_dir, store_path), source_dir, reference_sql
        )


def test_state_advances_when_committed_batch_is_replayed(spark, tmp_path, monkeypatch):
    source_dir = write_source(tmp_path / "source", concept=[concept(1)])
    store_path = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", make_failing_commit(after_publishing=True))
        streams.stream_node_counts(spark, source_dir, store_path)
    append_parquet_file(source_dir, "concept", [concept(1), concept(2)])
    assert to_multiset(
        streams.stream_node_counts(spark, source_dir, store_path)
    ) == to_multiset([("Ailment:Concept:Standard", 2)])


def test_running_stream_updates_output_table(spark, tmp_path):
    source_dir = write_source(tmp_path / "source", concept=[concept(1)])
    store = TableStore(spark, tmp_path / "store")
    query = nodes.count_nodes(
        read_table_stream(spark, source_dir, "concept", files_per_batch=1),
        store,
        interval="100 milliseconds",
    )
    try:
        for count in (2, 3):
            append_parquet_file(source_dir, "concept", [concept(1), concept(count)])
            query.processAllAvailable()
            assert store.read(nodes.NODE_COUNTS).first().node_count == count
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        query.stop()


def test_edges_can_be_streamed_into_a_stored_graph(
    spark, folders, odd_source, tmp_path
):
    edge_tables = FEEDS["stream_edge_load"]
    graph = load_source(
        odd_source.replace(
            **{table: odd_source[table].limit(0) for table in edge_tables}
        ),
        tmp_path,
    )
    store = GraphStore(spark, tmp_path)
    edge_streams = (
        read_table_stream(spark, folders["odd"], table) for table in edge_tables
    )
    edges.load_edges(
        *edge_streams, graph.concept_nodes, store.tables
    ).awaitTermination()
    assert collect_graph_rows(store.read()) == collect_graph_rows(
        graph_view(odd_source)
    )
    rejected_count = store.tables.read(edges.REJECTED_EDGES).count()
    assert store.read().concept_edges().count() + rejected_count == sum(
        odd_source[table].count() for table in edge_tables
    )


def test_all_edges_are_reloaded_after_store_is_cleared(spark, tmp_path):
    source_dir = write_source(tmp_path / "source", **THREE_CONCEPTS)
    store_path = str(tmp_path / "store")
    initial_edges = to_multiset(streams.stream_edge_load(spark, source_dir, store_path))
    assert (
        initial_edges.total() == 3 and clear_graph(spark, store_path).edges().isEmpty()
    )
    assert (
        to_multiset(streams.stream_edge_load(spark, source_dir, store_path))
        == initial_edges
    )


def test_mismatched_checkpoint_is_rejected_without_data_loss(
    spark, tmp_path, monkeypatch
):
    source_dir = write_source(tmp_path / "source", **THREE_CONCEPTS)
    store_path = str(tmp_path / "store")
    streams.stream_edge_load(spark, source_dir, store_path)
    append_parquet_file(
        source_dir, "concept_relationship", [link(1001, 1003, "Akin to")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="does not belong"
    ):
        patch.setattr(
            feeds,
            "checkpoint_path",
            lambda store, name: str(tmp_path / "other checkpoint"),
        )
        streams.stream_edge_load(spark, source_dir, store_path)
    assert streams.stream_edge_load(spark, source_dir, store_path).count() == 4


def test_salted_deduplication_evicts_state_without_emitting_duplicates(spark, tmp_path):
    source_dir = write_source(tmp_path / "source")
    store = TableStore(spark, tmp_path / "store")
    for concept_count in range(1, 11):
        append_parquet_file(source_dir, "concept", map(concept, range(concept_count)))
    deduplicated_df = feeds.deduplicate_stream(
        read_table_stream(spark, source_dir, "concept", files_per_batch=1),
        "concept_id",
        "0 seconds",
    )
    query = feeds.start_store_stream(
        store,
        "ids",
        deduplicated_df,
        lambda batch_df: Changes(append={"ids": batch_df.select("concept_id")}),
    )
    query.awaitTermination()
    assert to_multiset(store.read("ids")) == to_multiset(
        [(concept_id,) for concept_id in range(10)]
    )
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert {op.operatorName for op in state_operators if op.numRowsRemoved} == {
        "dedupeWithinWatermark"
    }


def test_synonym_aggregation_matches_sql_after_many_batches(spark, tmp_path):
    source_dir = write_source(tmp_path / "source", concept=map(concept, range(3)))
    store = TableStore(spark, tmp_path / "s")
    for i in range(18):
        append_parquet_file(
            source_dir,
            "concept_synonym",
            [(0, f"name {i % 7}", 0), (i % 4, f"other {i}", 0)],
        )
    synonyms_df = read_table_stream(
        spark, source_dir, "concept_synonym", files_per_batch=1
    )
    nodes.aggregate_synonyms(
        synonyms_df, spark.range(3).toDF("concept_id"), store
    ).awaitTermination()
    aggregated_df = streams.stream_synonym_fold(spark, source_dir, store.location)
    assert_matches_sql(aggregated_df, source_dir, streams.STREAM_SYNONYM_FOLD_SQL)
