"""Test incremental refresh of a stored graph, and lookups before and after a refresh."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from termweave.operators import lookups
from termweave.operators.graph import graph_view
from termweave.operators.revisions import split_revision_batches, build_latest_release
from termweave.plans.load import optimize_graph_layout, load_source
from termweave.plans.lookup import run_lookup
from termweave.plans.migration import Migration
from termweave.plans.refresh import apply_revisions, refresh_graph
from termweave.plans.validate import reconcile_graph
from termweave.queries.releases import (
    MERGE_CONCEPT_REVISIONS_SQL,
    MERGE_RELATIONSHIP_REVISIONS_SQL,
)
from termweave.schemas import CONCEPT, CONCEPT_RELATIONSHIP, InputError
from termweave.sources.graph_store import GraphStore
from termweave.sources.store import Changes
from tests.support.comparing import to_multiset, collect_graph_rows, run_sql
from tests.support.session import configured, get_final_plan
from tests.support.tables import THREE_CONCEPTS, concept, create_dataframe, link


def make_change_record(revision_id: int, operation: str, row: tuple) -> tuple:
    return (revision_id, datetime(2025, 1, revision_id), operation, *row)


def feeds(source, condition: str = "true"):
    return source.concept_revision.where(condition), source.relationship_revision.where(
        condition
    )


def get_data_file_mtimes(location: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in location.rglob("part-*.parquet")}


def find_table_scans(df, table_pattern: str) -> list[str]:
    """Return the query plan's FileScan lines for tables whose names match the regex `table_pattern`."""
    scans = re.findall(
        rf"FileScan .*/(?:{table_pattern})(?:_added)?/[ab]\b.*",
        df._jdf.queryExecution().toString(),
    )
    assert scans
    return scans


def test_out_of_order_refresh_matches_full_load_of_merged_tables(
    spark, folders, odd_source, tmp_path
):
    merged_source = odd_source.replace(
        concept=create_dataframe(
            spark, run_sql(folders["odd"], MERGE_CONCEPT_REVISIONS_SQL)[1], CONCEPT
        ),
        concept_relationship=create_dataframe(
            spark,
            run_sql(folders["odd"], MERGE_RELATIONSHIP_REVISIONS_SQL)[1],
            CONCEPT_RELATIONSHIP,
        ),
    )
    concept_batches, link_batches = (
        split_revision_batches(feed, 3) for feed in feeds(odd_source)
    )
    load_source(odd_source, tmp_path)
    optimize_graph_layout(spark, tmp_path)
    for concept_batch, link_batch in zip(reversed(concept_batches), link_batches):
        refresh_graph(odd_source, concept_batch, link_batch, tmp_path)
    assert collect_graph_rows(GraphStore(spark, tmp_path).read()) == collect_graph_rows(
        graph_view(merged_source)
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    replay_report = refresh_graph(odd_source, *feeds(odd_source), tmp_path).collect()
    assert all(
        row.edges_before == row.edges_after
        and row.pairs_added == row.pairs_removed == 0
        for row in replay_report
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before

    load_source(odd_source, tmp_path)
    refresh_graph(odd_source, *feeds(odd_source), tmp_path)
    assert collect_graph_rows(GraphStore(spark, tmp_path).read()) == collect_graph_rows(
        graph_view(merged_source)
    )


@pytest.mark.parametrize("compact_every", [2, 16])
def test_deleting_and_reinserting_concept_removes_and_restores_current_edges(
    spark, source_of, tmp_path, compact_every
):
    operations_by_day = {1: "delete", 3: "upsert", 4: "delete", 5: "upsert"}
    transient_link = link(1002, 1001, "Akin to")
    source = source_of(
        **THREE_CONCEPTS,
        concept_revision=[
            make_change_record(day, operation, concept(1001, f"day {day}", "Drug"))
            for day, operation in operations_by_day.items()
        ],
        relationship_revision=[
            make_change_record(2, "upsert", transient_link),
            make_change_record(4, "delete", transient_link),
        ],
    )
    load_source(source, tmp_path, lookup_layout=True)
    store = GraphStore(spark, tmp_path, compact_every)
    for day in range(1, 6):
        graph = apply_revisions(source, *feeds(source, f"revision_id = {day}"), store)
        concept_revisions_df, link_revisions_df = feeds(source, f"revision_id <= {day}")
        expected = graph_view(
            build_latest_release(
                source.replace(
                    concept_revision=concept_revisions_df,
                    relationship_revision=link_revisions_df,
                )
            )
        )
        assert (to_multiset(graph.vertices()), to_multiset(graph.edges())) == (
            to_multiset(expected.vertices()),
            to_multiset(expected.edges()),
        )
    assert store.tables.read("concept_nodes_added").count() == (
        1 if compact_every == 2 else 2
    )
    assert "PartitionFilters: [isnotnull(is_standard" in get_final_plan(
        store.standard_concepts()
    )


def test_link_revisions_are_append_only_and_preserve_edge_type_naming_style(
    spark, source_of, tmp_path
):
    links = [
        link(1001, 1002, "Has shape (OSK)"),
        link(1002, 1003, "Has shape (OSK)"),
        link(1003, 1002, "a__b"),
    ]
    source = source_of(
        **{**THREE_CONCEPTS, "concept_relationship": links[:1]},
        relationship_revision=[
            make_change_record(day, "upsert", links[day]) for day in (1, 2)
        ],
    )
    load_source(source, tmp_path, style="online")
    for day in (1, 2):
        mtimes_before = get_data_file_mtimes(tmp_path)
        report_df = refresh_graph(
            source, *feeds(source, f"revision_id = {day}"), tmp_path
        )
        assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert to_multiset(report_df) == to_multiset(
        [("HAS_SHAPE_OSK_", 2, 2, 0, 0), ("A__B", 0, 1, 1, 0)]
    )
    assert [path.name for path in tmp_path.glob("*_added")] == ["semantic_edges_added"]
    assert (
        reconcile_graph(build_latest_release(source), tmp_path)
        .where("missing + unexpected > 0")
        .isEmpty()
    )


def test_refresh_rejects_bulk_imported_graph_until_reloaded(spark, source_of, tmp_path):
    source = source_of(
        **THREE_CONCEPTS,
        relationship_revision=[
            make_change_record(1, "delete", link(1001, 1002, "treats"))
        ],
    )
    migration = Migration(spark, tmp_path)
    migration.offline(source)
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(InputError, match="bulk files"):
        refresh_graph(source, *feeds(source), migration.location)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    load_source(source, migration.location)
    assert ("TREATS", 1, 0, 0, 1) in to_multiset(
        refresh_graph(source, *feeds(source), migration.location)
    )


def test_lookups_and_traversals_use_data_skipping_after_load_and_refresh(
    spark, source_of, tmp_path
):
    source = source_of(
        concept=[
            concept(
                concept_id,
                standard="S" if concept_id % 2 else None,
                code=str(concept_id),
            )
            for concept_id in range(4_000)
        ],
        concept_relationship=[
            link(concept_id, concept_id * 7 % 4_000, "Akin to")
            for concept_id in range(4_000)
        ],
        concept_ancestor=[
            (concept_id * 1_999 % 4_000, concept_id, 1, 1)
            for concept_id in range(4_000)
        ],
        concept_revision=[
            make_change_record(
                1, "upsert", concept(2, "moved", "Standard", standard=None, code="1")
            )
        ],
        relationship_revision=[
            make_change_record(1, "upsert", link(2, 1, "has-ancestor"))
        ],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        loaded_graph = load_source(source, tmp_path, lookup_layout=True)
    paths = [urlparse(uri).path for uri in loaded_graph.ancestor_edges.inputFiles()]
    bloom_probe_sql = "SELECT count(*) FROM parquet_bloom_probe(?, 'dst', 1999) WHERE NOT bloom_filter_excludes"
    assert (
        len(paths) >= 8
        and duckdb.execute(bloom_probe_sql, [paths]).fetchall()[0][0] <= 2
    )

    for graph in (
        loaded_graph,
        apply_revisions(source, *feeds(source), GraphStore(spark, tmp_path)),
    ):
        for traverse, filter_col in (
            (lookups.out_neighbors, "src"),
            (lookups.ancestors, "src"),
            (lookups.descendants, "dst"),
        ):
            neighbors_df = traverse(graph, 1)
            assert all(
                f"EqualTo({filter_col},1)" in scan
                for scan in find_table_scans(neighbors_df, r"\w+_edges")
            )
            assert all(
                re.search(r"(EqualTo|In)\(concept_id", scan)
                for scan in find_table_scans(neighbors_df, "concept_nodes")
            )
        by_code_df = lookups.find_concepts_by_code(graph.concept_nodes, "1")
        assert all(
            "EqualTo(concept_code,1)" in scan
            for scan in find_table_scans(by_code_df, "concept_nodes")
        )
        assert "PartitionFilters: [isnotnull(is_standard" in get_final_plan(
            lookups.find_nodes_by_label(graph, "Standard")
        )

    def lookup_concept_ids(lookup_type: str, value=None) -> list[int]:
        return sorted(
            row.concept_id
            for row in run_lookup(spark, tmp_path, lookup_type, value).collect()
        )

    assert [
        lookup_concept_ids(lookup_type, 1)
        for lookup_type in ("id", "code", "out", "in")
    ] == [[1], [1, 2], [7, 1_999], [2, 1_999]]
    assert lookup_concept_ids("standard") == [1, 2, *range(3, 4_000, 2)]
    with pytest.raises(InputError):
        lookup_concept_ids("out")


def test_deletes_persist_in_graph_refreshed_without_deleted_concepts_table(
    spark, source_of, tmp_path
):
    source = source_of(
        concept=map(concept, range(4)),
        concept_ancestor=[(0, concept_id, 1, 1) for concept_id in range(4)],
        concept_revision=[
            make_change_record(concept_id, "delete", concept(concept_id))
            for concept_id in (1, 2)
        ],
    )
    load_source(source, tmp_path)
    store = GraphStore(spark, tmp_path)
    apply_revisions(source, *feeds(source, "revision_id = 1"), store)
    truncated_tables = {
        "deleted_concepts": store.tables.read("deleted_concepts").limit(0)
    }
    pending_tables = [
        name
        for name in store.tables.properties()["pending"]
        if name not in truncated_tables
    ]
    store.tables.commit(
        Changes(replace=truncated_tables, properties={"pending": pending_tables})
    )
    assert to_multiset(store.read().ancestor_edges.select("src")) == to_multiset(
        [(0,), (2,), (3,)]
    )
    graph = apply_revisions(source, *feeds(source, "revision_id = 2"), store)
    assert to_multiset(graph.ancestor_edges.select("src")) == to_multiset([(0,), (3,)])
