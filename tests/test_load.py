"""Test loading, validation, layout optimization and clearing of a stored graph."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from termweave.model import GRAPH_TABLES
from termweave.operators import lookups
from termweave.operators.graph import dropped_edges, graph_view
from termweave.operators.keys import DuplicateKeyError
from termweave.operators.staging import cast_to_strings, stage
from termweave.plans.load import (
    clear_graph,
    optimize_graph_layout,
    load_source,
    load_staged,
)
from termweave.plans.validate import validate_graph
from termweave.sources.graph_store import GraphStore, report_path
from tests.support.comparing import to_multiset, collect_graph_rows
from tests.support.session import configured, get_final_plan
from tests.support.tables import OPEN, THREE_CONCEPTS, concept, link


@pytest.fixture
def three(source_of):
    return source_of(**THREE_CONCEPTS)


def count_stored_rows(location: Path) -> int:
    """Count the rows in all Parquet files under `location`, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in location.rglob("part-*.parquet")
    )


def test_report_counts_nodes_and_edges_and_profiles_sample_concept(
    spark, three, tmp_path
):
    load_source(three, tmp_path)
    report = validate_graph(spark, tmp_path, sample_id=1003)
    assert json.loads(Path(report_path(tmp_path)).read_text()) == report
    assert list(report["node_counts_by_label_combination"].items()) == [
        ("Domain", 2),
        ("Vocabulary", 2),
        ("Concept:Condition:Standard", 1),
        ("Concept:Drug", 1),
        ("Concept:Drug:Standard", 1),
    ]
    edge_counts = [
        ("FROM_VOCABULARY", 3),
        ("HAS_ANCESTOR", 1),
        ("IN_DOMAIN", 3),
        ("MAPS_TO", 1),
        ("TREATS", 1),
    ]
    assert list(report["relationship_counts_by_type"].items()) == edge_counts
    assert report["sample_concept_verification"] == {
        "concept_id": 1003,
        "name": "Pain Killer",
        "labels": ["Concept", "Drug"],
        "synonym_count": 0,
        "relationships_summary": {
            "FROM_VOCABULARY": {"count": 1, "sample_neighbors": ["RxNorm"]},
            "IN_DOMAIN": {"count": 1, "sample_neighbors": ["Drug"]},
            "MAPS_TO": {"count": 1, "sample_neighbors": ["Aspirin"]},
        },
        "ancestors_summary": {"count": 1, "sample_ancestors": ["Aspirin"]},
    }
    assert validate_graph(spark, tmp_path)["sample_concept_verification"] is None


def test_report_accepts_concept_id_zero_and_truncates_names_but_not_counts(
    spark, source_of, tmp_path
):
    source = source_of(
        concept=[concept(concept_id, f"name {concept_id}") for concept_id in range(9)],
        concept_relationship=[
            link(0, concept_id, "Akin to") for concept_id in range(1, 8)
        ],
        concept_ancestor=[(0, concept_id, 1, 1) for concept_id in range(1, 8)],
    )
    load_source(source, tmp_path)
    hub_profile, isolated_profile = (
        validate_graph(spark, tmp_path, concept_id)["sample_concept_verification"]
        for concept_id in (0, 8)
    )
    names = [f"name {concept_id}" for concept_id in range(1, 8)]
    assert hub_profile["relationships_summary"] == {
        "AKIN_TO": {"count": 7, "sample_neighbors": names[:3]}
    }
    assert hub_profile["ancestors_summary"] == {
        "count": 7,
        "sample_ancestors": names[:5],
    }
    assert isolated_profile["relationships_summary"] == {}
    assert isolated_profile["ancestors_summary"] == {"count": 0, "sample_ancestors": []}


def test_stored_graph_supports_lookups_and_sql(spark, three, tmp_path):
    graph = load_source(three, tmp_path)
    aspirin_df = lookups.find_concepts_by_name(graph.concept_nodes, "Aspirin")
    assert aspirin_df.select("valid_end_date", "synonyms").first() == (
        OPEN,
        ["acetylsalicylic acid"],
    )
    assert [
        row.ancestor_name for row in lookups.ancestors(graph, aspirin_df).collect()
    ] == ["Pain Killer"]
    assert to_multiset(lookups.descendants(graph, aspirin_df)) == to_multiset(
        [(1001, None, None)]
    )
    assert lookups.find_concepts_by_name(graph.concept_nodes, "aspirin").isEmpty()
    graph.create_views(prefix="stored_")
    join_clause = (
        "stored_edges JOIN stored_vertices ON kind = dst_kind AND node_key = dst"
    )
    assert spark.sql(f"SELECT count(*) FROM {join_clause}").first()[0] == 9


def test_reload_fully_overwrites_previous_graph(odd_source, three, tmp_path):
    load_source(odd_source, tmp_path)
    assert collect_graph_rows(load_source(three, tmp_path)) == collect_graph_rows(
        graph_view(three)
    )
    assert count_stored_rows(tmp_path) == 7 + 9


@pytest.mark.parametrize(
    ("table", "row", "violation"),
    [
        ("concept", concept(1001, "another name"), ("Concept", "1001", 2)),
        ("concept_domain", ("Drug", "Drug", 1), ("Domain", "Drug", 2)),
        ("vocabulary", ("RxNorm", "other", None, None, 0), ("Vocabulary", "RxNorm", 2)),
    ],
)
def test_duplicate_key_fails_load_without_modifying_files(
    source_of, three, tmp_path, table, row, violation
):
    load_source(three, tmp_path)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    with pytest.raises(DuplicateKeyError, match=violation[1]) as exc_info:
        load_source(
            source_of(**{**THREE_CONCEPTS, table: [*THREE_CONCEPTS[table], row]}),
            tmp_path,
        )
    assert to_multiset(exc_info.value.violations) == to_multiset([violation])
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_non_integer_ids_become_null_and_are_not_duplicate_keys(three, tmp_path):
    staging = stage(three)
    concepts_df = cast_to_strings(staging.concepts_optimized).replace(
        {"1001": "x", "1002": "1.5"}, subset="concept_id"
    )
    graph = load_staged(staging.replace(concepts_optimized=concepts_df), tmp_path)
    assert to_multiset(graph.concept_nodes.select("concept_id")) == to_multiset(
        [(None,), (None,), (1003,)]
    )
    assert graph.semantic_edges.isEmpty()


def test_failed_load_preserves_previous_graph_and_retry_succeeds(
    spark, odd_source, three, tmp_path
):
    previous_rows = collect_graph_rows(load_source(three, tmp_path))
    staging = stage(odd_source)
    invalid_df = staging.concept_relationship.withColumn(
        "valid_end_date", F.col("relationship_id")
    )
    with pytest.raises(DateTimeException):
        load_staged(staging.replace(concept_relationship=invalid_df), tmp_path)
    assert collect_graph_rows(GraphStore(spark, tmp_path).read()) == previous_rows
    assert collect_graph_rows(load_staged(staging, tmp_path)) == collect_graph_rows(
        graph_view(odd_source)
    )


def test_retained_and_dropped_edge_counts_sum_to_input_count(odd_source):
    staging = stage(odd_source)
    graph = graph_view(odd_source)
    dropped_counts = dict(dropped_edges(staging).groupBy("family").count().collect())
    inputs = {
        "in_domain": staging.concepts_optimized,
        "from_vocabulary": staging.concepts_optimized,
        "semantic": staging.concept_relationship,
        "ancestor": staging.concept_ancestor,
    }
    for family, input_df in inputs.items():
        assert (
            graph[f"{family}_edges"].count() + dropped_counts[family]
            == input_df.count()
        )


def test_layout_optimization_is_idempotent_and_preserves_data(
    spark, odd_source, tmp_path
):
    loaded_rows = collect_graph_rows(load_source(odd_source, tmp_path))
    assert collect_graph_rows(optimize_graph_layout(spark, tmp_path)) == loaded_rows
    assert collect_graph_rows(optimize_graph_layout(spark, tmp_path)) == loaded_rows


def test_layout_optimization_enables_data_skipping_for_lookups(
    spark, source_of, tmp_path
):
    rows = [
        concept(
            concept_id,
            standard="S" if concept_id % 2 else None,
            code=f"{concept_id * 7919 % 4001:04}",
        )
        for concept_id in range(4000)
    ]
    load_source(source_of(concept=rows), tmp_path)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        nodes_df = optimize_graph_layout(spark, tmp_path).concept_nodes
    paths = [urlparse(uri).path for uri in nodes_df.inputFiles()]
    id_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics for path in paths
    ]
    assert len(paths) >= 8
    assert sum(stats.min <= 1234 <= stats.max for stats in id_stats) <= 2
    bloom_probe_sql = "SELECT count(*) FROM parquet_bloom_probe(?, 'concept_code', '2000') WHERE NOT bloom_filter_excludes"
    assert duckdb.execute(bloom_probe_sql, [paths]).fetchall()[0][0] <= 2
    assert "EqualTo(concept_id,1234)" in get_final_plan(
        lookups.find_concepts_by_id(nodes_df, 1234)
    )
    assert "EqualTo(concept_code,2000)" in get_final_plan(
        lookups.find_concepts_by_code(nodes_df, "2000")
    )
    standard_df = GraphStore(spark, tmp_path).standard_concepts()
    assert "PartitionFilters: [isnotnull(is_standard" in get_final_plan(standard_df)
    assert standard_df.count() == 2000


def test_cleared_graph_preserves_schemas_and_can_be_reloaded(spark, three, tmp_path):
    load_source(three, tmp_path)
    schemas = {
        table: df.dtypes for table, df in optimize_graph_layout(spark, tmp_path).items()
    }
    assert {
        table: df.dtypes for table, df in clear_graph(spark, tmp_path).items()
    } == schemas
    assert count_stored_rows(tmp_path) == 0
    assert list(validate_graph(spark, tmp_path, sample_id=1001).values()) == [
        {},
        {},
        None,
    ]
    assert load_source(three, tmp_path).vertices().count() == 7


def test_reload_and_clear_invalidate_report(spark, three, tmp_path):
    load_source(three, tmp_path)
    for modify_graph in (
        lambda: load_source(three, tmp_path),
        lambda: clear_graph(spark, tmp_path),
    ):
        validate_graph(spark, tmp_path)
        modify_graph()
        assert json.loads(Path(report_path(tmp_path)).read_text()) is None


def test_rare_uncached_relationship_ids_are_normalized_to_edge_types(
    source_of, tmp_path
):
    source = source_of(
        concept=[concept(1)],
        concept_relationship=[link(1, 1, f"has {n}") for n in range(100)],
    )
    rel_types_df = load_source(source, tmp_path).semantic_edges.select("rel_type")
    assert to_multiset(rel_types_df) == to_multiset([(f"HAS_{n}",) for n in range(100)])


def test_clear_succeeds_on_missing_or_empty_graph(spark, tmp_path):
    clear_graph(spark, tmp_path)
    assert collect_graph_rows(clear_graph(spark, tmp_path)) == dict.fromkeys(
        GRAPH_TABLES, to_multiset([])
    )


def test_load_preserves_min_and_max_dates(source_of, tmp_path):
    row = (*concept(1)[:7], date(1, 1, 1), date(9999, 12, 31), None)
    nodes_df = load_source(source_of(concept=[row]), tmp_path).concept_nodes
    assert nodes_df.select("valid_start_date", "valid_end_date").first() == row[7:9]
