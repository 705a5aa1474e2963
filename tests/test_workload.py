"""Tests for shuffle volume and skew when tables are too large to broadcast."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.learning.embeddings import embed_concepts
from termweave.operators.graph import graph_view, staging_view
from termweave.operators.near_duplicates import find_near_duplicates
from termweave.operators.profiles import build_source_profiles
from termweave.operators.search import search_terms
from termweave.operators.statistics import count_edges_by_type, top_hubs
from termweave.plans.load import load_source, quarantine_dropped_edges
from termweave.plans.lookup import run_lookup
from termweave.plans.migration import Migration
from termweave.plans.refresh import apply_revisions
from termweave.runtime.scratch import materialize
from termweave.runtime.session import use_small_partitions
from termweave.sources.graph_store import GraphStore
from termweave.sources.parquet import read_source
from tests.support.comparing import assert_matches_sql, to_multiset
from tests.support.session import configured
from tests.support.tables import concept, create_dataframe, link, write_source
from tests.support.work import measure_shuffle
from tests.test_queries import QUERIES, SQL_STATEMENTS

NUM_CONCEPTS = 1_000
NUM_EDGES = 30_000
CHAIN_LENGTH = 20_000


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def hub_folder(tmp_path_factory) -> str:
    """Write a skewed source: half of the relationship and ancestor rows point to concept 0, and a few are dangling."""
    endpoints = [
        (n // 30, 0 if n % 2 else n % (NUM_CONCEPTS + 9)) for n in range(NUM_EDGES)
    ]
    release = (1, datetime(2025, 1, 1))
    return write_source(
        tmp_path_factory.mktemp("hub"),
        concept=[concept(n, f"term {n}") for n in range(NUM_CONCEPTS)],
        concept_relationship=[link(src, dst, "Akin to") for src, dst in endpoints],
        concept_ancestor=[(dst, src, 1, 1) for src, dst in endpoints],
        concept_revision=[(*release, "upsert", *concept(5, "renamed"))],
        relationship_revision=[(*release, "delete", *link(1, 0, "Akin to"))],
    )


@pytest.fixture
def checked_work(spark, hub_folder, tmp_path):
    """Return a function that checks a query against its SQL on the skewed source and returns its `ShuffleMetrics`."""
    return lambda name: measure_shuffle(
        spark,
        tmp_path,
        lambda: assert_matches_sql(
            QUERIES[name](spark, hub_folder), hub_folder, SQL_STATEMENTS[name]
        ),
    )


def test_embeddings_distribute_hub_edges_and_match_matrix_product(
    spark, source_of, tmp_path
):
    num_concepts, actual = 3_000, {}
    pairs = (
        [(0, n) for n in range(1, num_concepts - 1)]
        + [(1, n) for n in range(2, 600)]
        + [(700, 701)]
    )
    source = source_of(
        concept=map(concept, range(num_concepts)),
        concept_relationship=[link(*pair, "In") for pair in pairs],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        metrics = measure_shuffle(
            spark,
            tmp_path,
            lambda: actual.update(embed_concepts(source, dimensions=8).collect()),
        )
    signs_df = spark.range(num_concepts).selectExpr(
        *(f"getbit(xxhash64(0, 0, id), {axis}) * 2 - 1" for axis in range(8))
    )
    vectors = np.array(signs_df.collect())
    total = 0
    adjacency = np.eye(num_concepts)
    for a, b in pairs:
        adjacency[a, b] = adjacency[b, a] = 1
    for _ in range(3):
        vectors = adjacency / np.sqrt(adjacency.sum(axis=0)) @ vectors
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        total += vectors
    assert np.allclose(
        [actual[n] for n in range(num_concepts)],
        total / np.linalg.norm(total, axis=1, keepdims=True),
        atol=1e-5,
    )
    assert metrics.most_read < 0.75 * num_concepts


def test_degree_distribution_does_not_shuffle_edges(checked_work):
    assert checked_work("degree_distribution").shuffled_rows < NUM_EDGES


@pytest.mark.parametrize("most_bytes", [0, 1 << 20])
def test_endpoint_validation_matches_sql_with_and_without_broadcasting_unknown_ids(
    spark, folders, monkeypatch, most_bytes
):
    monkeypatch.setattr("termweave.operators.ends.LARGEST_KEY_TABLE_BYTES", most_bytes)
    assert_matches_sql(
        QUERIES["graph_edges"](spark, folders["odd"]),
        folders["odd"],
        SQL_STATEMENTS["graph_edges"],
    )


def test_graph_comparison_is_distributed_across_tasks(checked_work):
    metrics = checked_work("graph_staleness")
    assert metrics.most_read < 1.2 * NUM_EDGES and metrics.shuffled_rows < 8 * NUM_EDGES


def test_neighbour_name_join_avoids_hub_skew(spark, checked_work):
    # AQE would otherwise coalesce the few hundred kilobytes of join output into one task, regardless of key.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert checked_work("relationships_summary").most_read < NUM_EDGES


def test_rule_mining_enumerates_each_triangle_once(spark, tmp_path_factory):
    clique_size, actual = 80, []
    links = [
        link(a, b, "Akin to")
        for a, b in product(range(clique_size), repeat=2)
        if a != b
    ]
    # Add many paths with no closing edge so the pattern does not become a rule, whose paths would be enumerated.
    links += [
        link(*endpoints, "Akin to")
        for n in range(clique_size, 1_500)
        for endpoints in ((n, 0), (0, n))
    ][1:]
    folder = write_source(
        tmp_path_factory.mktemp("in"),
        concept=map(concept, range(1_500)),
        concept_relationship=links,
    )
    predict_links = QUERIES["predict_missing_links"]
    metrics = measure_shuffle(
        spark,
        tmp_path_factory.mktemp("log"),
        lambda: actual.extend(predict_links(spark, folder).collect()),
    )
    assert actual == [
        (
            clique_size,
            1,
            0,
            "Akin to",
            (len(links) - 1) / (len(links) + 5),
            "reverse of Akin to",
        )
    ]
    assert metrics.shuffled_rows < clique_size**3 / 3


def test_streaming_load_does_not_shuffle_edges(checked_work):
    assert checked_work("stream_edge_load").shuffled_rows < NUM_EDGES


def test_schema_summary_labels_edges_across_multiple_tasks(checked_work):
    assert checked_work("graph_schema_summary").most_read < 0.7 * NUM_EDGES


def test_concept_profiles_avoid_hub_skew(checked_work):
    assert checked_work("concept_profile").most_read < NUM_EDGES


def test_full_reload_does_not_shuffle_edges(checked_work):
    # Each of the two loads also shuffles 10,000 relationship type spellings, regardless of input size.
    assert checked_work("graph_full_reload").shuffled_rows - 2 * 10_000 < NUM_EDGES


def test_offline_migration_compresses_files_and_shuffles_edges_only_for_sorting(
    spark, hub_folder, tmp_path
):
    migration = Migration(spark, tmp_path / "work")
    metrics = measure_shuffle(
        spark, tmp_path, lambda: migration.offline(read_source(spark, hub_folder))
    )
    assert metrics.shuffled_rows < 4 * NUM_EDGES
    for folder in ("staging", "bulk"):
        assert {path.suffix for path in tmp_path.glob(f"work/{folder}/*/part-*")} == {
            ".gz"
        }


def test_top_hubs_does_not_shuffle_edges(checked_work):
    assert checked_work("top_hubs").shuffled_rows < NUM_EDGES


def test_large_refresh_report_does_not_shuffle_edges_per_key_type(checked_work):
    assert checked_work("graph_incremental_refresh").shuffled_rows < 7 * NUM_EDGES


def test_splitting_oversized_buckets_does_not_inflate_shuffle(spark, tmp_path):
    rng, actual = random.Random(0), []
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(40)]
    names = sorted({" ".join(rng.sample(words, 8)) for _ in range(1_500)})
    names = sorted(names + [f"{name} x" for name in names[:20]])
    texts_df = create_dataframe(spark, [(name,) for name in names], "text string")
    metrics = measure_shuffle(
        spark,
        tmp_path,
        lambda: actual.extend(
            find_near_duplicates(texts_df, "text", crowd=20).collect()
        ),
    )
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(names, 2)
    )
    assert sorted(actual) == [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert metrics.shuffled_rows < 35 * len(names)


def test_indexed_graph_shuffles_edges_once_on_load(checked_work):
    assert checked_work("indexed_graph_lifecycle").shuffled_rows < 4 * NUM_EDGES


def test_search_does_not_shuffle_text_once_per_token(spark, tmp_path):
    rng, actual = random.Random(0), []
    texts = [
        (n, " ".join(f"w{rng.getrandbits(40):x}" for _ in range(60)))
        for n in range(300)
    ]
    queries_df = create_dataframe(
        spark, [(text.split()[0],) for _, text in texts], "query_text string"
    )
    texts_df = create_dataframe(spark, texts, "concept_id long, text string")
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        metrics = measure_shuffle(
            spark,
            tmp_path,
            lambda: actual.extend(search_terms(queries_df, texts_df).collect()),
        )
    assert to_multiset(actual) == to_multiset(
        [(text.split()[0], 1, n, 59) for n, text in texts]
    )
    assert metrics.shuffled_bytes < 12 * sum(len(text) for _, text in texts)


def test_dropped_edges_are_found_without_shuffling_valid_edges(checked_work):
    assert checked_work("dropped_edges").shuffled_rows < NUM_EDGES


def test_null_endpoints_are_treated_as_missing(spark, tmp_path):
    links = [
        link(*endpoints, "Akin to")
        for endpoints in [(1, 1), (None, 1), (1, None), (None, 2)]
    ]
    folder = write_source(
        tmp_path, concept=[concept(1), concept(1)], concept_relationship=links
    )
    dropped_df = (
        QUERIES["dropped_edges"](spark, folder)
        .where("family = 'semantic'")
        .select("src", "dst", "reason")
    )
    assert to_multiset(dropped_df) == to_multiset(
        [
            (None, "1", "missing_src"),
            (1, None, "missing_dst"),
            (None, "2", "missing_both"),
        ]
    )


def test_texts_are_joined_to_mappings_before_feature_extraction(spark, tmp_path):
    num_concepts = 500
    name = " ".join(f"w{n}" for n in range(30))
    actual = []
    concepts = [
        concept(n, name, standard=None if n else "S") for n in range(num_concepts)
    ]
    links = [link(n, 0, "Resolves to") for n in range(1, num_concepts)]
    folder = write_source(
        tmp_path / "source", concept=concepts, concept_relationship=links
    )
    metrics = measure_shuffle(
        spark,
        tmp_path,
        lambda: actual.extend(
            QUERIES["suggest_standard_mapping"](spark, folder).collect()
        ),
    )
    assert sorted(row[:3] for row in actual) == [
        (n, 1, 0) for n in range(1, num_concepts)
    ]
    assert metrics.shuffled_rows < 130 * num_concepts


def test_streaming_refresh_does_not_shuffle_edges_on_initial_load(checked_work):
    assert checked_work("stream_graph_refresh").shuffled_rows < 5 * NUM_EDGES


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Build a source of many concepts with hashed ids, each linked to the next. The last edge is dangling."""
    rows = {"concept": [concept(0)], "concept_relationship": [link(0, 0, "Akin to")]}
    source = read_source(spark, write_source(tmp_path_factory.mktemp("chain"), **rows))
    current_id = F.xxhash64("id")
    next_id = F.xxhash64(F.col("id") + 1)

    def replicate_row(template_df, **id_columns):
        return materialize(
            spark.range(CHAIN_LENGTH)
            .crossJoin(F.broadcast(template_df))
            .withColumns(id_columns)
            .drop("id")
        )

    return source.replace(
        concept=replicate_row(source.concept, concept_id=current_id),
        concept_relationship=replicate_row(
            source.concept_relationship, concept_id_1=current_id, concept_id_2=next_id
        ),
    )


@pytest.fixture
def full_tasks(spark, monkeypatch):
    """Coalesce partitions to the advisory size, as with far more data than cores. Scale small partitions to `chain`."""
    aqe_prefix = "spark.sql.adaptive"
    monkeypatch.setattr(
        "termweave.runtime.session._SMALL_TASKS",
        {f"{aqe_prefix}.advisoryPartitionSizeInBytes": "64k"},
    )
    settings = {"parallelismFirst": "false", "minPartitionSize": "1k"}
    with configured(
        spark,
        {
            f"{aqe_prefix}.coalescePartitions.{key}": value
            for key, value in settings.items()
        },
    ):
        yield


def test_use_small_partitions_respects_and_restores_session_config(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with configured(spark, {max_bytes_key: "1g"}):
        with use_small_partitions(spark):
            assert (
                spark.conf.get(max_bytes_key),
                spark.conf.get(advisory_size_key),
            ) == ("1g", "4m")
        assert (
            spark.conf.get(max_bytes_key),
            spark.conf.get(advisory_size_key, None),
        ) == ("1g", None)


def test_profiles_use_small_partitions_for_many_concepts(
    spark, chain, full_tasks, tmp_path
):
    actual = []
    link_count = F.expr("relationships_summary['AKIN_TO'].count")
    metrics = measure_shuffle(
        spark,
        tmp_path,
        lambda: actual.extend(
            build_source_profiles(chain, 0).groupBy(link_count).count().collect()
        ),
    )
    assert to_multiset(actual) == to_multiset([(1, CHAIN_LENGTH - 1), (None, 1)])
    assert metrics.most_read <= CHAIN_LENGTH


def test_top_hubs_uses_small_partitions_for_many_concepts(
    spark, chain, full_tasks, tmp_path
):
    actual = []
    metrics = measure_shuffle(
        spark, tmp_path, lambda: actual.extend(top_hubs(graph_view(chain)).collect())
    )
    interior_nodes = (
        spark.range(1, CHAIN_LENGTH - 1)
        .select(F.xxhash64("id").alias("id"))
        .orderBy("id")
        .take(10)
    )
    ranked = sorted(
        (row.place, row.concept_id, row.in_degree, row.out_degree) for row in actual
    )
    assert ranked == [
        (rank, row.id, 1, 1) for rank, row in enumerate(interior_nodes, 1)
    ]
    assert metrics.most_read <= CHAIN_LENGTH


@pytest.fixture(scope="module")
def refreshed(spark, hub_folder, tmp_path_factory):
    """Refresh the indexed, skewed graph and return its store and the `ShuffleMetrics` of the refresh.

    The refresh inserts one concept, deletes another and adds an edge from every original concept to the new one.
    """
    released_at = datetime(2025, 1, 1)
    make_dir = tmp_path_factory.mktemp
    concepts = [
        (1, released_at, "upsert", *concept(NUM_CONCEPTS, "new")),
        (2, released_at, "delete", *concept(7)),
    ]
    links = [
        (n, released_at, "upsert", *link(n, NUM_CONCEPTS, "Kind of"))
        for n in range(NUM_CONCEPTS)
    ]
    feeds = read_source(
        spark,
        write_source(
            make_dir("feeds"), concept_revision=concepts, relationship_revision=links
        ),
    )
    source = read_source(spark, hub_folder)
    store = GraphStore(spark, make_dir("graph"))
    load_source(source, store.tables.location, lookup_layout=True)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        revisions = feeds.concept_revision, feeds.relationship_revision
        return store, measure_shuffle(
            spark, make_dir("log"), lambda: apply_revisions(source, *revisions, store)
        )


def test_new_concept_resolves_dangling_edges_without_shuffling_other_edges(refreshed):
    store, metrics = refreshed
    expected_src_ids = [
        (n // 30,)
        for n in range(0, NUM_EDGES, 2)
        if n % (NUM_CONCEPTS + 9) == NUM_CONCEPTS
    ]
    assert to_multiset(
        store.read().ancestor_edges.where(F.col("dst") == NUM_CONCEPTS).select("src")
    ) == to_multiset(expected_src_ids)
    assert metrics.shuffled_rows < NUM_EDGES


def test_neighbour_lookup_after_refresh_does_not_shuffle_unrelated_revisions(
    spark, refreshed, tmp_path
):
    location = refreshed[0].tables.location
    actual = []
    metrics = measure_shuffle(
        spark,
        tmp_path,
        lambda: actual.extend(run_lookup(spark, location, "out", 3).collect()),
    )
    assert len(actual) == 61 and (NUM_CONCEPTS, "new", "KIND_OF") in actual
    assert metrics.shuffled_rows < NUM_CONCEPTS


def test_edge_validation_uses_small_partitions_for_many_concepts(
    spark, chain, full_tasks, tmp_path_factory
):
    unknown_domain_df = chain.concept.withColumn(
        "domain_id", F.md5(F.col("concept_id").cast("string"))
    )
    staging = staging_view(chain.replace(concept=unknown_domain_df))
    make_dir = tmp_path_factory.mktemp
    results = []
    metrics = measure_shuffle(
        spark,
        make_dir("log"),
        lambda: results.append(quarantine_dropped_edges(staging, str(make_dir("out")))),
    )
    counts = dict(results[0].groupBy("family").count().collect())
    assert counts == {
        "semantic": 1,
        "in_domain": CHAIN_LENGTH,
        "from_vocabulary": CHAIN_LENGTH,
    }
    assert metrics.most_read <= CHAIN_LENGTH
    rows_per_task_df = results[0].groupBy("_metadata.file_path").count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] < CHAIN_LENGTH


def test_edges_of_deleted_concepts_are_filtered_on_read(spark, refreshed, tmp_path):
    graph, actual = refreshed[0].read(), {}
    metrics = measure_shuffle(
        spark, tmp_path, lambda: actual.update(count_edges_by_type(graph).collect())
    )
    endpoints = [
        (n // 30, 0 if n % 2 else n % (NUM_CONCEPTS + 9)) for n in range(NUM_EDGES)
    ]
    num_valid_edges = sum(
        dst <= NUM_CONCEPTS and 7 not in (src, dst) for src, dst in endpoints
    )
    assert actual == {
        "AKIN_TO": num_valid_edges,
        "HAS_ANCESTOR": num_valid_edges,
        "KIND_OF": NUM_CONCEPTS - 1,
    }
    # Only the relationship revisions, which are not broadcast here, require a shuffle of the semantic edges.
    assert metrics.shuffled_rows < 1.1 * NUM_EDGES
