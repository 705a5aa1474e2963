"""Query plan properties that matter only at scale: skewed keys, shuffles, pruning and shared storage."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from termweave.operators.bulk import build_bulk_datasets
from termweave.operators.combining import (
    filter_by_known_concepts,
    listing_join,
    skew_join,
    tiled_join,
)
from termweave.operators.grouping import count_with_smallest, top_k_per_group
from termweave.operators.revisions import resolve_lookups_as_of, concept_history
from termweave.operators.search import search_terms
from termweave.operators.timelines import bucket_skewed_keys
from termweave.plans.extract import extract
from termweave.queries import lookups, releases, statistics
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    scratch_path,
    short_lived_tables,
)
from termweave.sources.csv_datasets import read_staging
from termweave.sources.parquet import read_source
from tests.support.comparing import assert_matches_sql, to_multiset
from tests.support.session import configured, get_final_plan
from tests.support.tables import concept, create_dataframe, write_source
from tests.test_queries import QUERIES, SQL_STATEMENTS

# Makes a few megabytes behave like tables that are too large to broadcast or to join in one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def create_skewed_df(spark, key_type="bigint"):
    """Return 90,000 rows, a third of which have the key 7."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        f"CAST(IF(id % 3 = 1, 7, id) AS {key_type}) AS key", "id AS value"
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, how, key_type
):
    skewed_df = create_skewed_df(spark, key_type)
    counts_df = skewed_df.where("value < 60000").groupBy("key").count()

    def compute_checksum(joined_df):
        checksums_df = joined_df.groupBy("key").agg(
            F.sum(F.hash(*joined_df.columns)).alias("checksum")
        )
        return checksums_df.agg(F.sum("checksum"), F.count("*"))

    with configured(spark, LARGE_SCALE_CONF):
        result_df = compute_checksum(skew_join(skewed_df, counts_df, "key", how))
        assert "skew=true" in get_final_plan(result_df)
        assert (
            result_df.collect()
            == compute_checksum(skewed_df.join(counts_df, "key", how)).collect()
        )


def test_chained_skew_joins_each_split_hot_key(spark):
    keys_df = spark.range(60_000).toDF("key")
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = skew_join(
            skew_join(create_skewed_df(spark), keys_df, "key", "semi"),
            keys_df.selectExpr("key", "-key AS x"),
            "key",
        )
        assert (
            get_final_plan(joined_df.selectExpr("sum(value + x)")).count("skew=true")
            == 2
        )


def test_concepts_are_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(2_000_000).selectExpr("id % 2 AS concept_id")
    with configured(spark, LARGE_SCALE_CONF):
        filtered_df = filter_by_known_concepts(
            create_skewed_df(spark), duplicates_df, ["key"]
        )
        assert re.search(
            r"Exchange hashpartitioning\(concept_id.*\n.*HashAggregate",
            get_final_plan(filtered_df),
        )
        assert to_multiset(filtered_df) == to_multiset([(0, 0)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_treats_nulls_like_a_plain_join(spark, how):
    keys = [
        (number, text) for number in (None, 0, -1, -(2**63)) for text in (None, "", "a")
    ]
    left_df = create_dataframe(spark, keys * 2, "number long, text string")
    right_df = create_dataframe(
        spark,
        [(*key, "found") for key in keys[:-1]],
        "number long, text string, flag string",
    )
    assert to_multiset(
        skew_join(left_df, right_df, ["number", "text"], how)
    ) == to_multiset(left_df.join(right_df, ["number", "text"], how))


def test_reference_table_is_broadcast_only_when_small(spark):
    with configured(spark, LARGE_SCALE_CONF):
        for row_count, expect_broadcast in ((20, True), (200_000, False)):
            joined_df = listing_join(
                create_skewed_df(spark), spark.range(row_count).toDF("key"), "key"
            )
            assert (
                "BroadcastHashJoin" in get_final_plan(joined_df.selectExpr("count(*)"))
            ) == expect_broadcast


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("IF(id < 400, 0, id) AS key", "id AS a")
    right_df = spark.range(500).selectExpr("IF(id < 300, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=50)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize(
    "name",
    [
        "hierarchy_closure_drift",
        "hierarchy_transitivity_gaps",
        "inherited_relationships",
        "concept_set_expansion",
    ],
)
def test_many_to_many_queries_match_sql_with_tiled_joins(spark, folders, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            QUERIES[name](spark, folders["odd"]), folders["odd"], SQL_STATEMENTS[name]
        )


def test_group_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(top_k_per_group(create_skewed_df(spark), ["key"], ["value"], 2)),
    )
    summary_df = count_with_smallest(
        create_skewed_df(spark), ["key"], "value", 3
    ).where("key = 7")
    assert summary_df.first() == (7, 30_000, [1, 4, 7])
    assert re.search(
        r"(?s)collect_list.*Exchange.*WindowGroupLimit [^\n]* 3, Partial",
        get_final_plan(summary_df),
    )


def test_concept_profile_has_bounded_shuffle_count(spark, folders):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(lookups.concept_profile(spark, folders["small"]))
    assert len(re.findall(r"- Exchange ", plan)) <= 11 and "concept.parquet" not in plan


def test_broadcast_join_pushes_join_key_filter_to_both_sides(odd_source):
    joined_df = skew_join(
        odd_source.concept_synonym,
        odd_source.concept.where("concept_id = 1"),
        "concept_id",
    )
    assert get_final_plan(joined_df).count("EqualTo(concept_id,1)") == 2


def test_search_is_exact_when_all_queries_share_an_anchor_token_pair(spark):
    # Each text has `rare scarce` plus one token per set bit of its id; filler texts make the bit tokens more frequent.
    def encode_bits(bitmask: int) -> str:
        return " ".join(f"w{bit}" for bit in range(7) if bitmask >> bit & 1)

    texts = [
        (concept_id, f"rare scarce {encode_bits(concept_id)}")
        for concept_id in range(128)
    ]
    filler_texts = [(1_000 + i, f"{encode_bits(127)} x{i}") for i in range(200)]
    queries_df = create_dataframe(
        spark, [(text,) for _, text in texts], "query_text string"
    )
    result_df = search_terms(
        queries_df,
        create_dataframe(spark, texts + filler_texts, "concept_id long, text string"),
        2,
        tile_rows=20,
    )
    expected = []
    for query_mask, text in texts:
        matches = sorted(
            ((concept_id ^ query_mask).bit_count(), concept_id)
            for concept_id in range(128)
            if concept_id & query_mask == query_mask
        )
        expected += [
            (text, rank, concept_id, extra_tokens)
            for rank, (extra_tokens, concept_id) in enumerate(matches[:2], 1)
        ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_skewed_timeline_is_bucketed_without_changing_results(spark, tmp_path):
    def to_timestamp(minute: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(minutes=minute)

    revisions = [
        (
            n,
            to_timestamp(n // 2 * 2),
            "delete" if n % 500 < 30 else "upsert",
            *concept(1 if n % 97 else 2, f"name {n // 700}"),
        )
        for n in range(3_000)
    ]
    requests = [
        (n, to_timestamp(n - 5), None, 1 if n % 50 else 2, None, None, None)
        for n in range(3_010)
    ]
    source_dir = write_source(
        tmp_path,
        concept=[concept(1)],
        concept_revision=revisions,
        concept_lookup=requests,
    )
    source = read_source(spark, source_dir)
    history_df = concept_history(source.concept, source.concept_revision, crowd=100)
    assert_matches_sql(history_df, source_dir, releases.CONCEPT_HISTORY_SQL)
    resolved_df = resolve_lookups_as_of(
        source.concept_lookup, source.concept, source.concept_revision, crowd=100
    )
    assert_matches_sql(resolved_df, source_dir, releases.LOOKUP_AS_OF_REQUEST_SQL)
    bucketed_df = bucket_skewed_keys(
        source.concept_revision, "concept_id", "released_at", crowd=100
    )
    assert max(to_multiset(bucketed_df.select("concept_id", "_span")).values()) < 400


def test_bulk_export_needs_no_shuffle(spark, odd_source, tmp_path):
    extract(odd_source, tmp_path)
    assert not any(
        "Exchange" in get_final_plan(df)
        for df in build_bulk_datasets(read_staging(spark, tmp_path)).values()
    )


def test_node_counts_prune_synonyms_and_names(spark, folders):
    plan = get_final_plan(
        statistics.node_counts_by_label_combination(spark, folders["small"])
    )
    assert "struct<concept_id:bigint,domain_id:string,standard_concept:string>" in plan
    assert "concept_synonym" not in plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in path


def test_cleanup_drops_only_scratch_tables(spark, odd_source):
    retained_df = materialize(spark.range(3))
    with short_lived_tables():
        paths = [
            Path(urlparse(uri).path) for uri in materialize(retained_df).inputFiles()
        ]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    drop_scratch_tables(odd_source.concept, retained_df.select("id"))
    assert retained_df.count() == 3 and not odd_source.concept.isEmpty()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
