from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termweave.llm.crowds import salt_skewed_keys
from termweave.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    count_shuffled_text_columns,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset
from tests.support.session import configured, get_final_plan


def get_shard_sizes(assigned_df, num_shards: int) -> list[int]:
    """Return each shard's row count, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in assigned_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def test_matches_reference_bounded_load_consistent_hashing(spark):
    keys_df = spark.range(1_003).selectExpr("id AS doc_id", "xxhash64(id) AS hashed")
    ring = sorted(
        (vnode.point, vnode.owner) for vnode in build_hash_ring(spark, 5, 3).collect()
    )
    capacity = [201, 201, 201, 200, 200]
    load = Counter()
    expected = []
    pending = sorted((row.hashed, row.doc_id) for row in keys_df.collect())
    while pending:
        available_vnodes = [
            (point, shard) for point, shard in ring if load[shard] < capacity[shard]
        ]
        overflow = []
        for key_hash, doc_id in pending:
            shard = available_vnodes[
                bisect_left(available_vnodes, (key_hash, -1)) % len(available_vnodes)
            ][1]
            if load[shard] < capacity[shard]:
                expected.append((doc_id, key_hash, shard, load[shard]))
                load[shard] += 1
            else:
                overflow.append((key_hash, doc_id))
        pending = overflow
    assigned_df = assign_shards(keys_df.repartition(3), 5, virtual_nodes=3)
    assert to_multiset(assigned_df) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas|RDD", get_final_plan(assigned_df))


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.17), (0.25, 0.13)])
def test_adding_a_shard_reassigns_a_bounded_fraction_of_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000).selectExpr("id AS doc_id")
    before_df, after_df = (
        assign_shards(keys_df, num_shards, slack=slack) for num_shards in (8, 9)
    )
    assert max(get_shard_sizes(after_df, 9)) <= 20_000 * (1 + slack) / 9 + 1
    moved_rows = (
        before_df.join(after_df.selectExpr("doc_id", "shard AS later"), "doc_id")
        .where("shard <> later")
        .collect()
    )
    assert len(moved_rows) <= most_moved * 20_000
    assert not slack or {row.later for row in moved_rows} == {8}


def test_shards_stay_balanced_with_hot_key_nulls_and_duplicate_rows(spark):
    rows = [
        *[(7, "same")] * 400,
        *[(None, None)] * 30,
        (8, ""),
        (9, "x" * 2_000_000),
        *((n, "t") for n in range(600)),
    ]
    assigned_df = assign_shards(documents(spark, rows), 8, crowd=20)
    assert to_multiset(assigned_df.select("doc_id", "text")) == to_multiset(rows)
    assert set(get_shard_sizes(assigned_df, 8)) == {129}


def test_rows_are_shuffled_once_when_broadcast_is_disabled(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assigned_df = assign_shards(
            documents(spark, [f"text {i}" for i in range(50)]), 3
        )
        assert count_shuffled_text_columns(assigned_df) == 1


def test_salting_splits_identical_rows(spark):
    skewed_df = spark.range(3_000).selectExpr("IF(id < 1000, -1, id) AS key")
    group_sizes_df = (
        salt_skewed_keys(skewed_df, "key", crowd=100).groupBy("key", "lane").count()
    )
    total_rows, max_group_size = group_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 3_000 and max_group_size < 150


def test_handles_fewer_rows_than_shards_and_clashing_columns(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    docs = with_clashing_columns(documents(spark, ["a", "b", "c"]), "shard").withColumn(
        "tags", F.expr("map(1, 2)")
    )
    assigned_df = assign_shards(docs, 8)
    assert_clashing_columns_preserved(assigned_df)
    assert sorted(get_shard_sizes(assigned_df, 8)) == [0] * 5 + [1] * 3
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_write_shards_round_trip(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, [f"text {i}" for i in range(50)]), 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned_df.columns)
    ) == to_multiset(assigned_df)
