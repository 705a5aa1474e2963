from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import near_duplicates, setsketch
from termweave.llm.arrays import sizes_to_offsets, mix64
from termweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support.comparing import to_multiset
from tests.support.session import configured, get_final_plan


def build_sketches(*sets: range) -> np.ndarray:
    hashes = mix64(
        np.array([element for elements in sets for element in elements], np.uint64)
    )
    return setsketch.sketch_sets(
        hashes, sizes_to_offsets([len(elements) for elements in sets])
    )


def brute_force_groups(texts: list[str], threshold_percent: int) -> list[tuple]:
    token_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in token_lists
    ]
    component_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= threshold_percent * len(shingles[i] | shingles[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def make_edited_variants(
    rng: random.Random, base: list[str], num_edits: int
) -> list[str]:
    result = list(base)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return result


def test_union_sketch_is_elementwise_max_of_registers():
    left, right, union, empty = build_sketches(
        range(3), range(2, 5_000), range(5_000), range(0)
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()
    assert 1 / np.mean(
        setsketch.RATE * setsketch.BASE ** -union.astype(float)
    ) == pytest.approx(5_000, rel=0.25)


def test_jaccard_estimate_maximises_likelihood_and_is_unbiased():
    left = build_sketches(
        *(range(start, start + 300) for start in range(0, 200_000, 1_000))
    )
    right = build_sketches(
        *(range(start + 20, start + 350) for start in range(0, 200_000, 1_000))
    )
    estimates = setsketch.estimate_jaccard(left, 300, right, np.full(200, 330))
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() <= (left == right).mean(axis=1).std()
    assert estimates.min() > setsketch.estimate_lower_bound(0.8)

    def prob_register_greater(fraction: np.ndarray) -> np.ndarray:
        return -np.log(1 - fraction * (1 - 1 / setsketch.BASE)) / np.log(setsketch.BASE)

    grid = np.linspace(0.5, 0.9, 4_001)
    u = 300 / 630
    v = 330 / 630
    p_greater = prob_register_greater(u - v * grid)
    p_less = prob_register_greater(v - u * grid)
    counts = np.stack(
        [(left > right).sum(1), (left < right).sum(1), (left == right).sum(1)], axis=1
    )
    assert estimates == pytest.approx(
        grid[(counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])).argmax(1)],
        abs=1e-3,
    )


@pytest.mark.parametrize(
    "percent, block_texts", [(85, 1_000), (85, 6), (80, 10), (50, 25)]
)
def test_matches_brute_force_for_any_block_size(spark, percent, block_texts):
    rng = random.Random(percent)
    base, chained_variant, boilerplate = (
        words(rng, 120),
        words(rng, 150),
        words(rng, 60),
    )
    texts = [make_edited_variants(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [
        chained_variant := make_edited_variants(rng, chained_variant, 2)
        for _ in range(60)
    ]
    texts += [
        boilerplate + suffix
        for suffix in [words(rng, rng.randint(4, 20)) for _ in range(40)] * 2
    ]
    texts += [[*text, "more"] for text in texts[-10:]] + [
        words(rng, n) for n in range(30)
    ]
    rng.shuffle(texts)
    texts = [" ".join(text) for text in texts]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(percent / 100, block_texts=block_texts),
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_groups(texts, percent))


def test_scales_linearly_with_skew_from_near_duplicates_or_boilerplate(
    spark, monkeypatch
):
    rng, tile_stats = random.Random(3), []
    base = random_text(rng, 200)
    boilerplate = random_text(rng, 100)
    texts = [f"{base} {n}" for n in range(1_000)] + [
        f"{boilerplate} {random_text(rng, 30)}" for _ in range(1_000)
    ]
    original_links_by_tile = near_duplicates._links_by_tile

    def spy_links_by_tile(tiled_df, *args):
        tile_stats.append(
            tiled_df.groupBy("pivot", "tile")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        return original_links_by_tile(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_by_tile", spy_links_by_tile)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(block_texts=50)
    )
    assert groups_df.where("kept").count() == 1_001
    (within_block_rows, max_tile_rows), (cross_block_rows, _) = tile_stats
    assert (
        within_block_rows < 20 * len(texts)
        and max_tile_rows < 100
        and not cross_block_rows
    )


def test_tile_spanning_forest_is_independent_of_row_order():
    base = random_text(random.Random(5), 100)
    texts = pa.array([f"{base} {i}" for i in range(6)])
    registers = [
        row.tobytes()
        for row in setsketch.sketch_sets(*near_duplicates.build_shingle_sets(texts, 5))
    ]
    tile = pa.table(
        {
            "node": range(6),
            "label": range(6),
            "text": texts,
            "sketch": registers,
            "bands": [[0]] * 6,
        }
    )
    forest = near_duplicates._find_spanning_links(tile, SimilarityConfig())
    assert (
        forest.num_rows == 5
        and near_duplicates._find_spanning_links(tile[::-1], SimilarityConfig())
        == forest
    )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    rng = random.Random(4)
    short_words = words(rng, 104)
    long_words = words(rng, 200_000)
    texts = [
        short_words,
        short_words[:89],
        short_words[16:],
        long_words,
        long_words[:-5],
        long_words[:150_000] + words(rng, 50_000),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, [" ".join(text) for text in texts]), SimilarityConfig(0.85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_handles_nulls_short_texts_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (5, "A b"),
        (5, "a\tB"),
        (6, " a b "),
        (None, "a b"),
    ]
    rows += [(7, "a b c"), (8, "é"), (9, "É"), (9, "a\u00a0b"), (None, "alone")]
    docs = with_clashing_columns(documents(spark, rows))
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        [(n, 0, n, True) for n in (1, 2, 3, 4)]
        + [(n, 1, n, True) for n in (5, 5, 5, 7, 8, 9, 9, None)]
        + [(6, 1, 5, False), (None, 1, 5, False)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_clashing_columns_preserved(deduplicated_df)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(n,) for n in (1, 2, 3, 4, 5, 7, 8, 9, 9, None)]
    )


def test_deduplicates_with_single_join_when_ids_are_unique(spark, monkeypatch):
    essay = random_text(random.Random(6), 200)
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (6, essay),
        (4, f"{essay} x"),
        (5, f"{essay} x"),
        (None, essay),
        (7, "a"),
    ]
    monkeypatch.setattr("termweave.llm.texts._LARGEST_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(documents(spark, rows))
        assert to_multiset(deduplicated_df) == to_multiset(
            [row for row in rows if row[0] in (1, 2, 3, 4, 7)]
        )
        assert get_final_plan(deduplicated_df).count("Join") == 1


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
