from __future__ import annotations

import math

import numpy as np
import pytest

from termweave.llm.neighbors import (
    CODE_BITS,
    MultiIndex,
    choose_grid_shape,
    find_nearest_neighbors,
)
from tests.llm.support import table, with_clashing_columns
from tests.support.comparing import to_multiset


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<float>")


def exact_neighbors(matrix: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(
        -(matrix.astype(float) * matrix[query_id]).sum(axis=1), kind="stable"
    )
    return ranked_ids[ranked_ids != query_id][:k].tolist()


@pytest.mark.parametrize("count", [1, 300, 70_000])
@pytest.mark.parametrize("radius", [0, 3, 11, 26, CODE_BITS])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(count, radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((count, CODE_BITS)) < rng.random((count, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64).ravel()
    index = MultiIndex(codes, radius)
    for code in codes[:10]:
        assert (
            index.within(int(code)).tolist()
            == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
        )


@pytest.mark.parametrize("width", [12, 100])
def test_recall_against_brute_force_with_varying_norms_across_shards(spark, width):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(30, width))[rng.integers(30, size=3_000)]
    matrix += rng.normal(size=(3_000, width))
    matrix = (matrix * rng.uniform(0.5, 2, (3_000, 1))).astype(np.float32)
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    neighbors = find_nearest_neighbors(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        shard_rows=700,
        block_rows=60,
    ).collect()
    ground_truth = {
        query_id: exact_neighbors(matrix, query_id, 10)
        for query_id in range(0, 3_000, 20)
    }
    assert sorted(row[:2] for row in neighbors) == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 11)
    ]
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id] for row in neighbors]) >= 0.9
    )
    expected_scores = [
        matrix[row.query_id].astype(float) @ matrix[row.vec_id] for row in neighbors
    ]
    assert [row.score for row in neighbors] == pytest.approx(expected_scores, rel=1e-12)


@pytest.mark.parametrize(
    "count, cores, shape",
    [
        (0, 8, (1, 1)),
        (2_000, 4_000, (1, 1)),
        (50_000, 6, (6, 1)),
        (9_999_999, 8, (334, 17)),
    ],
)
def test_vectors_are_replicated_only_when_queries_exceed_one_block(count, cores, shape):
    assert choose_grid_shape(count, count // 20, 30_000, 30_000, cores) == shape


def test_widens_radius_when_too_few_candidates_and_breaks_ties_by_smallest_id(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 33))
    matrix[100:170] = matrix[0] * 3
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    neighbors = sorted(
        find_nearest_neighbors(
            vectors_df, vectors_df.where("vec_id < 2"), 5, radius=0, shard_rows=64
        ).collect()
    )
    assert [row.vec_id for row in neighbors[:5]] == [100, 101, 102, 103, 104]
    assert [row.query_id for row in neighbors[5:]] == [1] * 5


def test_handles_invalid_vectors_duplicate_ids_and_clashing_columns(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (2, [0.5, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(
            spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
        ),
        "code",
    )
    neighbors_df = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2)"), 20
    )
    assert to_multiset(neighbors_df.drop("distance")) == to_multiset(
        [(0, 1, 2, 3.0), (0, 2, 1, -3.0)]
    )


def test_handles_empty_vectors_or_queries(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        find_nearest_neighbors(*inputs, 3).count()
        for inputs in (
            (empty_df, empty_df),
            (vectors_df, empty_df),
            (empty_df, vectors_df),
        )
    ] == [0] * 3
