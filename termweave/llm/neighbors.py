"""Approximate maximum inner product search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantization (Gong and Lazebnik, 2011).
Spark partitions the vectors into shards and the queries into blocks, and cogroups every block with every shard.
Each task uses substring hash tables to find all codes within a Hamming radius, then reranks the matching vectors.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import segment_ids, concat_ranges
from termweave.operators.combining import skew_join, repartition_full_width, union_all
from termweave.operators.grouping import top_k_per_group
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

CODE_BITS = 64

_ROTATION_ITERATIONS = 30
# Default size limits for each shard and block: vector components (16 MB as doubles) and rows.
_CELL_COMPONENTS, _CELL_ROWS = 1 << 21, 1 << 15
# Shards smaller than this are not worth creating just to use idle cores.
_SMALL_SHARD_ROWS = 4_000
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)


class MultiIndex:
    """Index for finding all codes within Hamming distance `radius` of a query code.

    A budget of `radius + 1` bits is divided among the substrings. By the pigeonhole principle, a code within the
    radius differs by less than the budget in at least one substring, so probing each table for smaller
    differences gives no false negatives.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes = codes
        self._radius = radius
        self._tables = []
        num_tables = -(-CODE_BITS // min(max(len(codes).bit_length(), 4), 16))
        for table_idx, (low, high) in enumerate(
            pairwise(CODE_BITS * i // num_tables for i in range(num_tables + 1))
        ):
            values = np.arange(1 << (high - low))
            substrings = ((codes >> low) & (len(values) - 1)).astype(np.intp)
            sizes = np.bincount(substrings, minlength=len(values))
            flip_masks = values[
                np.bitwise_count(values) <= (radius - table_idx) // num_tables
            ]
            self._tables.append(
                (
                    low,
                    flip_masks,
                    np.argsort(substrings),
                    np.cumsum(sizes) - sizes,
                    sizes,
                )
            )

    def within(self, code: int) -> np.ndarray:
        """Return the indices of the codes within the radius of `code`, in ascending order."""
        is_candidate = np.zeros(len(self._codes), bool)
        for low, flip_masks, members, starts, sizes in self._tables:
            buckets = flip_masks ^ ((code >> low) & (len(sizes) - 1))
            is_candidate[members[concat_ranges(starts[buckets], sizes[buckets])]] = True
        indices = np.flatnonzero(is_candidate)
        return indices[
            np.bitwise_count(self._codes[indices] ^ np.uint64(code)) <= self._radius
        ]


class _BinaryEncoder(NamedTuple):
    longest: float
    centre: np.ndarray
    projection: np.ndarray


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to `dim` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = vectors.flatten().to_numpy()
    return matrix


def _project_to_unit_sphere(
    vectors: np.ndarray, norm: float | np.ndarray
) -> np.ndarray:
    """Divide by `norm` and append a coordinate to get unit vectors, reducing inner product search to angular search."""
    scaled = vectors / norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _fit_encoder(sample: np.ndarray, max_norm: float) -> _BinaryEncoder:
    """Fit a rotation of the sample's principal components that minimizes the sign quantization error."""
    points = _project_to_unit_sphere(sample, max_norm)
    mean = points.sum(axis=0) / max(len(points), 1)
    points -= mean
    components = np.linalg.eigh(points.T @ points)[1][:, -CODE_BITS:]
    points = points @ components
    rotation = np.random.default_rng(0).normal(size=(points.shape[1], CODE_BITS))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation), full_matrices=False
        )
        rotation = u @ vt
    return _BinaryEncoder(max_norm, mean, components @ rotation)


def _with_binary_codes(
    df: DataFrame, encoder: _BinaryEncoder, as_queries: bool
) -> DataFrame:
    @F.arrow_udf("long")
    def encode(vectors: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(vectors, len(encoder.centre) - 1)
        points = _project_to_unit_sphere(
            matrix,
            (
                np.linalg.norm(matrix, axis=1, keepdims=True)
                if as_queries
                else encoder.longest
            ),
        )
        return pa.array(
            np.packbits((points - encoder.centre) @ encoder.projection > 0, axis=1)
            .view(np.int64)
            .ravel()
        )

    return df.withColumn("code", encode("embedding"))


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    """Return the valid vectors deduplicated by id, with their count, maximum dimension and maximum norm."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value))"
    )
    return materialize_with_metrics(
        df, count=F.count("*"), width=F.max(F.size("embedding")), longest=F.max(norm)
    )


def choose_grid_shape(
    num_vectors: int, num_queries: int, shard_rows: int, block_rows: int, num_cores: int
) -> tuple[int, int]:
    """Return the number of vector shards and query blocks.

    Each block replicates all vectors, so the block count is kept to a minimum. Idle cores get extra shards
    instead, which only replicate the queries.
    """
    num_blocks = num_queries // block_rows + 1
    return (
        max(
            num_vectors // shard_rows + 1,
            min(num_cores // num_blocks, num_vectors // _SMALL_SHARD_ROWS),
        ),
        num_blocks,
    )


def _search_top_k(
    vectors: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_blocks: int,
    dim: int,
    k: int,
    radius: int,
) -> DataFrame:
    """Return the top `k` vectors for each query among those within Hamming distance `radius` of its code."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _MATCH_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        codes = shard["code"].to_numpy().view(np.uint64)
        matrix, query_matrix = (
            _to_padded_matrix(table["embedding"].combine_chunks(), dim)
            for table in (shard, block)
        )
        index, results = MultiIndex(codes, radius), []
        for query_id, code, query in zip(
            block["vec_id"].to_numpy(),
            block["code"].to_numpy().view(np.uint64),
            query_matrix,
        ):
            candidates = index.within(int(code))
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a BLAS product, einsum rounds every row the same way, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", matrix.take(candidates, axis=0), query)
            top = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(candidates) > k
                else np.arange(len(candidates))
            )
            top = top[np.argsort(-scores[top], kind="stable")[:k]]
            distances = np.bitwise_count(codes[candidates[top]] ^ code)
            results.append(
                (
                    np.full(len(top), query_id),
                    ids[candidates[top]],
                    scores[top],
                    distances,
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _MATCH_SCHEMA
        )

    def partition_and_replicate(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(hash_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets)))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_full_width(df, "shard", "block")

    cells = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    cells = cells.cogroup(
        partition_and_replicate(
            queries, "block", num_blocks, "shard", num_shards
        ).groupBy("shard", "block")
    )
    matches = cells.applyInArrow(
        search_shard, "query_id long, vec_id long, score double, distance int"
    )
    top_matches = top_k_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr(
        "query_id", "place AS rank", "vec_id", "score", "distance"
    )


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    radius: int | None = None,
    training_rows: int = 10_000,
    calibration_queries: int = 100,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's `k` nearest neighbors as `query_id`, 1-based `rank`, `vec_id`, `score` and Hamming `distance`.

    Both inputs need `vec_id` and `embedding` columns. The score is the exact inner product in double precision,
    ties go to the smaller id, and a query never matches its own id. The rotation is trained on at most
    `training_rows` vectors, but all vectors are indexed. If `radius` is not given, it is set to the smallest value
    that achieves the target `recall` against a brute-force search of `calibration_queries` queries. Queries with
    fewer than `k` results are retried with larger radii until they have `k` or every vector has been searched.
    A task holds about `shard_rows` vectors and `block_rows` queries, by default up to 16 MB of each.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or non-finite value.
    Duplicate ids keep the lexicographically greatest vector, and shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    (valid_vectors, vector_stats), (valid_queries, query_stats) = _prepare_vectors(
        vectors
    ), _prepare_vectors(queries)
    dim = max(vector_stats["width"] or 1, query_stats["width"] or 1)
    sample = valid_vectors.orderBy(F.xxhash64("vec_id")).limit(training_rows).toArrow()
    encoder = _fit_encoder(
        _to_padded_matrix(sample["embedding"].combine_chunks(), dim),
        vector_stats["longest"] or 1.0,
    )
    vectors = materialize(_with_binary_codes(valid_vectors, encoder, as_queries=False))
    queries = materialize(_with_binary_codes(valid_queries, encoder, as_queries=True))
    drop_scratch_tables(valid_vectors, valid_queries)

    def search(query_batch: DataFrame, num_queries: int, radius: int) -> DataFrame:
        default_rows = min(_CELL_COMPONENTS // max(dim, k) + 1, _CELL_ROWS)
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_shards, num_blocks = choose_grid_shape(
            vector_stats["count"],
            num_queries,
            shard_rows or default_rows,
            block_rows or default_rows,
            num_cores,
        )
        return _search_top_k(
            vectors, num_shards, query_batch, num_blocks, dim, k, radius
        )

    if radius is None:
        exact_matches = search(
            queries.orderBy(F.xxhash64("vec_id")).limit(calibration_queries),
            calibration_queries,
            CODE_BITS,
        )
        radius = math.ceil(
            exact_matches.agg(F.percentile("distance", recall)).first()[0] or 0
        )
    results, num_pending = [], query_stats["count"]
    while True:
        matches, num_completed = materialize_counted(
            search(queries, num_pending, radius), F.col("rank") == k
        )
        if num_completed == num_pending or radius >= CODE_BITS:
            return union_all([*results, matches])
        completed = matches.where(F.col("rank") == k)
        results.append(skew_join(matches, completed, "query_id", "semi"))
        queries = skew_join(queries, completed, {"vec_id": "query_id"}, "anti")
        num_pending, radius = num_pending - num_completed, min(
            radius + CODE_BITS // 8 * len(results), CODE_BITS
        )
