"""Exact similarity self-join of names on their trigram sets, using prefix filtering.

Similar sets differ in only a few trigrams. With trigrams sorted rarest first, the first shared trigram therefore
appears early in both sets, as does the second, and so on. Each name gets an entry in the bucket of every trigram
that could be the first shared one. Oversized buckets are split on the next shared trigram, and names are compared
only within a bucket.

Larger inputs require more splits, which multiply the number of entries. To limit shuffle size, a bucket is
shuffled as soon as it fits in one task, and any further splitting happens within that task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import character_ngrams, normalize_text
from termweave.operators.combining import (
    LARGEST_KEY_TABLE_BYTES,
    listing_join,
    skew_join,
    repartition_full_width,
    tiled_join,
    union_all,
)
from termweave.runtime.scratch import materialize, materialize_with_metrics

# A bucket that is still oversized after splitting on this many trigrams contains genuinely similar names.
_MAX_SPLIT_DEPTH = 4

# Buckets larger than this multiple of the bucket size limit (`crowd`) are split before the shuffle.
_BUCKETS_PER_TASK = 200

# Approximate number of entries sampled from a bucket at the size limit. Size estimates never affect the result.
_SAMPLES_PER_BUCKET = 50

_COMPARISON_COLUMNS = ("id", "size", "reach", "low", "high")


def _build_trigram_sets(names: DataFrame) -> DataFrame:
    """Return each name with an `id`, its integer-encoded trigrams (`tokens`, rarest first) and two parity bitmaps."""
    trigrams = repartition_full_width(names, "name").withColumn(
        "gram", F.explode(character_ngrams("name", 3))
    )
    # Normalised text uses 37 distinct characters, so there are at most 37 ** 3 trigrams and a rank fits in two bytes.
    rank_sql = (
        "CAST(row_number() OVER (ORDER BY count, gram) - 32768 AS SMALLINT) AS token"
    )
    token_lookup = F.broadcast(
        trigrams.groupBy("gram").count().selectExpr("gram", rank_sql)
    )
    bit_sql = "pmod(hash(token), 128)"
    tokens_by_name = trigrams.join(token_lookup, "gram").groupBy("name")
    return tokens_by_name.agg(
        F.sort_array(F.collect_list("token")).alias("tokens"),
        F.expr(f"bit_xor(IF({bit_sql} < 64, shiftleft(1L, {bit_sql}), 0L)) AS low"),
        F.expr(
            f"bit_xor(IF({bit_sql} < 64, 0L, shiftleft(1L, {bit_sql} - 64))) AS high"
        ),
    ).withColumn("id", F.monotonically_increasing_id())


def _min_token_count_sql(fraction: float, size_sql: str) -> str:
    """Return SQL for ceil(size * `fraction`), with an epsilon so that floating-point error never overestimates it."""
    return f"CAST(ceil(({size_sql}) * {float(fraction)}D - 1e-9) AS INT)"


def _min_overlap_sql(threshold: float, total_size_sql: str) -> str:
    return _min_token_count_sql(threshold / (1 + threshold), total_size_sql)


def _join_bucket_list(entries: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
    flagged_buckets = buckets.selectExpr("bucket", "true AS crowded")
    return listing_join(
        entries, flagged_buckets, "bucket", how, most_bytes=LARGEST_KEY_TABLE_BYTES
    )


def _refine_entries(entries: DataFrame, threshold: float) -> DataFrame:
    """Explode each entry flagged as `crowded` into one entry per token in `ahead` that could be the next shared token.

    `depth` is the number of tokens in the `bucket` key, and `reach` is an upper bound on the overlap. An entry that
    could match without sharing another token is also assigned to a separate bucket for that case.
    """
    min_overlap_sql = _min_token_count_sql(threshold, "size")
    steps_sql = f"sequence(IF(depth > 0 AND depth >= {min_overlap_sql}, 0, 1), least(size(ahead), reach - {min_overlap_sql} + 1))"
    entries = entries.withColumn(
        "split", F.expr(f"crowded AND depth < {_MAX_SPLIT_DEPTH}")
    )
    return entries.withColumn(
        "step", F.expr(f"explode(IF(split, {steps_sql}, array(0)))")
    ).selectExpr(
        *(
            name
            for name in entries.columns
            if name not in ("bucket", "depth", "reach", "ahead", "crowded", "split")
        ),
        "IF(split, xxhash64(bucket, get(ahead, step - 1)), bucket) AS bucket",
        f"CASE WHEN step > 0 THEN depth + 1 WHEN split THEN {_MAX_SPLIT_DEPTH} ELSE depth END AS depth",
        "reach - greatest(step - 1, 0) AS reach",
        "IF(step > 0, slice(ahead, step + 1, size(ahead)), ahead) AS ahead",
    )


def _split_buckets(
    entries: DataFrame, buckets_by_depth: list[DataFrame], threshold: float
) -> DataFrame:
    """Split the buckets listed in `buckets_by_depth`, one depth at a time."""
    for buckets in buckets_by_depth:
        entries = _refine_entries(
            _join_bucket_list(entries, buckets, "left"), threshold
        )
    return entries


def _build_initial_entries(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    sized_sets = trigram_sets.withColumn("size", F.size("tokens")).withColumn(
        "reach", F.col("size")
    )
    prefix_sql = f"slice(tokens, 1, size - {_min_token_count_sql(threshold, 'size')} + {_MAX_SPLIT_DEPTH}) AS ahead"
    return _refine_entries(
        sized_sets.selectExpr(
            *_COMPARISON_COLUMNS,
            prefix_sql,
            "0L AS bucket",
            "0 AS depth",
            "true AS crowded",
        ),
        threshold,
    )


def _find_oversized_buckets(
    entries: DataFrame, threshold: float, crowd: int
) -> list[tuple[DataFrame, int]]:
    """Return the buckets estimated to exceed `crowd` entries, and the largest size, for each depth that has any."""
    stride = max(crowd // _SAMPLES_PER_BUCKET, 1)
    oversized_by_depth = []
    sample = entries.where(F.xxhash64("id") % stride == 0)
    for _ in range(_MAX_SPLIT_DEPTH):
        bucket_sizes = sample.groupBy("bucket").agg(
            (F.count("*") * stride).alias("entries")
        )
        oversized_buckets, metrics = materialize_with_metrics(
            bucket_sizes.where(F.col("entries") > crowd), most=F.max("entries")
        )
        if not metrics["most"]:
            break
        oversized_by_depth.append((oversized_buckets, metrics["most"]))
        sample = _split_buckets(sample, [oversized_buckets], threshold)
    return oversized_by_depth


def _generate_candidate_pairs(
    entries: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Return pairs of entries (`a`, `b`) that share a bucket, using a tiled join for buckets that remain oversized."""
    oversized_by_depth = _find_oversized_buckets(entries, threshold, crowd)
    buckets_by_depth = [
        buckets for buckets, _ in oversized_by_depth[: _MAX_SPLIT_DEPTH - 1]
    ]
    max_task_rows = crowd * _BUCKETS_PER_TASK
    pre_shuffle_buckets = [
        buckets.where(F.col("entries") > max_task_rows)
        for buckets, max_size in oversized_by_depth[: _MAX_SPLIT_DEPTH - 1]
        if max_size > max_task_rows
    ]
    partitioned_entries = repartition_full_width(
        _split_buckets(entries, pre_shuffle_buckets, threshold).withColumn(
            "route", F.col("bucket")
        ),
        "route",
    )
    refined_entries = _split_buckets(partitioned_entries, buckets_by_depth, threshold)
    pair_dfs = []

    # Side a is the smaller set of a pair, so a tighter prefix filter applies to it.
    entry_struct = F.struct(*_COMPARISON_COLUMNS)
    may_be_smaller = F.expr(f"a.reach >= {_min_overlap_sql(threshold, '2 * a.size')}")
    if len(oversized_by_depth) == _MAX_SPLIT_DEPTH:
        skewed_buckets, _ = oversized_by_depth[-1]
        refined_entries = _join_bucket_list(refined_entries, skewed_buckets, "anti")
        skewed_entries = _join_bucket_list(
            _split_buckets(entries, buckets_by_depth, threshold), skewed_buckets, "semi"
        )
        skewed_entries = materialize(
            skewed_entries.select("bucket", entry_struct.alias("a"))
        )
        pair_dfs.append(
            tiled_join(
                skewed_entries.where(may_be_smaller),
                skewed_entries.toDF("bucket", "b"),
                "bucket",
                crowd,
            )
        )
    # Including the partition key `route` in the grouping avoids another shuffle.
    buckets = (
        refined_entries.groupBy("route", "bucket")
        .agg(F.collect_list(entry_struct).alias("members"))
        .where("size(members) > 1")
    )
    smaller_side = buckets.select("members", F.explode("members").alias("a")).where(
        may_be_smaller
    )
    pair_dfs.append(smaller_side.withColumn("b", F.explode("members")))
    return union_all(df.select("a", "b") for df in pair_dfs)


def _passes_candidate_filters(threshold: float) -> Column:
    """Return a predicate for pairs that may be similar. Each differing bit implies a trigram found in only one set."""
    min_overlap_sql = _min_overlap_sql(threshold, "a.size + b.size")
    return F.expr(
        f"""bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high) <= a.size + b.size - 2 * {min_overlap_sql}
            AND (a.size < b.size OR a.size = b.size AND a.id < b.id)
            AND least(a.reach, b.reach) >= {min_overlap_sql}"""
    )


def find_near_duplicates(
    texts: DataFrame, column: str, threshold: float = 0.8, crowd: int = 1_000
) -> DataFrame:
    """Return all pairs of distinct normalised names with a trigram Jaccard `similarity` of at least `threshold`.

    Length, positional and bitmap filters prune most candidate pairs before the full sets are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    trigram_sets = materialize(
        _build_trigram_sets(
            texts.select(normalize_text(column).alias("name")).distinct()
        )
    )
    candidates = _generate_candidate_pairs(
        _build_initial_entries(trigram_sets, threshold), threshold, crowd
    )
    pairs = (
        candidates.where(_passes_candidate_filters(threshold))
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            trigram_sets.selectExpr("id", f"name AS text_{side}"),
            {f"id_{side}": "id"},
        )
    trigram_cols = [character_ngrams(f"text_{side}", 3) for side in "ab"]
    scored_pairs = pairs.select(
        F.least("text_a", "text_b").alias("name_a"),
        F.greatest("text_a", "text_b").alias("name_b"),
        (
            F.size(F.array_intersect(*trigram_cols))
            / F.size(F.array_union(*trigram_cols))
        ).alias("similarity"),
    )
    return scored_pairs.where(F.col("similarity") >= threshold)
