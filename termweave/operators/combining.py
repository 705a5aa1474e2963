"""Skew-resistant joins and union helpers.

No join here broadcasts a side of unknown size. Spark broadcasts a side that is below
`spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from termweave.runtime.scratch import materialize
from termweave.runtime.session import get_shuffle_partitions

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Broadcast size limit for a materialized key-only table, about three million ids.
LARGEST_KEY_TABLE_BYTES = 16 << 20

_MAX_IN_LIST_BYTES = 1 << 20
_MAX_IN_LIST_KEYS = 200
_FILTERING_JOIN_TYPES = ("semi", "anti")


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large when they are unknown."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _will_be_broadcast(rows: DataFrame) -> bool:
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_safely_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast `rows`, with a safety margin in case the size is badly underestimated."""
    return _estimate_size_bytes(rows) <= _MAX_IN_LIST_BYTES and _will_be_broadcast(rows)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_table_name(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union all tables by column name, prepending a column with each row's source table name."""
    return union_all(
        rows.select(F.lit(name).alias(column), "*") for name, rows in tables.items()
    )


def _build_tagged_join_condition(
    rows: DataFrame, key_pairs: Mapping[str, str], tag: int
) -> Column:
    """Build an equi-join condition on `key_pairs` whose hash partitioning depends on `tag`."""
    (left, right), *remaining_pairs = key_pairs.items()
    if isinstance(rows.schema[left].dataType, IntegralType):
        tagged_sql = f"(`{left}` ^ {tag}L) = (`{right}` ^ {tag}L)"
    else:
        tagged_sql = (
            f"`{left}` = `{right}` AND hash(`{left}`, {tag}L) = hash(`{right}`, {tag}L)"
        )
    return F.expr(
        " AND ".join(
            [
                tagged_sql,
                *(f"`{key}` = `{other_key}`" for key, other_key in remaining_pairs),
            ]
        )
    )


def _equi_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str,
    where: Column | None,
    plain: bool,
) -> DataFrame:
    key_pairs = _normalize_join_keys(on)
    key_aliases = {key: f"_other_{key}" for key in key_pairs.values()}
    key_pairs = {key: key_aliases[other_key] for key, other_key in key_pairs.items()}
    is_filtering_join = how in _FILTERING_JOIN_TYPES
    if plain:
        # A plain equality lets the optimizer push key predicates down to both sides of the join.
        condition = F.expr(
            " AND ".join(
                f"`{key}` = `{other_key}`" for key, other_key in key_pairs.items()
            )
        )
    else:
        if is_filtering_join and where is None:
            # Semi and anti joins can only split skew on the left side, so deduplicate `other` to remove its hot keys.
            other = other.distinct()
        # Joins with the same columns and type get the same tag, so they can still reuse a shuffle and generated code.
        condition = _build_tagged_join_condition(
            rows,
            key_pairs,
            zlib.crc32(repr((rows.columns, other.columns, how)).encode()),
        )
    joined = rows.join(
        other.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined if is_filtering_join else joined.drop(*key_aliases.values())


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    return (
        on
        if isinstance(on, Mapping)
        else {name: name for name in ([on] if isinstance(on, str) else on)}
    )


def _prune_join_columns(
    other: DataFrame, on: JoinKeys, how: str, where: Column | None
) -> DataFrame:
    return (
        other.select(*dict.fromkeys(_normalize_join_keys(on).values()))
        if how in _FILTERING_JOIN_TYPES and where is None
        else other
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join two tables so that hot keys can be split across tasks.

    `on` names shared join keys, or maps the keys of `rows` to those of `other`. The result has the columns of
    `rows` and the non-key columns of `other`. `where` is an additional join condition. Null keys never match.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle
    and no downstream operator relies on the join's partitioning. A plain join next to an aggregate or another join
    on the same key meets neither condition and leaves a high-degree concept in one task. The first key is therefore
    compared in an equivalent, tagged form that no adjacent operator is partitioned by, which forces a dedicated
    shuffle. If `other` is small enough for Spark to broadcast, a plain join is used instead.
    """
    other = _prune_join_columns(other, on, how, where)
    return _equi_join(rows, other, on, how, where, _will_be_broadcast(other))


def listing_join(
    rows: DataFrame,
    listing: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    where: Column | None = None,
    most_bytes: int = _MAX_IN_LIST_BYTES,
) -> DataFrame:
    """Join to a lookup table that is expected to be small, such as the domains, so that every key is a hot key.

    `listing` is broadcast if its stored size is known to be at most `most_bytes`, and is shuffled otherwise.
    """
    listing = _prune_join_columns(listing, on, how, where)
    can_broadcast = _estimate_size_bytes(listing) <= most_bytes
    return _equi_join(
        rows,
        F.broadcast(listing) if can_broadcast else listing,
        on,
        how,
        where,
        can_broadcast,
    )


def id_join(
    rows: DataFrame, ids: DataFrame, on: JoinKeys, how: str, where: Column | None = None
) -> DataFrame:
    """Join to a narrow, materialized id table. `rows` is not shuffled unless there are many millions of ids."""
    return listing_join(rows, ids, on, how, where, LARGEST_KEY_TABLE_BYTES)


def plain_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on untagged keys, so that key predicates are pushed down to both scans.

    Use instead of `skew_join` when no adjacent operator is partitioned by the join keys.
    """
    return _equi_join(rows, other, on, how, where, plain=True)


def filter_by_known_concepts(
    rows: DataFrame, concepts: DataFrame, id_cols: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Keep the rows whose `id_cols` all match a `concept_id`. Duplicates in `concepts` do not duplicate rows."""
    ids = concepts.select("concept_id")
    return reduce(
        lambda acc, id_col: skew_join(acc, ids, {id_col: "concept_id"}, "semi"),
        id_cols,
        rows,
    )


def prefilter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the `rows` whose `key` occurs in `keys_df`, using a predicate that allows data skipping.

    The predicate is an IN list if there are few keys, and a min/max range otherwise. Collecting them runs a job.
    """
    values = [
        value
        for (value,) in keys_df.select(key).orderBy(key).take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) <= _MAX_IN_LIST_KEYS:
        return rows.where(F.col(key).isin(values))
    return rows.where(F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first()))


def repartition_full_width(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions, round-robin or by `keys`.

    Use before a step that is more expensive than its input size suggests.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1_000
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where the output rather than the input is skewed.

    The matches of a hot key are split into tiles of about `tile_rows` by `tile_rows`, which are distributed
    across tasks. Every match is produced exactly once. Identical rows get the same salt.
    """
    keys = union_with_table_name(
        {"_across": left.select(key), "_down": right.select(key)}, "side"
    )
    salt_counts = [
        F.expr(f"ceil(count_if(side = '{side}') / {tile_rows}) AS {side}")
        for side in ("_across", "_down")
    ]
    hot_keys = materialize(
        keys.groupBy(key).agg(*salt_counts).where("greatest(_across, _down) > 1")
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = listing_join(rows, hot_keys, key, "left").select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), F.greatest(salt_col, F.lit(1))).alias(
                salt_col
            ),
            F.expr(f"explode(sequence(0, greatest({replica_col}, 1) - 1))").alias(
                replica_col
            ),
        )
        return repartition_full_width(salted, key, "_across", "_down")

    left = salt_and_replicate(left, "_across", "_down")
    right = salt_and_replicate(right, "_down", "_across")
    return left.join(right.hint("merge"), [key, "_across", "_down"]).drop(
        "_across", "_down"
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with `tiled_join`, or skip its key counting if both sides are small enough to broadcast."""
    both_broadcastable = _will_be_broadcast(left) and _will_be_broadcast(right)
    return (
        skew_join(left, right, key)
        if both_broadcastable
        else tiled_join(left, right, key)
    )


def node_join(
    edges: DataFrame, nodes: DataFrame, key: str, tile_rows: int = 10_000
) -> DataFrame:
    """Inner join a full edge table to its nodes with balanced tasks. Both inputs should be cheap to scan twice.

    AQE sizes tasks by compressed bytes, so it can leave millions of narrow rows in one task, including all edges of
    a high-degree node. Unless `nodes` can be broadcast, such edges are salted across all shuffle partitions.
    """
    return (
        skew_join(edges, nodes, key)
        if _will_be_broadcast(nodes)
        else tiled_join(edges, nodes, key, tile_rows)
    )
