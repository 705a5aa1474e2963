"""Salting for skewed keys. It also spreads identical rows, which a content hash cannot separate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import listing_join
from termweave.runtime.scratch import materialize, materialize_counted


def salt_skewed_keys(df: DataFrame, key: str, crowd: int) -> DataFrame:
    """Add a salt column, `lane`, that limits each (`key`, `lane`) group to about `crowd` rows. `key` must not be null.

    Rows with a skewed key are salted by their position in the input. They are materialized with their salts so
    that a retried task sees the same values. All other rows get salt 0.
    """
    salt_counts_df = df.groupBy(key).agg(F.ceil(F.count("*") / crowd).alias("lanes"))
    skewed_keys_df, num_skewed_keys = materialize_counted(
        salt_counts_df.where("lanes > 1")
    )
    unsalted_df = df.withColumn("lane", F.lit(0).cast("long"))
    if not num_skewed_keys:
        return unsalted_df
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "lanes")
    salted_df = materialize(
        listing_join(df, skewed_keys_df, key).withColumn("lane", salt).drop("lanes")
    )
    return listing_join(unsalted_df, skewed_keys_df, key, "anti").unionByName(salted_df)
