"""Train/test split assignment. Splits only restrict the training data; every row is still scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import listing_join

# Ids divisible by this value are held out from training and used for evaluation.
HOLDOUT_MODULUS = 5


def is_held_out(identifier: Column) -> Column:
    """Return whether an id belongs to the holdout set."""
    return identifier % HOLDOUT_MODULUS == 0


def with_split(
    df: DataFrame, lookup_df: DataFrame, label_col: str, identifier: Column
) -> DataFrame:
    """Add a `split` column: 'unlisted' if the row's label is not in `lookup_df`, otherwise 'test' or 'train' by id."""
    flagged = listing_join(
        df, lookup_df.select(label_col, F.lit(True).alias("_listed")), label_col, "left"
    )
    split = (
        F.when(F.isnull("_listed"), "unlisted")
        .when(is_held_out(identifier), "test")
        .otherwise("train")
    )
    return flagged.withColumn("split", split).drop("_listed")
