"""Spark helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.arrays import iter_batch_slices
from termweave.operators.combining import listing_join
from termweave.runtime.scratch import materialize, materialize_counted

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_LARGEST_BROADCAST_BYTES = 8 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def fingerprint(text: Column) -> Column:
    """Return a 128-bit digest to shuffle in place of `text`. A 64-bit hash would collide in a large corpus."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add the working `columns`, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct built by `wrap_rows` and add `columns`, replacing existing columns of the same name."""
    field_names = df.schema["row"].dataType.names
    original_columns = {
        name.lower() if name.lower() in columns else name: F.col("row")[name]
        for name in field_names
    }
    return df.select(
        *(value.alias(name) for name, value in (original_columns | columns).items())
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join wide rows to a materialized results table, using a broadcast join up to 8 MB and a shuffle join above."""
    return listing_join(df, results, on, how, where, _LARGEST_BROADCAST_BYTES)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 2 MB, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *further: Column,
) -> Column:
    """Apply `function` to `text` and any `further` columns as an Arrow UDF, in small batches of whole texts.

    The function receives Arrow arrays. Null texts become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_size(spark)

    @F.arrow_udf(result_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[batch_slice] for column in columns))
                for batch_slice in iter_batch_slices(columns[0])
            ]
        )

    return apply_in_slices(F.make_valid_utf8(text_or_empty()), *further)


def sample_texts(df: DataFrame, size: int, stratum: Column) -> DataFrame:
    """Return a stratified sample of at most `size` distinct (`stratum`, `text`) pairs, with equal quotas per stratum.

    Sampling uses a hash of the text (`draw`), so it is independent of the row order and partitioning of `df`.
    Strata are counted without reading the text column, so null and duplicate texts count against the quota.
    """
    df = df.select(stratum.alias("stratum"), "text").dropna(subset="stratum")
    counts, num_strata = materialize_counted(df.groupBy("stratum").count())
    quota = size // max(num_strata, 1)
    sampled = listing_join(
        df.dropna().withColumn("draw", F.xxhash64("text")), counts, "stratum"
    )
    sampled = materialize(
        sampled.where(F.pmod("draw", "count") < quota).drop("count").distinct()
    )
    cutoffs = sampled.groupBy("stratum").agg(
        F.get(F.sort_array(F.collect_list("draw")), quota).alias("cutoff")
    )
    return listing_join(
        sampled, materialize(cutoffs), "stratum", "anti", F.expr("draw >= cutoff")
    )
