"""Removal of boilerplate: lines that recur across documents. It uses built-in functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.texts import (
    ascii_lower,
    join_results,
    wrap_rows,
    fingerprint,
    text_or_empty,
    unwrap_rows,
)
from termweave.operators.combining import skew_join
from termweave.runtime.scratch import drop_scratch_tables, materialize

_WHITESPACE = " \t\n\v\f\r"

# For each line up to the last of the sorted `dropped` positions, whether it is one of them.
_DROP_MASK_SQL = """flatten(transform(dropped, (position, n) ->
    array_append(array_repeat(false, position - coalesce(get(dropped, n - 1) + 1, 0)), true)))"""


def _find_lines_to_drop(
    docs: DataFrame, least_documents: int, least_length: int, keep_first: bool
) -> DataFrame:
    """The `dropped` line numbers of each `version`, a text under an id, that loses any. No text is shuffled."""
    keys = F.transform(
        F.split(ascii_lower(F.col("text")), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITESPACE)),
    )
    lines = docs.select(
        "doc_id", "version", F.posexplode(keys).alias("position", "key")
    )
    lines = materialize(
        lines.where(F.length("key") >= least_length).withColumn(
            "key", fingerprint(F.col("key"))
        )
    )
    holders = lines.select("key", "doc_id").distinct().groupBy("key")
    holders = holders.agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    doomed = skew_join(
        lines, holders.where(F.col("documents") >= least_documents), "key"
    )
    if keep_first:
        doomed = doomed.where("NOT doc_id <=> first_id")
    per_text = doomed.groupBy("version", F.col("doc_id").alias("holder_id"))
    positions = materialize(
        per_text.agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    drop_scratch_tables(lines)
    return positions


def drop_repeated_lines(
    docs: DataFrame,
    least_documents: int = 2,
    least_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove repeated lines from each `text`, and add `n_lines`, counted before, and `n_dropped`.

    A line's key is the line without outer ASCII white space and with A-Z lower-cased. A key of at least
    `least_length` code points that `least_documents` or more ids hold loses all its lines, except, with
    `keep_first`, those under the smallest id. The other lines stay as they are, in their order.

    Every row is returned. Rows that share an id count as one document, and so do all rows without an id, which
    rank last. A null or empty text is one empty line, and a null text stays null.
    """
    docs = wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        text=text_or_empty(),
        version=F.xxhash64("doc_id", text_or_empty()),
    )
    positions = _find_lines_to_drop(docs, least_documents, least_length, keep_first)
    # The join may shuffle the rows, so the text passes through it only inside its row.
    docs = join_results(
        docs.drop("text"), positions, "version", "left", F.expr("doc_id <=> holder_id")
    )
    docs = docs.withColumn("text", F.coalesce("row.text", F.lit("")))
    kept = F.expr(
        f"zip_with(lines, {_DROP_MASK_SQL}, (line, marked) -> IF(marked, NULL, line))"
    )
    return unwrap_rows(
        docs.withColumn("lines", F.split("text", "\n")),
        text=F.when(
            F.expr("dropped IS NULL OR text = ''"), F.col("row.text")
        ).otherwise(F.array_join(kept, "\n")),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )
