"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output. Handling of
nulls, ties and duplicate rows is documented on each stage and its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.decontamination import drop_leaks
from termweave.llm.language import fit_language_model, filter_by_language
from termweave.llm.lines import drop_repeated_lines
from termweave.llm.near_duplicates import drop_near_duplicates
from termweave.llm.packing import pack_sequences
from termweave.llm.queries import read_table
from termweave.llm.texts import wrap_rows, unwrap_rows
from termweave.llm.tokens import read_vocabulary
from termweave.runtime.scratch import drop_scratch_tables, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on rows with a `lang` label and keep documents in any of those languages.

    Documents whose text is null or contains no letters are dropped. If no row has a `lang`, all others are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, and recompute `n_chars` for modified documents.

    Documents reduced to whitespace are dropped. Documents whose text was already null or empty are kept.
    """
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduplicated = drop_repeated_lines(
        wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    row = F.col("row").withField("text", F.col("text"))
    is_unchanged = F.col("n_dropped") == 0
    if "n_chars" in docs.columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(char_count)
        )
    return unwrap_rows(
        deduplicated.where(is_unchanged | F.col("text").rlike(r"\S")).withColumn(
            "row", row
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicate documents.

    Clusters are linked by 80% overlap of five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the tokens into sequences. A null or empty text yields a single end token."""
    return pack_sequences(docs, read_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(docs)
        docs = result
    return docs
