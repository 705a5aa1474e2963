"""Queries that run the corpus operators on a folder of `<table>.parquet`, some with DuckDB reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.decontamination import find_leaks
from termweave.llm.language import fit_language_model, identify_languages
from termweave.llm.licenses import scan_licenses
from termweave.llm.lines import drop_repeated_lines
from termweave.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from termweave.llm.neighbors import find_nearest_neighbors
from termweave.llm.notices import NOTICES
from termweave.llm.packing import pack_sequences
from termweave.llm.sharding import assign_shards
from termweave.llm.texts import join_results, text_or_empty
from termweave.llm.tokens import read_vocabulary
from termweave.llm.toxicity import fit_toxicity_model, score_toxicity
from termweave.llm.urls import ALLOW, BLOCK, apply_url_rules
from termweave.runtime.scratch import materialize
from termweave.sources.parquet import table_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# (label, phrase) pairs whose individual occurrences are counted in the license report.
BASE_PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from `folder`."""
    return spark.read.parquet(table_path(folder, table))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], *columns: str
) -> DataFrame:
    structs = (
        F.struct(*(F.lit(value).alias(name) for value, name in zip(row, columns)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(
    spark: SparkSession, folder: str, most_toxic: int = 5_000
) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and whether it was `held_out` from training.

    One fifth of the documents is held out. Of the rest, up to `most_toxic` documents labeled toxic are the positive
    examples, and all form the unlabeled set. Non-toxic labels are used only to estimate the class prior.
    """
    docs = _read_texts(spark, folder)
    is_held_out = _is_in_fold(0, 5)
    labels = read_table(spark, folder, "labels").where(~is_held_out)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positive_ids = (
        labels.where("toxic = 1")
        .select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_toxic)
    )
    positives = join_results(docs, materialize(positive_ids), "doc_id", "semi")
    scored = score_toxicity(
        docs, fit_toxicity_model(positives, docs.where(~is_held_out), prior, most_toxic)
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's `shard` and `slot`, with the size and checksum of its text after sharding.

    The balancing criterion (`law`) is "rows": shard row counts differ by at most one. With bounded loads, a
    document's shard depends on the other documents, so `grown_shard`, its shard after adding one more, is null.
    """
    return assign_shards(_read_texts(spark, folder), shards).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top `k` neighbors by inner product, among all embeddings, for each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"), k)


def url_verdicts(
    spark: SparkSession, folder: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. `blocklist` adds `url` values to block."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = _create_literal_df(spark, URL_RULES, "host", "path", "verdict")
    return apply_url_rules(pages, rules, blocklist).drop("url")


URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
winners AS (
    SELECT p.host, p.path, max_by({rule: r.host || r.path, verdict: r.verdict}, length(r.host || r.path)) AS winner
    FROM parts p JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL)
SELECT page_id, host, path, winner.rule AS rule, coalesce(winner.verdict, 'allow') AS verdict
FROM parts LEFT JOIN winners USING (host, path)
"""


def benchmark_leaks(
    spark: SparkSession, folder: str, block_passages: int = 100_000
) -> DataFrame:
    """Return whether each document is `contaminated` by the benchmark, with matched items and positions in `leaks`."""
    with_leaks = find_leaks(
        _read_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        block_passages=block_passages,
    )
    return with_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens. `vocabulary` is the path to a rank file."""
    return pack_sequences(_read_texts(spark, folder), read_vocabulary(vocabulary))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it is in the third `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, 3)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's five-word shingle count, its near-duplicate group and whether it is kept."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(threshold)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM (SELECT DISTINCT * FROM placed) QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reach AS (SELECT * FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other),
firsts AS (SELECT one AS doc_id, min(other) AS first_id FROM reach GROUP BY ALL)
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(first_id, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN firsts USING (doc_id)
"""


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, the count and position range of base phrase matches, and license labels.

    `labels` is `base_labels` plus the labels of matched standard notices. `score` is the highest span score, or 0.
    """

    def concat_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    scanned = scan_licenses(
        _read_texts(spark, folder),
        _create_literal_df(spark, BASE_PHRASES + NOTICES, "label", "text"),
    )
    base_spans = F.filter(
        "spans", lambda span: span.wording.isin([phrase for _, phrase in BASE_PHRASES])
    )
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        concat_labels("base.label").alias("base_labels"),
        concat_labels("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in an earlier document and return each document's line count, dropped count and text SHA-256."""
    deduplicated = drop_repeated_lines(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""
