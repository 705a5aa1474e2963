"""Licence template matching by diagonal voting.

Every rolling word k-gram of the corpus is joined to the templates' k-grams. Each hit votes for its diagonal, the
word position at which the template would start. Insertions and deletions shift the diagonal slightly, so
nearby diagonals are merged into runs. Each run with enough votes is then aligned with the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from termweave.llm import arrays
from termweave.llm.texts import (
    join_results,
    limit_arrow_batch_size,
    wrap_rows,
    map_texts,
    text_or_empty,
    unwrap_rows,
)
from termweave.operators.combining import listing_join
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_metrics,
)

# Enough for a few million template words. A larger index requires shuffling every k-gram of the corpus.
_MAX_BROADCAST_INDEX_BYTES = 32 << 20

_ALPHABET = arrays.build_byte_alphabet(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "wording": pa.string(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def _tokenize(texts: pa.Array) -> arrays.HashedWords:
    return arrays.split_words(*arrays.encode_bytes(texts, _ALPHABET))


def _extract_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into one row per word `position` and n-gram `width`, with its `key` and the `gram` hash."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_batch_slices(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                ngrams = np.stack(
                    [arrays.hash_word_ngrams(words, width) for width in widths], axis=1
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "grams": arrays.to_list_array(
                            ngrams.ravel(), len(widths) * words.bounds
                        ),
                    }
                )

    limit_arrow_batch_size(texts.sparkSession)
    ngrams_df = texts.select("key", F.make_valid_utf8(text_or_empty()).alias("text"))
    ngrams_df = ngrams_df.mapInArrow(hash_ngrams, "key long, grams array<long>").select(
        "key", F.posexplode("grams")
    )
    width = F.get(F.lit(widths), F.col("pos") % len(widths)).alias("width")
    return ngrams_df.select(
        "key",
        F.expr(f"pos div {len(widths)} AS position"),
        width,
        F.expr("col AS gram"),
    )


def _prepare_templates(
    templates: DataFrame, k: int, min_score: float
) -> tuple[DataFrame, list[int]]:
    """Return the deduplicated templates with their `words`, edit `budget` and `k`, plus the distinct values of k.

    Short templates get a smaller k, so that at least one k-gram stays intact under any edits within the budget.
    """

    def hash_words(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return arrays.to_list_array(words.hashes.view(np.int64), words.bounds)

    templates = templates.withColumn(
        "words", map_texts(templates.sparkSession, hash_words, "array<long>")
    )
    templates = templates.where("label IS NOT NULL AND size(words) > 0").groupBy(
        "label", "words"
    )
    templates = templates.agg(F.min("text").alias("text")).selectExpr(
        "*",
        "xxhash64(label, words) AS template",
        f"int(size(words) * (1 - {min_score}D) + 1e-9) AS budget",
    )
    templates = templates.withColumn(
        "k", F.expr(f"least({k}, int(size(words) / (budget + 1)))")
    )
    templates, metrics = materialize_with_metrics(templates, widths=F.collect_set("k"))
    return templates, sorted(metrics["widths"]) or [k]


def _find_candidate_regions(
    docs: DataFrame, templates: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the `candidates` for each text `key`: templates with the diagonal runs where they may match."""
    index = join_results(
        _extract_ngrams(templates.selectExpr("template AS key", "text"), widths),
        templates,
        {"key": "template"},
    )
    index = index.where("width = k AND position + k <= size(words)").selectExpr(
        "gram",
        "key AS template",
        "position AS offset",
        "budget",
        "size(words) - k + 1 - k * budget AS needed",
    )
    hits = listing_join(
        _extract_ngrams(docs, widths),
        materialize(index),
        "gram",
        most_bytes=_MAX_BROADCAST_INDEX_BYTES,
    )
    hits = hits.selectExpr(
        "key", "template", "budget", "needed", "position - offset AS diagonal", "offset"
    )
    # Duplicate texts share a key, so deduplicate the hits to count each vote once.
    votes = (
        hits.distinct()
        .groupBy("key", "template", "budget", "needed", "diagonal")
        .agg(F.count("*").alias("votes"))
    )

    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    votes = votes.withColumn(
        "apart",
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col("budget"),
    )
    runs = votes.withColumn("run", F.count_if("apart").over(diagonal_window)).groupBy(
        "key", "template", "needed", "run"
    )
    runs = runs.agg(
        F.sum("votes").alias("votes"),
        F.array(F.min("diagonal"), F.max("diagonal")).alias("diagonals"),
    )
    candidate_runs = (
        runs.where("votes >= needed")
        .groupBy("key", "template")
        .agg(F.collect_list("diagonals").alias("runs"))
    )
    candidate = F.struct("label", "text", "words", "budget", "runs")
    return (
        join_results(candidate_runs, templates, "template")
        .groupBy("key")
        .agg(F.collect_list(candidate).alias("candidates"))
    )


def _find_occurrences(
    words: np.ndarray, template: list[int], max_edits: int, runs: list[list[int]]
) -> list[tuple]:
    """Return (first word, end, edits) for every exact match and for the best non-overlapping approximate matches."""
    matches = set()
    for min_diagonal, max_diagonal in runs:
        region_start = max(min_diagonal - max_edits, 0)
        region = words[region_start : max_diagonal + len(template) + max_edits]
        # Each DP cell packs two values: edits * scale + the word at which its alignment started.
        scale = len(region) + 1
        dp_row = np.arange(scale)
        insertion_costs = scale * np.arange(scale)
        for word in template:
            next_row = dp_row + scale
            next_row[1:] = np.minimum(
                next_row[1:], dp_row[:-1] + scale * (region != word)
            )
            dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
        ends = np.flatnonzero(dp_row < scale * (max_edits + 1))
        edits, starts = np.divmod(dp_row[ends], scale)
        matches.update(
            zip(
                edits.tolist(),
                (region_start + starts).tolist(),
                (-region_start - ends).tolist(),
            )
        )
    is_covered = np.zeros(len(words), bool)
    selected = []
    for edits, start, negated_end in sorted(matches):
        if not edits or not is_covered[start:-negated_end].any():
            is_covered[start:-negated_end] = True
            selected.append((start, -negated_end, edits))
    return selected


def _verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """Align each text with its candidate templates and return its word count and matching spans."""
    symbols, bounds = arrays.encode_bytes(texts, _ALPHABET)
    words = arrays.split_words(symbols, bounds)
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(candidates.is_valid()):
        word_slice = slice(*words.bounds[row : row + 2])
        data = np.frombuffer(texts[row].as_buffer(), np.uint8)
        code_point_offsets = arrays.sizes_to_offsets(data & 0xC0 != 0x80)
        starts, ends = (
            code_point_offsets[edges[word_slice] - bounds[row]]
            for edges in (words.starts, words.ends)
        )
        for label, template_text, template, max_edits, runs in (
            candidate.values() for candidate in candidates[row].as_py()
        ):
            for first_word, end_word, edits in _find_occurrences(
                words.hashes[word_slice].view(np.int64), template, max_edits, runs
            ):
                spans[row].append(
                    (
                        first_word,
                        starts[first_word],
                        ends[end_word - 1],
                        label,
                        template_text,
                        1 - edits / len(template),
                    )
                )
    spans = pa.array(map(sorted, spans), pa.list_(_SPAN_TYPE))
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), spans], fields=list(_SCAN_RESULT_TYPE)
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, k: int = 3, min_score: float = 0.8
) -> DataFrame:
    """Add each full text's word count, `n_words`, and the `spans` that match any of `templates` (`label`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A span has the template's
    `label` and `wording`, a zero-based `first_word`, the code point range [`start`, `end`), and a `score` of
    1 - word edits / template word count. Every exact match is reported. An approximate match is reported if it
    reaches `min_score` and overlaps no better match of the same template. Spans are sorted by position.

    All rows are returned, including duplicates. Null and empty texts have no words and no spans. Templates with a
    null label or no words are ignored, and duplicate templates count once.
    """
    if k < 1 or not 0.5 <= min_score <= 1:
        raise ValueError("k must be at least 1, and the least score between 0.5 and 1")
    docs = wrap_rows(docs, key=F.xxhash64(text_or_empty()), text=F.col("text"))
    templates, widths = _prepare_templates(templates, k, min_score)
    regions_df = materialize(_find_candidate_regions(docs, templates, widths))
    drop_scratch_tables(templates)
    scan_result = map_texts(
        docs.sparkSession,
        _verify_candidates,
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
        F.col("candidates"),
    )
    joined_df = join_results(docs.drop("text"), regions_df, "key", "left").withColumn(
        "text", F.col("row.text")
    )
    return unwrap_rows(
        joined_df.withColumn("scan", scan_result),
        n_words=F.col("scan.n_words"),
        spans=F.col("scan.spans"),
    )
