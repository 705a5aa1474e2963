"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct letter n-grams of one to four characters that two
strings share, normalised so that a string's kernel with itself is 1. The Nystroem approximation restricts the
regression to kernel values against a few landmark strings, and one output is fitted per language (one-vs-rest).
A long text contains nearly every n-gram, so it is split into windows whose kernel values are averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    encode_code_points,
    segment_ids,
    concat_ranges,
    collapse_separators,
)
from termweave.llm.texts import wrap_rows, map_texts, sample_texts, unwrap_rows
from termweave.operators.grouping import top_k_per_group
from termweave.runtime.scratch import short_lived_tables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_WINDOW_SIZE = 8_192
_WINDOW_BATCH_SIZE = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Language labels and their weights per hashed n-gram (the landmark spectra times the fitted coefficients)."""

    languages: list[str]
    weights: np.ndarray


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with one zero after each word, and the per-text offsets."""
    symbols, bounds = encode_code_points(texts, np.strings.isalpha)
    kept_indices = collapse_separators(symbols)
    return symbols[kept_indices], np.searchsorted(kept_indices, bounds)


def _build_ngram_indicators(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a boolean matrix marking the hashed n-grams present in each string delimited by `bounds`."""
    indicators = np.zeros((len(bounds) - 1, 1 << _FEATURE_BITS), bool)
    for row, start, end in zip(indicators, bounds.tolist(), bounds[1:].tolist()):
        symbols = letters[start:end] + np.uint32(1)
        ngrams = np.zeros(end - start + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngrams = (ngrams[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
            row[(ngrams >> (32 - _FEATURE_BITS)).astype(np.intp)] = True
    return indicators


def _inverse_row_norms(indicators: np.ndarray) -> np.ndarray:
    """Return the factors that scale each row to unit L2 norm."""
    return np.array(
        [[max(np.count_nonzero(row), 1) ** -0.5] for row in indicators], np.float32
    )


def _project_texts(
    texts: pa.Array, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's window-averaged spectrum multiplied by `matrix`, and whether the text contains a letter."""
    letters, bounds = _extract_letters(texts)
    sizes = np.diff(bounds)
    window_counts = -(-sizes // _WINDOW_SIZE)
    text_ids = segment_ids(window_counts)
    window_bounds = np.append(
        bounds[text_ids]
        + concat_ranges(0, window_counts) * sizes[text_ids] // window_counts[text_ids],
        bounds[-1],
    )
    window_weights = (np.diff(window_bounds) / sizes[text_ids])[:, None]
    projections = np.zeros((len(texts), matrix.shape[1]))
    for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        indicators = _build_ngram_indicators(
            letters, window_bounds[batch_start : batch.stop + 1]
        )
        np.add.at(
            projections,
            text_ids[batch],
            indicators.astype(np.float32)
            @ matrix
            * _inverse_row_norms(indicators)
            * window_weights[batch],
        )
    return projections, sizes > 0


def _select_landmarks(sample_df: DataFrame, num_landmarks: int) -> list[str]:
    """Select one window from each of `num_landmarks` sampled texts, round-robin across languages."""
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _WINDOW_SIZE, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    windows_df = sample_df.withColumn("text", F.substring("text", start, _WINDOW_SIZE))
    ranked_df = top_k_per_group(windows_df, ["stratum"], ["draw"], num_landmarks)
    return [
        row.text for row in ranked_df.orderBy("place", "stratum").take(num_landmarks)
    ]


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4_000,
    num_landmarks: int = 128,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Fit a model on the rows that have a `lang` and a `text` containing at least one letter.

    Training uses at most `sample_size` distinct texts, split equally across languages. Set `num_landmarks` to allow
    a few dozen per language. Only the landmarks and the sample's kernel values are collected to the driver.
    """
    with short_lived_tables():
        sample_df = sample_texts(labelled_df, sample_size, F.col("lang")).where(
            F.col("text").rlike(r"\p{L}")
        )
        landmarks = _select_landmarks(sample_df, num_landmarks)
        if not landmarks:
            return LanguageModel([], np.zeros((1 << _FEATURE_BITS, 0), np.float32))
        indicators = _build_ngram_indicators(*_extract_letters(pa.array(landmarks)))
        packed = np.packbits(indicators, axis=1)
        scales = _inverse_row_norms(indicators)

        def compute_kernels(texts: pa.Array) -> pa.Array:
            values = (
                _project_texts(
                    texts, np.unpackbits(packed, axis=1).astype(np.float32).T
                )[0]
                * scales.T
            )
            return to_list_array(
                values.ravel(), sizes_to_offsets(np.full(len(texts), len(scales)))
            )

        kernel = map_texts(labelled_df.sparkSession, compute_kernels, "array<double>")
        kernel_table = (
            sample_df.select("stratum", "draw", kernel.alias("kernel"))
            .toArrow()
            .sort_by("draw")
        )
    languages, labels = np.unique(
        kernel_table["stratum"].to_pylist(), return_inverse=True
    )
    spectra = indicators * scales
    eigenvalues, eigenvectors = np.linalg.eigh((spectra @ spectra.T).astype(float))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.stack(kernel_table["kernel"].to_numpy()) @ whitening
    normal_matrix = features.T @ features + ridge * len(features) * np.eye(
        features.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(
        normal_matrix, features.T @ np.eye(len(languages))[labels]
    )
    return LanguageModel(
        languages.tolist(), spectra.T @ coefficients.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language predicted from each full text, `lang_pred`, and its `score`, clipped to [0, 1].

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Rows are scored independently, without a shuffle, and duplicates are kept.
    """
    languages = np.array(model.languages or [UNDETERMINED])
    weights = (
        model.weights
        if model.languages
        else np.zeros((len(model.weights), 1), np.float32)
    )

    def predict(texts: pa.Array) -> pa.Array:
        scores, has_letter = _project_texts(texts, weights)
        predictions = np.where(
            has_letter, languages[scores.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    predictions_df = wrap_rows(
        docs,
        guess=map_texts(docs.sparkSession, predict, "lang_pred string, score double"),
    )
    return unwrap_rows(
        predictions_df, lang_pred=F.col("guess.lang_pred"), score=F.col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language is `wanted` (default: any known) and scores at least `min_score`.

    Texts that are null or contain no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(wrap_rows(docs, text=F.col("text")), model)
    is_allowed = F.col("lang_pred").isin(model.languages if wanted is None else wanted)
    return unwrap_rows(predictions_df.where(is_allowed & (F.col("score") >= min_score)))
