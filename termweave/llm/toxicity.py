"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative labels.

Training minimizes the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama (2017). Unlabelled text is a mixture
with a known toxic class prior, so the risk on clean text is the risk on the mixture minus its toxic component.
The true difference can't be negative, so a negative estimate indicates overfitting and the gradient step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import (
    to_list_array,
    encode_code_points,
    unique_per_segment,
    segment_ids,
    iter_batch_slices,
    split_words,
)
from termweave.llm.texts import limit_arrow_batch_size, map_texts, sample_texts
from termweave.operators.combining import union_all
from termweave.runtime.parallel import run_in_parallel
from termweave.runtime.scratch import materialize, short_lived_tables

_STEM_LENGTH = 5
_MIN_LIKELIHOOD_RATIO = 10.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_SPARSITY_PENALTY = 0.005
_MIN_WEIGHT = 0.1


class ToxicityModel(NamedTuple):
    """Model parameters: sorted term hashes, their weights and a bias.

    A text's margin is the bias plus the L3 norm of its term weights. Benign text can't dilute a toxic term, and
    unlike with a sum, many low-weight terms in a very long text don't accumulate into a high score.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct words and stems, and the per-text offsets."""
    code_points, offsets = encode_code_points(texts)
    words = split_words(code_points, offsets)
    stems = split_words(code_points, offsets, _STEM_LENGTH)
    return unique_per_segment(
        np.stack([words.hashes, stems.hashes], axis=1).ravel().view(np.int64),
        2 * words.bounds,
    )


def _lookup_term_indices(
    texts: pa.Array, known_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `known_terms` of each text's matching terms, and the per-text offsets."""
    terms, offsets = _extract_terms(texts)
    indices = np.searchsorted(known_terms, terms)
    matches = np.flatnonzero(np.searchsorted(known_terms, terms, "right") > indices)
    return indices[matches].astype(np.int32), np.searchsorted(matches, offsets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _count_document_frequencies(df: DataFrame) -> DataFrame:
    """Count the `texts` containing each `term`, per Arrow batch. The row with a null term holds the batch total."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if len(batch)):
            batch_terms = np.concatenate(
                [
                    _extract_terms(texts[batch_slice])[0]
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
            terms, counts = np.unique(batch_terms, return_counts=True)
            terms = pa.concat_arrays([pa.array(terms), pa.nulls(1, pa.int64())])
            yield pa.record_batch(
                {"term": terms, "texts": np.append(counts, len(texts))}
            )

    limit_arrow_batch_size(df.sparkSession)
    texts = df.select("text").dropna().select(F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(count_terms, "term long, texts long")


def _select_discriminative_terms(
    toxic_df: DataFrame, unlabelled_df: DataFrame
) -> np.ndarray:
    """Return the terms significantly more frequent in toxic than in unlabelled texts, by a likelihood-ratio test."""
    frequencies = [
        _count_document_frequencies(toxic_df).withColumn("toxic", F.col("texts")),
        _count_document_frequencies(unlabelled_df).withColumn("toxic", F.lit(0)),
    ]
    counts = (
        union_all(frequencies)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("total"))
    )
    counts = materialize(counts.where("toxic > 0"))
    toxic, total = F.col("toxic"), F.col("total")
    toxic_rate = (
        counts.where("term IS NULL").agg(F.max(toxic / total)).first()[0] or 0.0
    )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            2 * observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    g_statistic = g_test_term(toxic, total * toxic_rate) + g_test_term(
        total - toxic, total * (1 - toxic_rate)
    )
    significant = counts.dropna().where(
        (toxic > total * toxic_rate) & (g_statistic >= _MIN_LIKELIHOOD_RATIO)
    )
    return np.sort(significant.select("term").toArrow()["term"].to_numpy())


def compute_risk_gradients(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the step objective (non-negative risk, sigmoid loss) with respect to each margin."""
    probs = _sigmoid(margins)
    toxic_weights = is_toxic * prior / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    is_overfitting = clean_weights @ probs < 0
    return (
        probs
        * (1 - probs)
        * (-clean_weights if is_overfitting else clean_weights - toxic_weights)
    )


def _pool_weights(
    weights: np.ndarray, row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the L3 norm of the active feature weights in each row of a sparse binary matrix."""
    return np.cbrt(np.bincount(row_indices, (weights**3)[col_indices], num_rows))


def _optimize_weights(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    num_features: int,
    is_toxic: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Run projected Adam on a sparse binary feature matrix and return the weights followed by the bias."""
    params = np.append(np.full(num_features, _MIN_WEIGHT), np.log(prior / (1 - prior)))
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    penalty = _SPARSITY_PENALTY * prior / np.sqrt(is_toxic.sum())
    for step in range(1, _TRAINING_STEPS + 1):
        weights = params[:-1]
        pooled = _pool_weights(weights, row_indices, col_indices, len(is_toxic))
        margin_grads = compute_risk_gradients(pooled + params[-1], is_toxic, prior)
        scaled_grads = margin_grads / np.maximum(pooled, _MIN_WEIGHT) ** 2
        gradient = np.append(
            np.bincount(col_indices, scaled_grads[row_indices], num_features)
            * weights**2
            + penalty,
            margin_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], _MIN_WEIGHT)
    return params


def fit_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    most_toxic: int = 5_000,
    most_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Train on the `text` of confirmed toxic and unlabelled rows. `prior` is the toxic fraction of `unlabelled_df`.

    Feature selection runs in Spark over all non-null texts, including duplicates, and keeps every significant term.
    Weights are fitted on samples of at most `most_toxic` and `most_unlabelled` distinct texts, and only the term
    occurrences in those samples are collected to the driver. If either sample is empty, or the prior is 0 or 1, the
    model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be between 0 and 1, not {prior}")
    spark = toxic_df.sparkSession
    inputs = {
        "toxic": (toxic_df, most_toxic, F.lit(True)),
        "unlabelled": (unlabelled_df, most_unlabelled, F.lit(False)),
    }
    with short_lived_tables():
        sample = union_all(
            run_in_parallel(
                spark, inputs, lambda name: sample_texts(*inputs[name])
            ).values()
        )
        terms = _select_discriminative_terms(toxic_df, unlabelled_df)
        term_indices = map_texts(
            spark,
            lambda texts: to_list_array(*_lookup_term_indices(texts, terms)),
            "array<int>",
        )
        table = sample.select("stratum", "draw", term_indices.alias("places")).toArrow()
    table = table.sort_by([("stratum", "ascending"), ("draw", "ascending")])
    is_toxic = table["stratum"].to_numpy()
    term_indices = table["places"].combine_chunks()
    if prior in (0, 1) or is_toxic.all() or not is_toxic.any():
        with np.errstate(divide="ignore"):
            return ToxicityModel(
                terms[:0], np.zeros(0), float(np.log(prior) - np.log(1 - prior))
            )
    params = _optimize_weights(
        term_indices.value_parent_indices().to_numpy(),
        term_indices.flatten().to_numpy(),
        len(terms),
        is_toxic,
        prior,
    )
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if the score is at least 0.5, else 0.

    Rows are scored independently without a shuffle, so duplicates are kept. Null and empty texts get the lowest score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        term_indices, offsets = _lookup_term_indices(texts, model.terms)
        return pa.array(
            _sigmoid(
                _pool_weights(
                    model.weights,
                    segment_ids(np.diff(offsets)),
                    term_indices,
                    len(texts),
                )
                + model.bias
            )
        )

    scored = docs.withColumn(
        "score", map_texts(docs.sparkSession, score_batch, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
