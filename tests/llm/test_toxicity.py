from __future__ import annotations

import random

import numpy as np
import pytest

from termweave.llm.toxicity import (
    fit_toxicity_model,
    compute_risk_gradients,
    score_toxicity,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)
from tests.support.comparing import to_multiset

# Synthetic insults.
INSULTS = ["zorgwit", "quuxface", "xyzzard", "wumpsy"]
NON_TOXIC_WORDS = words(random.Random(0), 2_000)


def texts(count: int, is_toxic: bool, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choices(NON_TOXIC_WORDS, k=rng.randint(5, 80))
            + rng.choices(INSULTS, k=2 * is_toxic)
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_texts = texts(900, True, 2) + texts(2_100, False, 3) + [None, ""]
    positive_df = with_clashing_columns(documents(spark, [*texts(200, True, 1), None]))
    return fit_toxicity_model(
        positive_df,
        documents(spark, unlabelled_texts),
        prior=0.3,
        most_unlabelled=2_000,
    )


def test_gradients_match_finite_differences_and_reverse_when_negative_class_risk_is_below_zero():
    is_positive = np.arange(10) < 3

    def negative_class_loss(margins: np.ndarray) -> float:
        return np.mean(1 / (1 + np.exp(-margins)))

    def negative_class_risk(margins: np.ndarray) -> float:
        return negative_class_loss(margins[~is_positive]) - 0.3 * negative_class_loss(
            margins[is_positive]
        )

    def total_risk(margins: np.ndarray) -> float:
        return 0.3 * negative_class_loss(-margins[is_positive]) + negative_class_risk(
            margins
        )

    def numerical_gradient(risk_fn, margins: np.ndarray) -> np.ndarray:
        return np.array(
            [
                (risk_fn(margins + step) - risk_fn(margins - step)) / 2e-6
                for step in 1e-6 * np.eye(10)
            ]
        )

    typical_margins = np.linspace(-1, 1, 10)
    overfit_margins = np.where(is_positive, 5.0, -5.0)
    assert compute_risk_gradients(typical_margins, is_positive, 0.3) == pytest.approx(
        numerical_gradient(total_risk, typical_margins), abs=1e-8
    )
    assert compute_risk_gradients(overfit_margins, is_positive, 0.3) == pytest.approx(
        -numerical_gradient(negative_class_risk, overfit_margins), abs=1e-8
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    scored_df = score_toxicity(
        documents(spark, texts(300, True, 4) + texts(300, False, 5)), model
    )
    assert scored_df.where("predicted = int(doc_id < 300)").count() >= 594


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    long_text = " ".join(texts(10_000, False, 6))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} ZORGWIT, Wumpsy!"),
        *[(None, "xyzzard quuxface")] * 2,
    ]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, rows), "score", "predicted"), model
    )
    assert_clashing_columns_preserved(scored_df)
    assert to_multiset(
        scored_df.selectExpr("doc_id", "predicted", "score BETWEEN 0 AND 1")
    ) == to_multiset(
        [
            (1, 0, True),
            (2, 0, True),
            (3, 0, True),
            (4, 1, True),
            (None, 1, True),
            (None, 1, True),
        ]
    )


def test_term_selection_is_independent_of_sample_size(spark):
    positive_df = documents(spark, texts(200, True, 1))
    unlabelled_df = documents(spark, texts(300, True, 2) + texts(700, False, 3))
    full_model, sampled_model = (
        fit_toxicity_model(positive_df, unlabelled_df, 0.3, most_unlabelled=size)
        for size in (1_000, 10)
    )
    assert (
        len(full_model.terms) >= len(INSULTS)
        and sampled_model.terms.tolist() == full_model.terms.tolist()
    )


def test_every_term_in_large_lexicon_increases_score(spark):
    # Synthetic insults that are unchanged by stemming.
    lexicon = [f"z{i:04}" for i in range(1_200)]
    toxic_texts = [
        f"{insult} {word}" for insult in lexicon for word in NON_TOXIC_WORDS[:4]
    ]
    non_toxic_texts = [
        f"{i} {word}" for i in range(4_500) for word in NON_TOXIC_WORDS[:4]
    ]
    model = fit_toxicity_model(
        documents(spark, toxic_texts), documents(spark, non_toxic_texts), prior=0.1
    )
    baseline_score, *scores = (
        row.score
        for row in sorted(
            score_toxicity(documents(spark, ["", *lexicon]), model).collect()
        )
    )
    assert len(model.terms) == len(lexicon) and min(scores) > baseline_score


@pytest.mark.parametrize(
    "toxic, unlabelled, prior", [([], [], 0.0), ([], ["a"], 0.2), (["a"], ["b"], 1.0)]
)
def test_score_falls_back_to_prior_with_insufficient_training_data(
    spark, toxic, unlabelled, prior
):
    model = fit_toxicity_model(
        documents(spark, toxic), documents(spark, unlabelled), prior
    )
    assert score_toxicity(
        documents(spark, ["a"]), model
    ).first().score == pytest.approx(prior)
    assert score_toxicity(documents(spark, []), model).count() == 0
