from __future__ import annotations

import random

import numpy as np
import pytest

from termweave.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"xa": "abcdef", "xb": "cdefgh", "xc": "efghéñ"}
LABELLED_SCHEMA = "lang string, text string"


def make_examples(count: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, random_text(rng, rng.randint(5, 60), ALPHABETS[lang]))
        for lang in list(ALPHABETS) * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "abc"),
        ("xa", None),
        ("xa", ""),
        ("digits", "123"),
        *[("xb", "cdefgh")] * 100,
    ]
    return fit_language_model(
        with_clashing_columns(
            table(spark, make_examples(200, 1) + edge_case_rows, LABELLED_SCHEMA)
        ),
        sample_size=400,
    )


def test_scores_match_exact_kernel_ridge_regression_when_every_text_is_a_landmark(
    spark,
):
    def kernel(left: str, right: str) -> float:
        left_ngrams, right_ngrams = (
            {f"{t} "[i : i + n] for n in range(1, 5) for i in range(len(t) + 1)}
            for t in (left, right)
        )
        return len(left_ngrams & right_ngrams) / np.sqrt(
            len(left_ngrams) * len(right_ngrams)
        )

    train_rows = make_examples(10, 2)
    test_texts = [text for _, text in make_examples(5, 3)]
    gram = np.array(
        [[kernel(left, right) for _, left in train_rows] for _, right in train_rows]
    )
    targets = np.array(
        [[label == lang for lang in ALPHABETS] for label, _ in train_rows], float
    )
    coefficients = np.linalg.solve(
        gram + 0.01 * len(train_rows) * np.eye(len(train_rows)), targets
    )
    expected_scores = (
        np.array(
            [
                [kernel(text, train_text) for _, train_text in train_rows]
                for text in test_texts
            ]
        )
        @ coefficients
    )
    model = fit_language_model(table(spark, train_rows, LABELLED_SCHEMA), ridge=0.01)
    predictions = sorted(
        identify_languages(documents(spark, test_texts), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        list(ALPHABETS)[lang_index] for lang_index in expected_scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=0.02
    )


def test_identifies_unseen_texts_case_insensitively(spark, model):
    unseen_rows = [(lang, text.upper()) for lang, text in make_examples(50, 4)]
    assert model.languages == list(ALPHABETS)
    assert (
        identify_languages(table(spark, unseen_rows, LABELLED_SCHEMA), model)
        .where("lang <> lang_pred")
        .count()
        == 0
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(5)
    text = f"{random_text(rng, 50_000, ALPHABETS['xa'])} {random_text(rng, 300_000, ALPHABETS['xc'])}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "xc"


def test_handles_texts_without_letters_duplicates_and_clashing_columns(spark, model):
    xa_text = random_text(random.Random(6), 20, ALPHABETS["xa"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, xa_text),
        (4, xa_text),
        (None, xa_text),
        (5, "привет мир"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "lang_pred")
    predictions_df = identify_languages(docs, model)
    assert_clashing_columns_preserved(predictions_df)
    assert to_multiset(
        predictions_df.where("lang_pred = 'und'").select("doc_id", "score")
    ) == to_multiset([(1, 0.0), (2, 0.0), (3, 0.0)])
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        docs.where(docs.text == xa_text)
    )
    assert filter_by_language(docs, model, wanted=["xb"]).count() == 0


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["abc", "123"])
    assert to_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == to_multiset([("und", 0.0)] * 2)
    assert to_multiset(filter_by_language(docs, empty_model)) == to_multiset(
        [(0, "abc")]
    )
    assert identify_languages(documents(spark, []), model).count() == 0
