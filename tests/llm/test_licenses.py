from __future__ import annotations

import random

import pytest

from termweave.llm.licenses import scan_licenses
from termweave.llm.notices import NOTICES
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    min_substring_edit_distance,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset


def make_templates_df(spark, rows):
    return table(spark, rows, "label string, text string")


@pytest.mark.parametrize("k, least_score", [(3, 0.8), (5, 0.6)])
def test_matches_brute_force_alignment(spark, k, least_score):
    rng = random.Random(k)
    templates = {
        f"of {size}": rng.choices("abcdef", k=size) for size in (1, 2, 3, 5, 10, 30)
    } | {"echo": ["a"] * 2}
    texts = []
    for _ in range(80):
        text = list(rng.choice(list(templates.values())))
        for _ in range(rng.randint(0, 8)):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcxyz", k=rng.randint(0, 2)
            )
        texts.append(rng.choices("abcdef", k=rng.choice([0, 25])) + text)
    templates_df = make_templates_df(
        spark, [(label, " ".join(template)) for label, template in templates.items()]
    )
    for row in scan_licenses(
        documents(spark, [" ".join(text) for text in texts]),
        templates_df,
        k,
        least_score,
    ).collect():
        text = texts[row.doc_id]
        assert row.n_words == len(text)
        for label, template in templates.items():
            spans = [span for span in row.spans if span.label == label]
            exact_match_starts = [
                pos
                for pos in range(len(text))
                if text[pos : pos + len(template)] == template
            ]
            assert [
                span.first_word for span in spans if span.score == 1
            ] == exact_match_starts
            best_score = 1 - min_substring_edit_distance(template, text) / len(template)
            assert max((span.score for span in spans), default=0) == (
                best_score if best_score >= least_score - 1e-9 else 0
            )


def test_finds_reworded_notice_at_end_of_long_text(spark):
    # The notice deliberately differs from the MIT template to exercise fuzzy matching.
    notice = (
        "PERMISSION is hereby kindly granted, free of charge, to any person obtaining a copy of this\n * software "
        'and documentation files (the "Work"), to deal in the Software without restriction'
    )
    text = f"é😀 {random_text(random.Random(8), 300_000)} /* {notice}. */"
    (span,) = (
        scan_licenses(documents(spark, [text]), make_templates_df(spark, NOTICES))
        .first()
        .spans
    )
    assert (span.label, span.first_word, text[span.start : span.end]) == (
        "mit",
        300_001,
        notice,
    )
    assert span.score == pytest.approx(1 - 3 / 29)


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    templates_df = make_templates_df(
        spark,
        [
            ("by", "cc by"),
            ("by", "CC-BY"),
            (None, "cc"),
            ("none", None),
            ("none", "--"),
        ],
    )
    rows = [
        (1, "CC_BY cc\nby"),
        (1, "CC_BY cc\nby"),
        (1, "cc"),
        (2, "by"),
        (None, "cc by"),
        (3, None),
        (4, "cc byé"),
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(documents(spark, [*rows, (5, "")]), "spans"), templates_df
    )
    assert_clashing_columns_preserved(scanned_df)
    assert to_multiset(
        scanned_df.select("doc_id", "n_words", "spans.first_word")
    ) == to_multiset(
        [
            (1, 4, [0, 2]),
            (1, 4, [0, 2]),
            (1, 1, []),
            (2, 1, []),
            (None, 2, [0]),
            (3, 0, []),
            (4, 2, []),
            (5, 0, []),
        ]
    )


def test_handles_empty_documents_or_templates(spark):
    assert (
        scan_licenses(documents(spark, []), make_templates_df(spark, NOTICES)).count()
        == 0
    )
    assert to_multiset(
        scan_licenses(documents(spark, ["cc by"]), make_templates_df(spark, []))
    ) == to_multiset([(0, "cc by", 2, [])])
