"""Tests for node labels, edge types and text normalization."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.functions.naming import concept_labels, edge_type, node_label
from termweave.functions.text import (
    ascii_lower,
    character_ngrams,
    split_list,
    distinct_words,
)
from tests.support.odd_vocabulary import EDGE_CASE_TEXTS
from tests.support.tables import create_dataframe

# Maps each input name to its expected node label.
LABEL_CASES = {
    "Hello World": "HelloWorld",
    "Drug/Ingredient": "DrugIngredient",
    "SpecAnatomicSite": "SpecAnatomicSite",
    "Observation 2": "Observation2",
    "  leading spaces": "LeadingSpaces",
    "trailing spaces  ": "TrailingSpaces",
    "mixedCASE": "MixedCASE",
    "special-chars!@#$": "SpecialChars",
    "a b c": "ABC",
    "": "",
    None: "",
    "Ménière": "MNiRe",
    "??": "",
}

# Maps each input name to its expected edge type.
EDGE_TYPE_CASES = {
    "maps to": "MAPS_TO",
    "ATC - ATC": "ATC_ATC",
    "Has ancestor": "HAS_ANCESTOR",
    "RxNorm has ingredient": "RXNORM_HAS_INGREDIENT",
    "trailing_sep_": "TRAILING_SEP",
    "_leading_sep": "LEADING_SEP",
    "double__underscore": "DOUBLE_UNDERSCORE",
    "special-chars!@#$": "SPECIAL_CHARS",
    "a b c": "A_B_C",
    "": "",
    None: "",
    "Straße": "STRA_E",
}


def applied(spark, column, texts) -> dict:
    return dict(
        create_dataframe(spark, [(text,) for text in texts], "text string")
        .select("text", column)
        .collect()
    )


def test_labels_are_pascal_case_and_preserve_inner_capitals(spark):
    assert applied(spark, node_label("text"), LABEL_CASES) == LABEL_CASES


def test_edge_types_are_trimmed_upper_snake_case(spark):
    assert applied(spark, edge_type("text"), EDGE_TYPE_CASES) == EDGE_TYPE_CASES


def test_online_edge_types_preserve_underscores(spark):
    expected = {"Has shape (OSK)": "HAS_SHAPE_OSK_", "a__b": "A__B", "--": "_"}
    assert applied(spark, edge_type("text", "online"), expected) == expected


def test_edge_type_rejects_unknown_style(spark):
    with pytest.raises(ValueError, match="style"):
        edge_type("text", "other")


def test_concept_labels_exclude_empty_and_duplicate_labels(spark):
    rows = [("Ailment", "S"), ("Ailment", "s"), ("!!", None), ("Standard", "S")]
    labels_df = create_dataframe(
        spark, rows, "domain_id string, standard_concept string"
    ).select(concept_labels())
    expected = [
        ["Ailment", "Concept", "Standard"],
        ["Ailment", "Concept"],
        ["Concept"],
        ["Concept", "Standard"],
    ]
    assert [row[0] for row in labels_df.collect()] == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=20, max_size=40))
def test_text_functions_match_python_reference(spark, texts):
    columns = [
        ascii_lower("text"),
        distinct_words("text"),
        character_ngrams("text", 3),
        split_list("text"),
    ]
    result_df = create_dataframe(
        spark, [(text,) for text in texts + EDGE_CASE_TEXTS], "text string"
    ).select("text", *columns)
    for text, lowercased, words, ngrams, items in result_df.collect():
        assert lowercased == text.translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        assert words == sorted(set(re.findall("[a-z0-9]+", lowercased)))
        assert sorted(ngrams) == sorted({text[i : i + 3] for i in range(len(text) - 2)})
        assert items == text.split("|")
