"""Check similarity joins and term search against brute force, including cases where buckets must be split."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import pytest

from termweave.operators.fuzzy import edit_distance_join
from termweave.operators.near_duplicates import find_near_duplicates
from termweave.operators.search import get_concept_texts, search_terms
from termweave.queries.lookups import TERM_SEARCH_SQL
from tests.support.comparing import assert_matches_sql, to_multiset
from tests.support.odd_vocabulary import EDGE_CASE_TEXTS
from tests.support.tables import create_dataframe


def generate_misspelled_names(count: int, seed: int) -> list[str]:
    """Return the edge-case texts plus synthetic names with long shared substrings and up to three random edits each."""
    rng = random.Random(seed)
    long_name = " ".join(f"part{i}" for i in range(35))
    names = set(EDGE_CASE_TEXTS)
    for _ in range(count):
        name = rng.choice(
            [
                "quorvelazine 500 mg tablet",
                "zendrafen 500 mg tablet",
                "rash",
                "aaaaaa",
                "ab",
                long_name,
            ]
        )
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "z", "é", "\U0001f9ea"])
                + name[pos + rng.randint(0, 1) :]
            )
        names.add(name)
    return sorted(names)


def texts(spark, values):
    return create_dataframe(spark, [(value,) for value in values], "text string")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not max_edits or not left or not right:
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.8, 1_000), (0.8, 12), (0.6, 45), (1, 2)]
)
def test_near_duplicates_match_brute_force(spark, threshold, crowd):
    raw_names = generate_misspelled_names(240, seed=1)
    normalized_names = sorted(
        {" ".join(re.findall("[A-Za-z0-9]+", name)).lower() for name in raw_names}
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in normalized_names
        if len(name) >= 3
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert expected
    assert to_multiset(
        find_near_duplicates(texts(spark, raw_names), "text", threshold, crowd)
    ) == to_multiset(expected)


@pytest.mark.parametrize(("edits", "crowd"), [(2, 2_000), (2, 15), (1, 3)])
def test_edit_distance_join_matches_brute_force(spark, edits, crowd):
    queries = generate_misspelled_names(60, seed=2)
    names = generate_misspelled_names(90, seed=3)
    matching_pairs = [
        pair
        for pair in product(queries, names)
        if is_within_edit_distance(*pair, edits)
    ]
    expected = {
        (*pair, next(d for d in range(edits + 1) if is_within_edit_distance(*pair, d)))
        for pair in matching_pairs
    }
    assert (
        set(
            to_multiset(
                edit_distance_join(
                    texts(spark, queries), texts(spark, names), edits, crowd
                ).distinct()
            )
        )
        == expected
    )


@pytest.mark.parametrize("common", [0, 10])
def test_search_matches_sql_with_two_anchor_tokens(folders, odd_source, common):
    queries_df = (
        odd_source.concept_lookup.selectExpr("concept_name AS query_text")
        .dropna()
        .distinct()
    )
    assert_matches_sql(
        search_terms(queries_df, get_concept_texts(odd_source), common=common),
        folders["odd"],
        TERM_SEARCH_SQL,
    )
