from __future__ import annotations

import random

import pytest

from termweave.llm.decontamination import LeakCriteria, drop_leaks, find_leaks
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    min_substring_edit_distance,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset
from tests.support.session import get_final_plan


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Deliberately corrupt `text` with random character insertions, deletions and substitutions."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "x", "x" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "leak, block_passages", [(LeakCriteria(), 100), (LeakCriteria(40, 0.2, 12), 9)]
)
def test_matches_brute_force_alignment(spark, leak, block_passages):
    rng = random.Random(5)
    items = [random_text(rng, num_words, "abcde") for num_words in (3, 8, 12, 20, 26)]
    texts = []
    for _ in range(50):
        edited_item = apply_random_edits(rng, rng.choice(items), rng.randint(0, 10))
        texts.append(
            " ".join(
                [
                    *random_text(rng, rng.choice([0, 5]), "abcde").split(),
                    *edited_item.split(),
                ]
            )
        )
    expected = []
    for item_id, item in enumerate(items):
        max_start = max(len(item) - leak.length, 0)
        passages = {item[start : start + leak.length] for start in range(max_start + 1)}
        for doc_id, text in enumerate(texts):
            distances = [
                (min_substring_edit_distance(passage, text), len(passage))
                for passage in passages
            ]
            match_distances = [
                edits
                for edits, length in distances
                if edits <= length * leak.edit_rate and length >= leak.shortest
            ]
            expected += (
                [(doc_id, item_id, len(match_distances), min(match_distances))]
                if match_distances
                else []
            )
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, list(enumerate(items))),
        leak,
        block_passages,
    )
    assert 15 < len(expected) < 50
    assert to_multiset(
        leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end")
    ) == to_multiset(expected)


@pytest.mark.parametrize("edits", [0, 4, 5])
def test_detection_is_independent_of_quote_offset_in_item(spark, edits):
    item = "".join(random.Random(11).choices("abcdefghijklmnop", k=200))
    quotes = [list(item[start : start + 60]) for start in range(141)]
    # Synthetic quotes, deliberately corrupted at positions that break as many q-grams as possible.
    for quote in quotes:
        quote[9 : 10 * edits : 10] = "x" * edits
    docs_df = documents(
        spark, [f"zzzzzzzz{''.join(quote)}zzzzzzzz" for quote in quotes]
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, [(1, item)])).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert to_multiset(leaks_df.select("doc_id", "edits")) == to_multiset(
        [(doc_id, edits) for doc_id in range(141) if edits <= 4]
    )


@pytest.mark.parametrize("line_break", ["\n", "!\r\n\r\n"])
def test_treats_short_line_of_long_item_as_separate_passage(spark, line_break):
    rng = random.Random(12)
    lines = [
        "".join(rng.choices("abcdéñ", k=length)) for length in (29, 30, 45, 59, 60)
    ]
    # Synthetic quotes of one line, deliberately corrupted up to and beyond its edit distance threshold.
    quotes = [
        *lines,
        *(lines[2][:20] + "x" * edits + lines[2][20:] for edits in (3, 4)),
    ]
    docs_df = documents(spark, [f"zzz {quote} zzz" for quote in quotes])
    leaks_df = find_leaks(
        docs_df, benchmark(spark, [(0, "😀 İ\n"), (1, line_break.join(lines))])
    )
    assert to_multiset(
        leaks_df.selectExpr("doc_id", "inline(leaks)").select(
            "doc_id", "item_id", "edits"
        )
    ) == to_multiset([(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 3)])


def test_finds_span_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(6)
    item = random_text(rng, 40, "abcdéñ")
    prefix = "😀 İ ... " + random_text(rng, 400_000) + " -- "
    reformatted_item = item.upper().replace(" ", ",\n ")
    texts = [
        prefix + reformatted_item + "!",
        prefix,
        item[:50],
        item[50:100],
        item[30:140],
    ]
    rows = sorted(
        find_leaks(documents(spark, texts), benchmark(spark, [(9, item)])).collect()
    )
    assert [len(row.leaks) for row in rows] == [1, 0, 0, 0, 1]
    leak = rows[0].leaks[0]
    assert (leak.item_id, texts[0][leak.start : leak.end], leak.edits) == (
        9,
        reformatted_item,
        0,
    )


def test_handles_text_and_item_of_single_repeated_character(spark):
    leaks_df = find_leaks(
        documents(spark, ["a" * 30_000]), benchmark(spark, [(1, "a" * 200)])
    )
    assert [tuple(leak) for leak in leaks_df.first().leaks] == [(1, 0, 30_000, 1, 0)]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    item = random_text(random.Random(7), 10)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "yes")]
    )
    rows = [
        (1, item),
        (1, item),
        (1, "yes"),
        (None, item),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "leaks")
    leaks_df = find_leaks(
        docs_df, with_clashing_columns(benchmark_df, "passage")
    ).select("doc_id", "text", "leaks.item_id")
    assert to_multiset(leaks_df) == to_multiset(
        [(*row, [None, 1] if row[1] == item else []) for row in rows]
    )
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert_clashing_columns_preserved(clean_df)
    assert to_multiset(clean_df.select("doc_id", "text", "leaks")) == to_multiset(
        [(*row, "leaks") for row in rows if row[1] != item]
    )


def test_single_and_multi_block_results_match_for_string_item_ids(spark):
    rng = random.Random(8)
    items = {item_id: random_text(rng, 25) for item_id in ("quiz/2", None, "exam/1")}
    texts = [
        " ".join(rng.sample([*items.values(), random_text(rng, 30)], 2))
        for _ in range(12)
    ]
    docs_df = documents(spark, texts * 2)
    benchmark_df = table(spark, list(items.items()), "item_id string, text string")
    single_block_rows = sorted(find_leaks(docs_df, benchmark_df).collect())
    assert [[leak.item_id for leak in row.leaks] for row in single_block_rows] == [
        [item_id for item_id in (None, "exam/1", "quiz/2") if items[item_id] in text]
        for text in texts * 2
    ]
    assert (
        sorted(find_leaks(docs_df, benchmark_df, block_passages=8).collect())
        == single_block_rows
    )


@pytest.mark.parametrize("operator", [find_leaks, drop_leaks])
def test_single_block_evaluates_udf_once_without_shuffle_or_join(spark, operator):
    item = random_text(random.Random(9), 20)
    plan = get_final_plan(
        operator(documents(spark, [item, "other"]), benchmark(spark, [(1, item)]))
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "word " * 20)])).count()
        == 0
    )
    assert (
        drop_leaks(documents(spark, ["word " * 20]), benchmark(spark, [])).count() == 1
    )
