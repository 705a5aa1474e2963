from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from termweave.llm.lines import drop_repeated_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    count_shuffled_text_columns,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset
from tests.support.session import configured, get_final_plan


@pytest.mark.parametrize("least_documents, keep_first", [(2, True), (12, False)])
def test_matches_reference_implementation(spark, least_documents, keep_first):
    rng = random.Random(1)
    line_pool = ["", "short", "ninechars", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ"]
    line_pool += [f"Line number {n} é"[: 13 + n % 4] for n in range(30)]
    formatters = [str, str.upper, " {}\r".format, "\v{}\t\f".format, "\u00a0{}".format]
    texts = [
        [rng.choice(formatters)(rng.choice(line_pool)) for _ in range(12)]
        for _ in range(60)
    ]

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(texts):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    expected = []
    for doc_id, lines in enumerate(texts):
        repeated = [
            line
            for line in lines
            if len(normalize(line)) >= 10
            and len(doc_ids_by_line[normalize(line)]) >= least_documents
        ]
        dropped = [
            line
            for line in repeated
            if not keep_first or doc_id > min(doc_ids_by_line[normalize(line)])
        ]
        expected.append(
            (
                doc_id,
                "\n".join(line for line in lines if line not in dropped),
                len(lines),
                len(dropped),
            )
        )
    docs = documents(spark, ["\n".join(lines) for lines in texts])
    assert to_multiset(
        drop_repeated_lines(docs, least_documents, keep_first=keep_first)
    ) == to_multiset(expected)


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    line = "a repeated line"
    rows = [
        (1, f"{line}\n{line}"),
        (1, line),
        (2, f"x\n{line}\n"),
        (2, f"x\n{line}\n"),
        (2, "y"),
        (None, line),
    ]
    assert to_multiset(
        drop_repeated_lines(documents(spark, [*rows, (3, None), (4, "")]))
    ) == to_multiset(
        [
            (1, f"{line}\n{line}", 2, 0),
            (1, line, 1, 0),
            (2, "x\n", 3, 1),
            (2, "x\n", 3, 1),
            (2, "y", 1, 0),
            (None, "", 1, 1),
            (3, None, 1, 0),
            (4, "", 1, 0),
        ]
    )


def test_very_long_text_is_reassembled_in_order(spark):
    lines = [f"line number {i}" for i in range(100_000)]
    result = drop_repeated_lines(
        documents(spark, ["\n".join(lines[::2]), "\n".join(lines)])
    )
    assert tuple(result.where("doc_id = 1").first()) == (
        1,
        "\n".join(lines[1::2]),
        100_000,
        50_000,
    )


def test_handles_empty_input_and_clashing_columns_without_python_udfs(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
    result = drop_repeated_lines(
        with_clashing_columns(documents(spark, ["a repeated line"] * 2), "n_lines")
    )
    assert_clashing_columns_preserved(result)
    assert to_multiset(result.select("n_lines", "n_dropped")) == to_multiset(
        [(1, 0), (1, 1)]
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_final_plan(result))


def test_text_is_shuffled_once_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr("termweave.llm.texts._LARGEST_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_text_columns(
                drop_repeated_lines(documents(spark, ["a repeated line"] * 2))
            )
            == 1
        )
