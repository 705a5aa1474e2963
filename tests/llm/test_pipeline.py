from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_clashing_columns_preserved,
    random_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

RNG = random.Random(10)
FOOTER, ESSAY, ITEM = (random_text(RNG, num_words) for num_words in (6, 300, 30))
BASELINE_TEXTS = {doc_id: random_text(RNG, 80) for doc_id in range(100, 140)}
EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: "12345 !?",
    4: "совсем другой язык",
    5: f"{ESSAY}\n{FOOTER}",
    6: f"{ESSAY}\n{FOOTER}",
    7: f"{random_text(RNG, 50)}\n{FOOTER}",
    8: f"{ESSAY} {random_text(RNG, 5)}",
    9: f"{random_text(RNG, 100_000)} {ITEM}",
    10: random_text(RNG, 100_000),
    None: random_text(RNG, 40),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xa", "web", len(text))
        for doc_id, text in BASELINE_TEXTS.items()
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    table(spark, rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark_df = table(spark, [(0, ITEM), (None, None)], "item_id long, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    docs = with_clashing_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "score", "n_dropped", "leaks"
    )
    input_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        removed_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        assert output_df.dtypes == input_dtypes
        docs = output_df
    assert removed_ids == {
        "language_id": [1, 2, 3, 4],
        "line_dedup": [6],
        "near_dedup": [8, 100],
        "decontamination": [9],
    }
    assert_clashing_columns_preserved(docs)
    expected_text = EDGE_CASE_TEXTS[7].removesuffix(f"\n{FOOTER}")
    assert docs.where("doc_id = 7").select("text", "n_chars").first() == (
        expected_text,
        len(expected_text),
    )
    assert corpus_pipeline.pack(spark, docs, folder).count() > 0


def test_line_dedup_handles_text_with_many_lines(spark, folder):
    lines = [f"line number {i}" for i in range(100_000)]
    rows = [
        (doc_id, "\n".join(doc_lines), None, None, 0)
        for doc_id, doc_lines in enumerate([lines[::2], lines])
    ]
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    assert deduplicated_df.where("doc_id = 1").first().text == "\n".join(lines[1::2])


def test_line_dedup_preserves_rows_without_duplicate_lines(spark, folder):
    rows = [
        (1, None, None, None, None),
        (2, "", "xa", "web", 7),
        (3, " ", "xa", None, 0),
        (4, FOOTER, None, "", 1),
    ]
    assert (
        sorted(
            corpus_pipeline.deduplicate_lines(
                spark, table(spark, rows, DOCUMENTS_SCHEMA), folder
            ).collect()
        )
        == rows
    )


def test_run_packs_documents_that_pass_all_stages(spark, folder):
    pieces = (
        corpus_pipeline.run(spark, folder)
        .selectExpr("inline(pieces)")
        .where("start = 0")
        .collect()
    )
    assert sorted((piece.doc_id for piece in pieces), key=str) == sorted(
        [5, 7, 10, None, *BASELINE_TEXTS], key=str
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).count() == 0
