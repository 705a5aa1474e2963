"""Tests for the built-in corpus queries on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termweave.llm import queries
from termweave.llm.__main__ import main
from tests.support.comparing import assert_matches_sql, to_multiset
from tests.support.session import configured, get_final_plan

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.embedding_neighbors: "query_id:bigint,rank:int,vec_id:bigint,score:double,distance:int",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,leaks:array",
    queries.packed_sequences: "sequence_id:bigint,capacity:int,n_tokens:int,pieces:array",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.license_mentions: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
}


@pytest.fixture(scope="module")
def corpora(folders, tmp_path_factory) -> dict[str, str]:
    """Return corpus directories by name: "typical", "odd" (with nulls and duplicate rows) and "empty"."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        source_table = pq.read_table(Path(folders["small"], f"{name}.parquet"))
        pq.write_table(source_table.slice(0, 0), empty_dir / f"{name}.parquet")
        rows = source_table.to_pylist()
        for offset, column in enumerate(source_table.column_names[1:]):
            for row in rows[offset::13]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows + rows[::7], source_table.schema),
            edge_case_dir / f"{name}.parquet",
        )
    return {
        "typical": folders["medium"],
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


def records(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                Path(corpus_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("data", ["typical", "odd", "empty"])
@pytest.mark.parametrize(
    "name", ["url_verdicts", "near_duplicate_documents", "deduplicated_lines"]
)
def test_query_matches_reference_sql(spark, corpora, name, data):
    result = getattr(queries, name)(spark, corpora[data])
    assert_matches_sql(result, corpora[data], getattr(queries, f"{name.upper()}_SQL"))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        pytest.param(
            partial(queries.benchmark_leaks, block_passages=1_000),
            id="benchmark_leaks_in_blocks",
        ),
        queries.license_mentions,
        queries.deduplicated_lines,
        queries.url_verdicts,
    ],
)
def test_result_is_unchanged_when_broadcast_is_disabled(
    spark, corpora, monkeypatch, query
):
    expected = to_multiset(query(spark, corpora["odd"]))
    monkeypatch.setattr("termweave.llm.texts._LARGEST_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, corpora["odd"])
        assert to_multiset(result) == expected and "Broadcast" not in get_final_plan(
            result
        )


def test_near_duplicates_query_recovers_from_lost_shuffle_outputs(
    spark, corpora, monkeypatch, lost_outputs
):
    monkeypatch.setattr("termweave.llm.texts._LARGEST_BROADCAST_BYTES", 0)
    result = queries.near_duplicate_documents(spark, corpora["odd"])
    assert_matches_sql(result, corpora["odd"], queries.NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert lost_outputs


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, corpora, query):
    result = query(spark, corpora["empty"])
    assert (
        result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        and result.collect() == []
    )


def test_toxicity_scores_do_not_depend_on_held_out_labels(spark, corpora, tmp_path):
    labels = dict(records(corpora["typical"], "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, corpora["typical"]).collect()
    held_out = {row.doc_id: row.predicted for row in scored_rows if row.held_out}
    assert set(held_out) == {
        doc_id
        for doc_id in range(len(scored_rows))
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out.items()
        if doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out)}
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(Path(corpora["typical"], "documents.parquet")),
        tmp_path / "documents.parquet",
    )
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored_rows
    )


@pytest.mark.parametrize("data", ["typical", "odd"])
def test_language_accuracy_on_held_out_documents(spark, corpora, data):
    documents = records(corpora[data], "documents", "doc_id", "lang", "text")
    ground_truth = {doc_id: lang if text else "und" for doc_id, lang, text in documents}
    predictions = queries.document_languages(spark, corpora[data]).collect()
    assert to_multiset([row[:2] for row in predictions]) == to_multiset(
        [
            (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
            for doc_id, *_ in documents
        ]
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out and ground_truth[row.doc_id]
            ]
        )
        > 0.97
    )


def test_shards_are_balanced_and_preserve_every_text(spark, corpora):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in records(corpora["odd"], "documents", "doc_id", "text")
    ]
    assignments = queries.balanced_shards(spark, corpora["odd"]).collect()
    assert to_multiset([row[:3] for row in assignments]) == to_multiset(
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("data", ["typical", "odd"])
def test_embedding_neighbors_recall(spark, corpora, data):
    embedding_rows = records(corpora[data], "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector) for vec_id, vector in embedding_rows if vector}
    expected_pairs = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        ranked_ids = sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-vectors[query_id] @ vectors[vec_id], vec_id),
        )
        expected_pairs |= {(query_id, vec_id) for vec_id in ranked_ids[:20]}
    actual_pairs = to_multiset(
        queries.embedding_neighbors(spark, corpora[data]).select("query_id", "vec_id")
    )
    assert actual_pairs.total() == len(expected_pairs) and len(
        expected_pairs & set(actual_pairs)
    ) >= 0.9 * len(expected_pairs)


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, corpora):
    items = dict(records(corpora["typical"], "benchmark", "item_id", "text"))
    texts = dict(records(corpora["typical"], "documents", "doc_id", "text"))
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    rows = queries.benchmark_leaks(spark, corpora["typical"]).collect()
    detected_leaks = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert len(rows) == len(texts) and exact_matches and exact_matches <= detected_leaks
    assert all(
        len(set(items[item_id].split()) & set(texts[doc_id].split())) >= 10
        for doc_id, item_id in detected_leaks - exact_matches
    )


@pytest.mark.parametrize("data", ["typical", "odd"])
def test_license_mentions_match_brute_force_search(spark, corpora, data):
    expected = []
    for doc_id, text in records(corpora[data], "documents", "doc_id", "text"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in queries.BASE_PHRASES
            if f"{' '.join(words[pos : pos + 3])} ".startswith(f"{phrase} ")
        ]
        starts = [pos for pos, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(words), len(matches), starts[0], starts[-1], labels)
        )
    rows = queries.license_mentions(spark, corpora[data]).collect()
    assert to_multiset([row[:6] for row in rows]) == to_multiset(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) for row in rows)


def test_cli_writes_full_result(spark, corpora, tmp_path):
    main(["deduplicated_lines", corpora["odd"], str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        corpora["odd"],
        queries.DEDUPLICATED_LINES_SQL,
    )
