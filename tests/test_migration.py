"""Test download ingestion and the multi-stage migration pipelines."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from termweave.operators.graph import graph_view
from termweave.operators.keys import DuplicateKeyError
from termweave.plans.ingest import ingest_download
from termweave.plans.migration import Migration
from termweave.schemas import CONCEPT, InputError
from termweave.sources.graph_store import GraphStore, report_path
from tests.support.comparing import to_multiset, collect_graph_rows
from tests.support.tables import THREE_CONCEPTS, concept

# Synthetic input lines. All except VALID_LINES are intentionally malformed.
VALID_LINES = [
    '007\t"unmatched\tAilment\tVOC\tClass\t\t007\t20000229\t20991231\t',
    "8\t NA \tAilment\tVOC\tClass\tS\tx\t19700101\t20991231\tD",
]
WRONG_FIELD_COUNT_LINES = [VALID_LINES[0] + "\t", "9\tshort", " "]
INVALID_VALUE_LINES = [
    VALID_LINES[0].replace("20000229", "19000229"),
    VALID_LINES[0].replace("007", "-7", 1),
    VALID_LINES[0].replace("007", "1" * 19, 1),
    VALID_LINES[0].replace("Ailment", ""),
]


@pytest.fixture
def download(tmp_path_factory) -> Path:
    download_dir = tmp_path_factory.mktemp("download")
    header = "\t".join(CONCEPT.names)
    (download_dir / "CONCEPT.csv").write_text(
        "\n".join(
            [
                header,
                *VALID_LINES,
                "",
                header,
                *WRONG_FIELD_COUNT_LINES,
                *INVALID_VALUE_LINES,
            ]
        )
    )
    (download_dir / "DOMAIN.csv").write_bytes(
        "\ufeffdomain_id\tdomain_name\tdomain_concept_id\r\nAilment\tAilment\t0\r\n".encode()
    )
    (download_dir / "CONCEPT_ANCESTOR.csv").write_text("7\t8\t1\t1\n7\t9\t1\t1\n")
    (download_dir / "notes.txt").write_text("not a table")
    return download_dir


def read_stored_graph(migration: Migration) -> dict:
    return collect_graph_rows(GraphStore(migration.spark, migration.location).read())


def test_ingest_parses_valid_lines_quarantines_malformed_lines_and_is_idempotent(
    spark, download, tmp_path, caplog
):
    ingest_download(spark, download, tmp_path)
    result = ingest_download(spark, download, tmp_path)
    assert sorted(result.source.concept.collect()) == [
        (
            7,
            '"unmatched',
            "Ailment",
            "VOC",
            "Class",
            None,
            "007",
            date(2000, 2, 29),
            date(2099, 12, 31),
            None,
        ),
        (
            8,
            " NA ",
            "Ailment",
            "VOC",
            "Class",
            "S",
            "x",
            date(1970, 1, 1),
            date(2099, 12, 31),
            "D",
        ),
    ]
    rejected_records = [("field_count", line) for line in WRONG_FIELD_COUNT_LINES] + [
        ("bad_value", line) for line in INVALID_VALUE_LINES
    ]
    assert to_multiset(result.quarantine) == to_multiset(
        [("CONCEPT.csv", *record) for record in rejected_records]
    )
    assert list(result.tables_by_file) == [
        "CONCEPT.csv",
        "DOMAIN.csv",
        "CONCEPT_ANCESTOR.csv",
    ]
    assert result.source.vocabulary.isEmpty()
    assert "VOCABULARY.csv is not in the download" in caplog.text


def test_ingest_rejects_missing_directory(spark, tmp_path):
    with pytest.raises(InputError, match="no download"):
        ingest_download(spark, tmp_path / "mistyped", tmp_path / "target")


def test_download_migration_can_stop_after_every_stage(spark, download, tmp_path):
    migration = Migration(spark, tmp_path)
    for stage in ("ingest", "extract", "load", "validate"):
        assert migration.from_download(download, stop_after=stage) == [stage]
    assert [rows.total() for rows in read_stored_graph(migration).values()] == [
        2,
        1,
        0,
        2,
        0,
        0,
        1,
    ]


def test_online_migration_resumes_and_stores_every_property(
    spark, odd_source, tmp_path
):
    migration = Migration(spark, tmp_path)
    assert migration.online(odd_source, stop_after="extract") == ["extract"]
    assert migration.online(odd_source) == ["load", "validate"]
    assert read_stored_graph(migration) == collect_graph_rows(graph_view(odd_source))
    assert Path(report_path(migration.location)).exists()


def test_duplicate_key_fails_migration_and_retry_reextracts_corrected_source(
    spark, source_of, tmp_path
):
    migration = Migration(spark, tmp_path)
    with pytest.raises(DuplicateKeyError):
        migration.online(source_of(concept=[concept(1, "one"), concept(1, "two")]))
    assert not Path(migration.location).exists()
    assert migration.online(source_of(concept=[concept(1, "one")])) == [
        "extract",
        "load",
        "validate",
    ]


def test_completed_offline_migration_reruns_all_stages_and_is_idempotent(
    spark, source_of, tmp_path
):
    migration = Migration(spark, tmp_path)
    source = source_of(**THREE_CONCEPTS)
    migration.offline(source)
    first_run_rows = read_stored_graph(migration)
    assert migration.offline(source) == ["extract", "export", "import", "validate"]
    assert read_stored_graph(migration) == first_run_rows


def test_migration_rejects_unknown_stage(spark, odd_source, tmp_path):
    with pytest.raises(ValueError, match="stages"):
        Migration(spark, tmp_path).online(odd_source, stop_after="export")
