"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from termweave.cli import main
from termweave.sources.csv_datasets import read_staging
from termweave.sources.download import TABLE_FILES
from tests.support.tables import THREE_CONCEPTS, concept, write_source


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_graph_lifecycle_from_extract_to_clear(run, tmp_path):
    deletion = (1, datetime(2025, 1, 1), "delete", *concept(1002))
    source = write_source(
        tmp_path / "source", **THREE_CONCEPTS, concept_revision=[deletion]
    )
    staging, bulk, graph = (tmp_path / name for name in ("staging", "bulk", "graph"))

    def count_edges() -> int:
        return sum(
            json.loads(run("validate", graph))["relationship_counts_by_type"].values()
        )

    run("extract", source, staging)
    run("load", staging, graph, "--lay-out")
    assert "Headache" in run("lookup", graph, "out", 1001) and "Pain Killer" not in run(
        "lookup", graph, "standard"
    )
    run("lay-out", graph)
    assert (
        json.loads(run("validate", graph, "--concept-id", 1001))[
            "sample_concept_verification"
        ]["synonym_count"]
        == 1
    )
    assert "TREATS" in run("refresh", source, source, graph)
    assert count_edges() == 6
    assert "|concept_nodes|2|1|0|" in run("reconcile", source, graph).replace(" ", "")
    assert (
        run("export-bulk", staging, bulk, "--chunk-size", 2, "--id-spaces").count(
            "--nodes="
        )
        == 4
    )
    run("import-bulk", bulk, graph)
    assert count_edges() == 9
    run("clear", graph)
    assert count_edges() == 0


def test_download_is_ingested_and_migrated(run, tmp_path):
    (tmp_path / "DOMAIN.csv").write_text("Ailment\tAilment\t0\na made-up broken line\n")
    assert (
        json.loads(run("ingest", tmp_path, tmp_path / "tables"))["quarantined_lines"]
        == 1
    )
    output = run(
        "migrate",
        tmp_path,
        tmp_path / "work",
        "--path",
        "download",
        "--stop-after",
        "extract",
    )
    assert json.loads(output)["stages_run"] == ["ingest", "extract"]


def test_extract_after_ingest_reads_only_the_latest_download(spark, run, tmp_path):
    downloads = [
        {"DOMAIN.csv": "Ailment\tAilment\t0\n", "CONCEPT_ANCESTOR.csv": "1\t2\t1\t1\n"},
        {"DOMAIN.csv": "", "VOCABULARY.csv": "VOC\tVOC\t\t\t0\n"},
    ]
    expected_non_empty = [{"domain", "concept_ancestor"}, {"vocabulary"}]
    for i, download in enumerate(downloads):
        (download_dir := tmp_path / f"download-{i}").mkdir()
        for name, text in download.items():
            (download_dir / name).write_text(text)
        missing_files = json.loads(run("ingest", download_dir, tmp_path / "tables"))[
            "missing_files"
        ]
        assert set(missing_files) == {
            name for name in TABLE_FILES if not download.get(name)
        }
        run("extract", tmp_path / "tables", tmp_path / "staging")
        staged = read_staging(spark, tmp_path / "staging")
        assert {
            name for name, df in staged.items() if not df.isEmpty()
        } == expected_non_empty[i]


def test_extract_rejects_tables_from_incomplete_ingest(run, tmp_path, monkeypatch):
    run("ingest", tmp_path, tmp_path / "tables")
    monkeypatch.setattr("termweave.plans.ingest.write_table", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run("ingest", tmp_path, tmp_path / "tables")
    with pytest.raises(SystemExit):
        run("extract", tmp_path / "tables", tmp_path / "staging")


def test_code_mapping_uses_configured_link_type(run, tmp_path):
    request = (1, datetime(2025, 1, 1), None, None, None, "RxNorm", "C3")
    source = write_source(tmp_path, **THREE_CONCEPTS, concept_lookup=[request])
    assert "unmapped" in run("query", "map_codes_to_standard", source)
    output = run("query", "map_codes_to_standard", source, "--set", "link_type=maps to")
    assert "|C3|1|mapped|1001|" in output.replace(" ", "")


def test_query_prints_results_or_writes_parquet(spark, run, tmp_path):
    source = write_source(tmp_path / "source", **THREE_CONCEPTS)
    assert "Concept:Drug:Standard" in run("query", "concept_labels", source)
    assert "Pain Killer" in run(
        "query", "nodes_by_label", source, "--set", "label=Drug"
    )
    assert "1999" in run(
        "query",
        "vocabulary_growth",
        source,
        "--set",
        "first_year=1999",
        "--set",
        "last_year=2000",
    )
    run("query", "graph_edges", source, "--output", tmp_path / "edges")
    assert spark.read.parquet(str(tmp_path / "edges")).count() == 9


def test_missing_input_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run("validate", tmp_path)
    assert exc_info.value.code == 1
