"""Tests for exporting bulk files from staging and importing them into a graph."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from termweave.operators.import_checks import summarize_id_columns
from termweave.plans.bulk import (
    SKIPPED_EDGES,
    export_bulk,
    export_vocabularies,
    import_bulk,
)
from termweave.plans.load import load_graph
from termweave.schemas import STAGING_COLUMNS
from termweave.sources.csv_datasets import read_bulk
from termweave.sources.graph_store import GraphStore
from tests.support.comparing import to_multiset

VALIDITY_FIELDS = ["2000-01-01", "2099-12-31", ""]
EXPECTED_STAGED_ROWS = {
    "concepts_optimized": [
        [
            1001,
            "Aspirin",
            "Drug",
            "RxNorm",
            "Ingredient",
            "S",
            "A1",
            *VALIDITY_FIELDS,
            "acetylsalicylic acid",
        ],
        [
            1002,
            'Headache, "dull"\nor sharp',
            "Condition",
            "SNOMED",
            "Finding",
            "S",
            "007",
            *VALIDITY_FIELDS,
            "",
        ],
        [
            1003,
            "Pain Killer",
            "Drug/Device",
            "RxNorm",
            "Ingredient",
            "",
            "C3",
            *VALIDITY_FIELDS,
            "pain reliever|analgesic",
        ],
    ],
    "domain": [["Drug", "Drug", 1], ["Condition", "NA", 2]],
    "vocabulary": [
        ["RxNorm", "RxNorm", "ref1", "v1", 101],
        ["SNOMED", "SNOMED", "", "None", 102],
    ],
    "concept_relationship": [
        [1001, 1002, "treats", *VALIDITY_FIELDS],
        [1003, 1001, "maps to", *VALIDITY_FIELDS],
        [1003, 9, "--", *VALIDITY_FIELDS],
    ],
    "concept_ancestor": [[1001, 1003, 1, 2]],
}


@pytest.fixture
def staging(tmp_path_factory) -> Path:
    """Write staging files as an external tool might: one CSV file per dataset, with CRLF line endings."""
    staging_dir = tmp_path_factory.mktemp("staging")
    for name, rows in EXPECTED_STAGED_ROWS.items():
        with open(
            staging_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([STAGING_COLUMNS[name], *rows])
    return staging_dir


def read_csv_parts(paths: list[str]) -> list[tuple[str, list[list[str]]]]:
    """Return the dataset name and rows of each part file, parsed independently of Spark."""
    parts = []
    for path in paths:
        with open(path, newline="", encoding="utf-8") as file:
            parts.append((Path(path).parent.stem, list(csv.reader(file))))
    return parts


def test_export_writes_expected_records(spark, staging, tmp_path):
    exported = export_bulk(spark, staging, tmp_path)
    lines = {
        dataset: [",".join(row) for row in rows]
        for dataset, rows in read_csv_parts(exported.node_files + exported.edge_files)
    }
    assert lines["nodes_domain"] == [
        ":ID,domain_name,domain_concept_id,:LABEL",
        "Drug,Drug,1,Domain",
        "Condition,NA,2,Domain",
    ]
    assert lines["nodes_vocabulary"][2] == "SNOMED,SNOMED,,None,102,Vocabulary"
    assert lines["nodes_concept"][1:] == [
        "1001,Aspirin,A1,S,,2000-01-01,2099-12-31,acetylsalicylic acid,Concept;Drug;Standard",
        '1002,Headache, "dull"\nor sharp,007,S,,2000-01-01,2099-12-31,,Concept;Condition;Standard',
        "1003,Pain Killer,C3,,,2000-01-01,2099-12-31,pain reliever|analgesic,Concept;DrugDevice",
    ]
    assert lines["rels_in_domain"][3] == "1003,Drug/Device,IN_DOMAIN"
    assert lines["rels_from_vocabulary"][:2] == [
        ":START_ID,:END_ID,:TYPE",
        "1001,RxNorm,FROM_VOCABULARY",
    ]
    assert lines["rels_semantic"][2:] == [
        "1003,1001,2000-01-01,2099-12-31,,MAPS_TO",
        "1003,9,2000-01-01,2099-12-31,,",
    ]
    assert lines["rels_ancestor"] == [
        ":START_ID,:END_ID,min_levels:int,max_levels:int,:TYPE",
        "1001,1003,1,2,HAS_ANCESTOR",
    ]


def test_rerun_overwrites_old_chunks_and_writes_header_per_chunk(
    spark, staging, tmp_path
):
    export_bulk(spark, staging, tmp_path, chunk_size=1)
    exported = export_bulk(spark, staging, tmp_path, chunk_size=2)
    paths = exported.node_files + exported.edge_files
    assert sorted(paths) == sorted(map(str, tmp_path.glob("*/part-*")))
    assert [len(rows) - 1 for _, rows in read_csv_parts(paths)] == [
        2,
        2,
        2,
        1,
        2,
        1,
        2,
        1,
        2,
        1,
        1,
    ]
    assert {rows[0][0] for _, rows in read_csv_parts(exported.node_files)} == {":ID"}
    assert {rows[0][0] for _, rows in read_csv_parts(exported.edge_files)} == {
        ":START_ID"
    }
    assert f"--nodes={exported.node_files[0]}" in exported.importer_arguments()


def test_id_spaces_change_only_the_id_headers(spark, staging, tmp_path):
    export_bulk(spark, staging, tmp_path / "plain")
    export_bulk(spark, staging, tmp_path / "spaced", id_spaces=True)
    without_id_spaces = read_bulk(spark, tmp_path / "plain")
    with_id_spaces = read_bulk(spark, tmp_path / "spaced")
    assert with_id_spaces["rels_in_domain"].columns == [
        ":START_ID(Concept)",
        ":END_ID(Domain)",
        ":TYPE",
    ]
    for name, df in without_id_spaces.items():
        assert [
            column.partition("(")[0] for column in with_id_spaces[name].columns
        ] == df.columns
        assert to_multiset(with_id_spaces[name]) == to_multiset(df)


def test_bulk_import_matches_load_except_for_known_differences(
    spark, staging, tmp_path
):
    export_bulk(spark, staging, tmp_path / "bulk", label_delimiter="|")
    imported = import_bulk(
        spark, tmp_path / "bulk", tmp_path / "imported", label_delimiter="|"
    )
    loaded = load_graph(spark, staging, tmp_path / "loaded")
    unexported_columns = ["concept_class_id", "relationship_id"]
    for table in loaded:
        assert imported[table].dtypes == loaded[table].dtypes
        extra_rows = (
            [(1003, "RxNorm", "FROM_VOCABULARY")]
            if table == "from_vocabulary_edges"
            else []
        )
        assert to_multiset(imported[table].drop(*unexported_columns)) == to_multiset(
            loaded[table].drop(*unexported_columns)
        ) + to_multiset(extra_rows)
    skipped_df = (
        GraphStore(spark, tmp_path / "imported")
        .tables.read(SKIPPED_EDGES)
        .select("graph_table", "src", "dst")
    )
    assert to_multiset(skipped_df) == to_multiset(
        [("in_domain_edges", 1003, "Drug/Device"), ("semantic_edges", 1003, "9")]
    )


def test_vocabulary_export_has_no_dangling_edges(spark, odd_source, tmp_path):
    export_vocabularies(odd_source, ["KDX9", "kdx9"], tmp_path)
    summary = summarize_id_columns(read_bulk(spark, tmp_path)).collect()
    assert len(summary) == 11
    assert all(row.record_count > 0 and row.unresolved == 0 for row in summary)
