"""Tests for the extract job and its staging files."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termweave.plans.extract import extract
from termweave.runtime.scratch import scratch_path
from termweave.schemas import SCHEMAS, STAGING_COLUMNS, InputError
from termweave.sources.csv_datasets import read_staging
from termweave.sources.parquet import read_source
from tests.support.comparing import to_multiset
from tests.support.odd_vocabulary import EDGE_CASE_TEXTS
from tests.support.tables import THREE_CONCEPTS, concept, create_dataframe


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from('",\\\n\r #\x00\x01\ufeff') | st.characters(codec="utf-8")
        ),
        min_size=50,
        max_size=90,
    )
)
def test_staging_round_trips_arbitrary_text(spark, folders, texts):
    rows = [
        (text, "middle", text, None, text) for text in [*texts, *EDGE_CASE_TEXTS, None]
    ]
    vocabulary_df = create_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in SCHEMAS["vocabulary"].names)
    )
    staging_dir = scratch_path(spark, "staging")
    extract(
        read_source(spark, folders["empty"]).replace(vocabulary=vocabulary_df),
        staging_dir,
    )
    assert to_multiset(read_staging(spark, staging_dir).vocabulary) == to_multiset(rows)


def test_staging_round_trips_nul_characters_with_line_breaks_and_quotes(
    spark, source_of, tmp_path
):
    # These corrupt strings are synthetic test data.
    texts = ["\n\x00", "a\x00b\nc", 'a\x00"b', '"\x00"', "a,\x00\x00\r\n"]
    extract(
        source_of(concept_domain=[(str(i), text, i) for i, text in enumerate(texts)]),
        tmp_path,
    )
    assert to_multiset(
        read_staging(spark, tmp_path).domain.select("domain_name")
    ) == to_multiset([(text,) for text in texts])


def test_synonyms_are_sorted_and_do_not_fan_out_on_duplicate_concepts(
    spark, source_of, tmp_path
):
    synonyms = [
        (1, "b", 0),
        (1, "a", 0),
        (1, "b", 1),
        (1, "B", 0),
        (3, "", 0),
        (9, "of no concept", 0),
    ]
    extract(
        source_of(
            concept=[concept(1), concept(1), concept(2), concept(3)],
            concept_synonym=synonyms,
        ),
        tmp_path,
    )
    staged_df = read_staging(spark, tmp_path).concepts_optimized.select(
        "concept_id", "synonyms"
    )
    assert to_multiset(staged_df) == to_multiset(
        [("1", "B|a|b|b"), ("2", None), ("3", "")]
    )


def test_rerun_overwrites_datasets_and_preserves_other_files(
    spark, odd_source, source_of, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    extract(odd_source, tmp_path)
    extract(source_of(**THREE_CONCEPTS), tmp_path)
    staging = read_staging(spark, tmp_path)
    assert {name: df.columns for name, df in staging.items()} == STAGING_COLUMNS
    assert [df.count() for df in staging.values()] == [3, 2, 2, 2, 1]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_extra_domain_columns_pass_through(spark, odd_source, tmp_path):
    extract(
        odd_source.replace(
            concept_domain=odd_source.concept_domain.withColumn("owner", F.lit("lab"))
        ),
        tmp_path,
    )
    assert read_staging(spark, tmp_path).domain.first().owner == "lab"


def test_missing_column_fails_before_anything_is_written(odd_source, tmp_path):
    with pytest.raises(
        InputError, match="concept_ancestor lacks .* max_levels_of_separation"
    ):
        extract(
            odd_source.replace(
                concept_ancestor=odd_source.concept_ancestor.drop(
                    "max_levels_of_separation"
                )
            ),
            tmp_path,
        )
    assert list(tmp_path.iterdir()) == []


def test_error_message_names_missing_table_or_dataset(spark, tmp_path):
    with pytest.raises(InputError, match="source table concept is missing"):
        extract(read_source(spark, tmp_path, verify=True), tmp_path)
    with pytest.raises(InputError, match="concepts_optimized is missing"):
        read_staging(spark, tmp_path)
