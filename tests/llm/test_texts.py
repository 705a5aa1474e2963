from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from termweave.llm import texts
from tests.llm.support import table
from tests.support.comparing import to_multiset
from tests.support.session import get_final_plan

ROWS = [("xa", f"text {n}") for n in range(900)] + [
    ("xb", "rare"),
    ("xb", "rare"),
    ("xb", None),
    (None, "stray"),
]


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = table(spark, ROWS, "lang string, text string")
    sample_df = texts.sample_texts(df, 100, F.col("lang"))
    stratum_sizes = Counter(row.stratum for row in sample_df.collect())
    assert (
        stratum_sizes.keys() == {"xa", "xb"}
        and 30 <= stratum_sizes["xa"] <= 50
        and stratum_sizes["xb"] == 1
    )
    assert to_multiset(
        texts.sample_texts(df.repartition(7), 100, F.col("lang"))
    ) == to_multiset(sample_df)


def test_stratum_counts_prune_text_column(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    plans = []
    original_materialize_counted = texts.materialize_counted
    table(spark, ROWS, "lang string, text string").write.parquet(path)

    def spy_materialize_counted(counts_df):
        plans.append(get_final_plan(counts_df))
        return original_materialize_counted(counts_df)

    monkeypatch.setattr(texts, "materialize_counted", spy_materialize_counted)
    texts.sample_texts(spark.read.parquet(path), 100, F.col("lang"))
    assert "ReadSchema: struct<lang:string>" in plans[0]
