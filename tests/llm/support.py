"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = "row key lane count position point fingerprint label node first dropped version guess stratum a.b".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so the executors need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, or from plain texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, pairs, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns, each holding its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    """Assert that `df` is non-empty and that the columns added by `with_clashing_columns` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        tuple(CLASHING_COLUMNS)
    }


def count_shuffled_text_columns(df: DataFrame) -> int:
    """Count the shuffle input columns in the query plan that hold text, either directly or in a row struct."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(
        re.findall(
            r"\b(?:row|text)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
        )
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of two to seven letters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, alphabet))


def min_substring_edit_distance(pattern: str | list[str], text: str | list[str]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`, computing the full DP table."""
    previous_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        current_row = [i]
        for j, text_token in enumerate(text):
            current_row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return min(previous_row)
