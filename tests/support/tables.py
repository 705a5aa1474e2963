"""Build small source tables from Python rows. All names and codes are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termweave.schemas import SCHEMAS

START, OPEN = date(2000, 1, 1), date(2099, 12, 31)


def concept(
    concept_id,
    name="term",
    domain="Ailment",
    vocabulary="VOC",
    standard="S",
    code="c",
    invalid=None,
):
    """Build a `concept` row."""
    return (
        concept_id,
        name,
        domain,
        vocabulary,
        "Class",
        standard,
        code,
        START,
        OPEN,
        invalid,
    )


def link(src, dst, relationship_id, invalid=None):
    """A `concept_relationship` row."""
    return (src, dst, relationship_id, START, OPEN, invalid)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows],
        to_arrow_schema(schema.toNullable()),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema.toNullable())


def append_parquet_file(folder: Path, table: str, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to a table in `folder`, so a running stream never reads a partial file."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path / ".incoming")
    (path / ".incoming").rename(path / f"{uuid4().hex}.parquet")


def write_source(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


THREE_CONCEPTS = {
    "concept": [
        concept(1001, "Aspirin", "Drug", "RxNorm", "S", "A1"),
        concept(1002, "Headache", "Condition", "SNOMED", "S", "B2"),
        concept(1003, "Pain Killer", "Drug", "RxNorm", None, "C3"),
    ],
    "concept_domain": [("Drug", "Drug", 1), ("Condition", "Condition", 2)],
    "vocabulary": [
        ("RxNorm", "RxNorm", "ref1", "v1", 101),
        ("SNOMED", "SNOMED", "ref2", "v2", 102),
    ],
    "concept_synonym": [(1001, "acetylsalicylic acid", 4180186)],
    "concept_relationship": [link(1001, 1002, "treats"), link(1003, 1001, "maps to")],
    "concept_ancestor": [(1003, 1001, 1, 1)],
}
