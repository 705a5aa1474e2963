"""Write a JSON validation report for the stored graph, and reconcile the graph with its source."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.comparisons import reconcile
from termweave.operators.graph import graph_view
from termweave.operators.profiles import SAMPLE_CONCEPT_ID, validation_report
from termweave.runtime import files
from termweave.sources.graph_store import GraphStore, report_path


def validate_graph(
    spark: SparkSession, location: str, sample_id: int = SAMPLE_CONCEPT_ID
) -> dict[str, Any]:
    """Write the report to `report_path` and return it. It contains one count per label combination and edge type."""
    report_df = validation_report(GraphStore(spark, location).read(), sample_id)
    report = json.loads(
        report_df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).first()[0]
    )
    files.write_text(
        spark, report_path(location), json.dumps(report, indent=2, ensure_ascii=False)
    )
    return report


def reconcile_graph(source: Source, location: str) -> DataFrame:
    """Compare every stored row and property with the expected result of loading `source`, table by table."""
    store = GraphStore(source.concept.sparkSession, location)
    return reconcile(store.read(), graph_view(source, style=store.style))
