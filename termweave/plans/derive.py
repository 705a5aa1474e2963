"""Jobs that build a derived table from the source tables and write it to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termweave.model import Source
from termweave.operators.closure import rebuild_ancestor_table
from termweave.operators.revisions import concept_history
from termweave.sources.parquet import write_table


def rebuild_ancestors(source: Source, folder: str) -> DataFrame:
    """Rebuild `concept_ancestor` from the direct links and write it with the schema that extract and load expect."""
    return write_table(rebuild_ancestor_table(source), folder, "concept_ancestor")


def write_concept_history(source: Source, folder: str) -> DataFrame:
    """Write `concept_history`, which holds every version of each concept with its publication period."""
    return write_table(
        concept_history(source.concept, source.concept_revision),
        folder,
        "concept_history",
    )
