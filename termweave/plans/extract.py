"""Extract the six source tables into the five staging CSV datasets."""

from __future__ import annotations

from termweave.model import Source
from termweave.operators.staging import stage
from termweave.sources.csv_datasets import write_staging


def extract(source: Source, export_folder: str, compression: str = "none") -> None:
    """Validate the source columns, aggregate synonyms per concept and overwrite the staging datasets."""
    write_staging(stage(source), export_folder, compression=compression)
