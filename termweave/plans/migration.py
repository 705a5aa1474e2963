"""End-to-end migrations that run several jobs from one entry point and can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from termweave.model import Source
from termweave.operators.keys import DuplicateKeyError
from termweave.plans.bulk import export_bulk, import_bulk
from termweave.plans.extract import extract
from termweave.plans.ingest import ingest_download, read_ingested
from termweave.plans.load import load_graph
from termweave.plans.validate import validate_graph
from termweave.runtime import files
from termweave.schemas import InputError

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Migration:
    """Resumable migration pipelines that write the output of every stage under `folder`.

    Each pipeline returns the names of the stages it ran. A failed stage fails the run, and `stop_after` names a
    stage to pause after. The next call resumes after the last completed stage. It restarts from the beginning
    after a complete run, or after a stage rejected its input, since that requires corrected data. Every stage
    overwrites its output, so reruns are idempotent.
    """

    spark: SparkSession
    folder: str

    @property
    def source_folder(self) -> str:
        """Path to the typed tables and the quarantine table of an ingested download."""
        return files.join_path(self.folder, "source")

    @property
    def staging_folder(self) -> str:
        """Path to the five staging datasets."""
        return files.join_path(self.folder, "staging")

    @property
    def import_folder(self) -> str:
        """Path to the seven bulk datasets."""
        return files.join_path(self.folder, "bulk")

    @property
    def location(self) -> str:
        """Path to the stored graph and its validation report."""
        return files.join_path(self.folder, "graph")

    def online(self, source: Source, stop_after: str | None = None) -> list[str]:
        """Extract, load and validate."""
        return self._run("online", self._online_stages(lambda: source), stop_after)

    def offline(
        self, source: Source, stop_after: str | None = None, compression: str = "gzip"
    ) -> list[str]:
        """Extract, export bulk files, import the graph from those files alone in the lookup layout, and validate.

        This writes the whole vocabulary as CSV twice, so the files are compressed unless `compression` is 'none'.
        """
        stages = {
            "extract": lambda: extract(source, self.staging_folder, compression),
            "export": lambda: export_bulk(
                self.spark,
                self.staging_folder,
                self.import_folder,
                id_spaces=True,
                compression=compression,
            ),
            "import": lambda: import_bulk(
                self.spark, self.import_folder, self.location
            ),
            "validate": lambda: validate_graph(self.spark, self.location),
        }
        return self._run("offline", stages, stop_after)

    def from_download(
        self, download_folder: str, stop_after: str | None = None
    ) -> list[str]:
        """Ingest a download, then extract, load and validate. A missing file is treated as an empty table."""
        stages = {
            "ingest": lambda: ingest_download(
                self.spark, download_folder, self.source_folder
            ),
            **self._online_stages(
                lambda: read_ingested(self.spark, self.source_folder).source
            ),
        }
        return self._run("download", stages, stop_after)

    def _online_stages(
        self, get_source: Callable[[], Source]
    ) -> dict[str, Callable[[], object]]:
        return {
            "extract": lambda: extract(get_source(), self.staging_folder),
            "load": lambda: load_graph(self.spark, self.staging_folder, self.location),
            "validate": lambda: validate_graph(self.spark, self.location),
        }

    def _run(
        self,
        migration: str,
        stages: Mapping[str, Callable[[], object]],
        stop_after: str | None,
    ) -> list[str]:
        stage_names = list(stages)
        if stop_after not in (None, *stage_names):
            raise ValueError(
                f"The {migration} migration has the stages {stage_names}, not {stop_after!r}"
            )
        checkpoint_path = files.join_path(self.folder, "last_finished_stage.txt")
        resume_indexes = {
            f"{migration} {name}": index + 1
            for index, name in enumerate(stage_names[:-1])
        }
        start_index = resume_indexes.get(
            files.read_text(self.spark, checkpoint_path), 0
        )
        stages_to_run = stage_names[
            start_index : stage_names.index(stop_after or stage_names[-1]) + 1
        ]
        if not start_index:
            files.write_text(self.spark, checkpoint_path, "")
        for name in stages_to_run:
            _log.info("Running the %s stage of the %s migration", name, migration)
            try:
                stages[name]()
            except (DuplicateKeyError, InputError):
                files.write_text(self.spark, checkpoint_path, "")
                raise
            files.write_text(self.spark, checkpoint_path, f"{migration} {name}")
        return stages_to_run
