from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest

from termweave.sources.parquet import read_source
from tests.support.odd_vocabulary import generate_edge_case_vocabulary
from tests.support.session import configured, create_local_session
from tests.support.tables import write_source

pytest.register_assert_rewrite("tests.support.comparing")

# Spark aborts a stage after four consecutive failed attempts.
LOSSES = 3
WATCHED_SHUFFLES = 50


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return source folders by name: typical data at two scale factors, edge cases, and empty tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": write_source(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_vocabulary(seed=1)
        ),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def odd_source(spark, folders):
    return read_source(spark, folders["odd"])


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a `Source` from Python rows for each table."""
    return lambda **tables: read_source(
        spark, write_source(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def lost_outputs(spark):
    """Drop all shuffle outputs as they appear, up to `LOSSES` times, and yield the number dropped each time."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    dropped_counts = []
    tracker = spark_env.mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId()

    def drop_shuffle_outputs() -> None:
        while len(dropped_counts) < LOSSES and not stop_event.wait(0.02):
            num_outputs = sum(
                map(
                    tracker.getNumAvailableOutputs,
                    range(first_shuffle_id, first_shuffle_id + WATCHED_SHUFFLES),
                )
            )
            if num_outputs:
                tracker.removeOutputsOnExecutor(spark_env.executorId())
                dropped_counts.append(num_outputs)
                stop_event.wait(0.5)

    thread = threading.Thread(target=drop_shuffle_outputs)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        thread.start()
        yield dropped_counts
        stop_event.set()
        thread.join()
