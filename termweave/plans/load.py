"""Jobs that overwrite, optimize or clear the stored graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termweave.model import Graph, Source, Staging
from termweave.operators.graph import (
    build_graph,
    concept_nodes,
    dropped_edges,
    graph_view,
    memoized_edge_type,
)
from termweave.operators.keys import require_unique_keys
from termweave.operators.staging import stage
from termweave.operators.subgraphs import filter_valid_on
from termweave.runtime.parallel import run_in_parallel
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    short_lived_tables,
)
from termweave.runtime.session import use_small_partitions
from termweave.schemas import GRAPH_SOURCES, SCHEMAS
from termweave.sources.csv_datasets import read_staging
from termweave.sources.graph_store import GraphStore
from termweave.sources.parquet import empty_table, write_table


def load_graph(
    spark: SparkSession,
    staging_folder: str,
    location: str,
    style: str = "bulk",
    lookup_layout: bool = False,
) -> Graph:
    """Overwrite the graph at `location` with one built from the staging datasets, and return it.

    A duplicate node key raises `DuplicateKeyError` before anything is written there. An interrupted load leaves
    the previous graph intact and is safe to retry. `style` selects the naming convention for edge types, and
    `lookup_layout` writes the same layout as `optimize_graph_layout`. Refreshes preserve both settings.
    """
    return load_staged(
        read_staging(spark, staging_folder), location, style, lookup_layout
    )


def load_source(
    source: Source, location: str, style: str = "bulk", lookup_layout: bool = False
) -> Graph:
    """Load the graph directly from the source tables, without staging files. See `load_graph`."""
    return load_staged(stage(source), location, style, lookup_layout)


def load_staged(
    staging: Staging, location: str, style: str = "bulk", lookup_layout: bool = False
) -> Graph:
    """Load the graph from staging tables. See `load_graph`."""
    store = GraphStore(staging.domain.sparkSession, location)
    tasks = {
        # Parse and cast the concepts once, since the key check and five of the tables depend on them.
        "nodes": lambda: materialize(concept_nodes(staging.concepts_optimized)),
        "types": lambda: memoized_edge_type(staging.concept_relationship, style),
    }
    nodes, rel_type = run_in_parallel(
        store.tables.spark, tasks, lambda name: tasks[name]()
    ).values()
    graph = build_graph(staging, nodes, rel_type).replace(concept_nodes=nodes)
    require_unique_keys(graph)
    with short_lived_tables():
        store.replace(graph, lookup_layout, style)
    drop_scratch_tables(nodes)
    return store.read()


def load_graph_as_of(source: Source, as_of_date: date, location: str) -> Graph:
    """Store a standalone snapshot of the graph as it was valid on `as_of_date`."""
    return load_source(filter_valid_on(source, as_of_date), location)


def optimize_graph_layout(spark: SparkSession, location: str) -> Graph:
    """Validate the stored graph's keys and rewrite it to enable data skipping for point and neighbor lookups."""
    store = GraphStore(spark, location)
    require_unique_keys(store.read())
    store.lay_out()
    return store.read()


def create_empty_graph(spark: SparkSession) -> Graph:
    """Return a graph of seven empty tables with the expected schemas."""
    return graph_view(
        Source(**{table: empty_table(spark, SCHEMAS[table]) for table in GRAPH_SOURCES})
    )


def clear_graph(spark: SparkSession, location: str) -> Graph:
    """Truncate the graph at `location`. Table schemas are preserved, so it can still be validated and reloaded."""
    store = GraphStore(spark, location)
    store.replace(create_empty_graph(spark))
    return store.read()


def quarantine_dropped_edges(staging: Staging, folder: str) -> DataFrame:
    """Write the edges that a load drops, with the reasons, to the `dropped_edges` table in `folder`."""
    with use_small_partitions(staging.domain.sparkSession):
        return write_table(dropped_edges(staging), folder, "dropped_edges")
