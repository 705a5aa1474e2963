"""Offline pipeline: export staging datasets to bulk files, and import bulk files into a stored graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.model import EDGE_TABLES, Graph, Source
from termweave.operators.bulk import (
    LABEL_DELIMITER,
    build_bulk_datasets,
    build_graph_from_records,
    parse_bulk_records,
    with_resolved_flag,
)
from termweave.operators.combining import union_with_table_name
from termweave.operators.keys import require_unique_keys
from termweave.operators.staging import stage
from termweave.operators.subgraphs import (
    build_induced_source,
    select_vocabulary_members,
)
from termweave.runtime.parallel import run_in_parallel
from termweave.runtime.scratch import drop_scratch_tables, materialize
from termweave.schemas import RESOLVES_TO
from termweave.sources.csv_datasets import (
    DEFAULT_CHUNK_SIZE,
    BulkFiles,
    read_bulk,
    read_staging,
    write_bulk,
)
from termweave.sources.graph_store import GraphStore

SKIPPED_EDGES = "skipped_edges"


def export_bulk(
    spark: SparkSession,
    staging_folder: str,
    import_folder: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    id_spaces: bool = False,
    label_delimiter: str = LABEL_DELIMITER,
    compression: str = "none",
) -> BulkFiles:
    """Overwrite the seven bulk datasets in `import_folder` and return their files.

    Importers split labels on their array delimiter, so pass `label_delimiter='|'` for a real import.
    """
    datasets = build_bulk_datasets(
        read_staging(spark, staging_folder), id_spaces, label_delimiter
    )
    return write_bulk(datasets, import_folder, chunk_size, compression)


def export_vocabularies(
    source: Source,
    vocabularies: Sequence[str],
    import_folder: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    link_type: str = RESOLVES_TO,
) -> tuple[BulkFiles, DataFrame]:
    """Export `vocabularies` as self-contained bulk files with id spaces. Return the files and the exported concepts."""
    members = materialize(select_vocabulary_members(source, vocabularies, link_type))
    datasets = build_bulk_datasets(
        stage(build_induced_source(source, members)), id_spaces=True
    )
    return write_bulk(datasets, import_folder, chunk_size), members


def import_bulk(
    spark: SparkSession,
    import_folder: str,
    location: str,
    label_delimiter: str = LABEL_DELIMITER,
) -> Graph:
    """Build a graph from the bulk files alone, validate its keys and overwrite `location` using the lookup layout.

    Each node type has its own id space. Dangling edges are written to the side table `SKIPPED_EDGES`.
    """
    records = {
        name: parse_bulk_records(df, label_delimiter)
        for name, df in read_bulk(spark, import_folder).items()
    }
    graph = build_graph_from_records(records)
    graph = graph.replace(concept_nodes=materialize(graph.concept_nodes))
    require_unique_keys(graph)
    edges = run_in_parallel(
        spark, EDGE_TABLES, lambda table: materialize(with_resolved_flag(graph, table))
    )
    resolved_edges = {
        table: df.where("resolved").drop("resolved") for table, df in edges.items()
    }
    skipped_edges = {
        table: df.where("NOT resolved")
        .drop("resolved")
        .withColumn("dst", F.col("dst").cast("string"))
        for table, df in edges.items()
    }
    store = GraphStore(spark, location)
    output_graph = graph.replace(
        **resolved_edges,
        **{SKIPPED_EDGES: union_with_table_name(skipped_edges, "graph_table")},
    )
    store.replace(output_graph, lookup_layout=True, has_link_names=False)
    drop_scratch_tables(graph.concept_nodes, *edges.values())
    return store.read()
