"""Persistent storage for the property graph."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from termweave.functions.naming import STANDARD_LABEL, is_standard
from termweave.model import EDGE_TABLES, GRAPH_TABLES, Graph, Tables
from termweave.operators.refresh import (
    DELETED_CONCEPTS,
    REVISED_CONCEPTS,
    REVISED_LINKS,
    GraphDelta,
    exclude_revised_rows,
)
from termweave.runtime import files
from termweave.schemas import InputError
from termweave.sources.store import Changes, TableStore

# Each row group gets the smallest Bloom filter that suits its cardinality, from 8 KB to 4 MB.
_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#concept_code": True,
    "parquet.bloom.filter.enabled#dst": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#concept_code": 10,
    "parquet.bloom.filter.candidates.number#dst": 10,
    "parquet.bloom.filter.max.bytes": 4 << 20,
}


def _concept_writer(nodes: DataFrame) -> DataFrameWriter:
    sort_columns = ["is_standard", "concept_id"]
    sorted_df = nodes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.write.partitionBy("is_standard").options(**_BLOOM_FILTERS)


def _edge_writer(edges: DataFrame) -> DataFrameWriter:
    # Range-partition on src, dst and a salt so a high-degree node's edges, even duplicates, can span multiple files.
    partitioned_df = edges.withColumn(
        "_salt", F.spark_partition_id()
    ).repartitionByRange("src", "dst", "_salt")
    return (
        partitioned_df.drop("_salt")
        .sortWithinPartitions("src", "dst")
        .write.options(**_BLOOM_FILTERS)
    )


def _added_rows_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.sortWithinPartitions(rows.columns[0]).write.options(**_BLOOM_FILTERS)


_LOOKUP_LAYOUT_WRITERS = {
    "concept_nodes": _concept_writer,
    **dict.fromkeys(EDGE_TABLES, _edge_writer),
}

# Base table -> auxiliary table of the rows added by refreshes since the base table was last written.
_ADDED_ROWS_TABLES = {table: f"{table}_added" for table in _LOOKUP_LAYOUT_WRITERS}


def report_path(location: str) -> str:
    """Return the graph's validation report path. The report is reset to `null` when a job modifies the graph."""
    return files.join_path(location, "validation_report.json")


def _with_standard_flag(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prepare `tables` for storage by adding `is_standard` to the concept nodes, based on the Standard label."""
    has_standard_label = F.array_contains("labels", STANDARD_LABEL).eqNullSafe(True)
    return {
        name: (
            df.withColumn("is_standard", has_standard_label)
            if name == "concept_nodes"
            else df
        )
        for name, df in tables.items()
    }


class _StoredGraph(Graph):
    """A graph that can read the nodes labelled Standard without scanning the others."""

    def __init__(self, open_table: Callable[..., DataFrame]):
        super().__init__(
            **{table: partial(open_table, table) for table in GRAPH_TABLES}
        )
        self._open_table = open_table

    def concepts_labelled(self, label: str) -> DataFrame:
        if label == STANDARD_LABEL:
            return self._open_table("concept_nodes", F.col("is_standard"))
        return super().concepts_labelled(label)

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]) -> Graph:
        return Graph(**{**self._tables, **tables})


class GraphStore:
    """Stores the seven graph tables at one location, along with the auxiliary tables that jobs write there.

    In the lookup layout, files are range-partitioned and sorted by concept ID or edge `src`, nodes labelled Standard
    have their own partition, and `concept_code` and `dst` have Bloom filters. Lookups on these skip unrelated data.

    Refreshes are merge-on-read: each writes only its revised keys and added rows. Every `compact_every`
    refreshes, they are compacted into the base tables, preserving the current layout.
    """

    def __init__(self, spark: SparkSession, location: str, compact_every: int = 16):
        self.tables = TableStore(spark, location)
        self.compact_every = compact_every

    @property
    def style(self) -> str:
        """The naming convention used to derive the graph's edge types."""
        return self.tables.properties().get("style", "bulk")

    @property
    def has_link_names(self) -> bool:
        """Whether the semantic edges retain the raw `relationship_id` that revisions use to identify them."""
        return self.tables.properties().get("has_link_names", True)

    def read(self) -> Graph:
        """Read the graph as of the last completed job."""
        snapshot = self.tables.snapshot()
        if not all(table in snapshot for table in GRAPH_TABLES):
            raise InputError(f"No graph is stored at {self.tables.location}")
        pending = Tables(
            **{
                name: partial(snapshot.get, name)
                for name in self.tables.properties().get("pending", ())
            }
        )

        def open_table(table: str, where: Column | None = None) -> DataFrame:
            df = exclude_revised_rows(table, snapshot[table], pending)
            if _ADDED_ROWS_TABLES.get(table) in pending:
                added_df = exclude_revised_rows(
                    table,
                    pending[_ADDED_ROWS_TABLES[table]],
                    pending,
                    F.expr("revised_in > added_in"),
                )
                df = df.unionByName(added_df.drop("added_in"))
            return (df if where is None else df.where(where)).drop("is_standard")

        return _StoredGraph(open_table)

    def standard_concepts(self) -> DataFrame:
        """Return the standard concept nodes. In the lookup layout, partition pruning skips all other files."""
        return self.read().concepts_labelled(STANDARD_LABEL).where(is_standard())

    def replace(
        self,
        graph: Graph,
        lookup_layout: bool = False,
        style: str = "bulk",
        has_link_names: bool = True,
    ) -> None:
        """Overwrite the store's contents with `graph`.

        Auxiliary tables are truncated, the report is invalidated, and streams into the graph restart from scratch.
        """
        snapshot = self.tables.snapshot()
        truncated_tables = {
            table: snapshot[table].limit(0) for table in snapshot if table not in graph
        }
        changes = Changes(
            replace={**truncated_tables, **_with_standard_flag(graph)},
            writers=_LOOKUP_LAYOUT_WRITERS if lookup_layout else {},
            properties={
                "lookup_layout": lookup_layout,
                "style": style,
                "has_link_names": has_link_names,
            },
        )
        self._void_report()
        self.tables.commit(changes, start_over=True)
        self.tables.empty_previous_copies()

    def revise(self, delta: GraphDelta, logs: Mapping[str, DataFrame]) -> None:
        """Write `delta` alongside the base tables and append `logs` to their auxiliary tables in the same commit."""
        properties = self.tables.properties()
        refresh_number = properties.get("refreshes", 0) + 1
        batches = {
            name: keys_df.withColumn("revised_in", F.lit(refresh_number))
            for name, keys_df in delta.keys.items()
        }
        if REVISED_CONCEPTS in batches:
            revised_df = batches[REVISED_CONCEPTS]
            if DELETED_CONCEPTS not in properties.get("pending", ()):
                revised_df = revised_df.unionByName(
                    self.tables.read(REVISED_CONCEPTS, default=revised_df.limit(0))
                )
            batches[DELETED_CONCEPTS] = revised_df.where("deleted").drop("deleted")
        for table, added_df in _with_standard_flag(delta.added).items():
            batches[_ADDED_ROWS_TABLES[table]] = added_df.withColumn(
                "added_in", F.lit(refresh_number)
            )
        changes = Changes(
            append={**batches, **logs},
            writers=dict.fromkeys(
                [REVISED_CONCEPTS, REVISED_LINKS, *_ADDED_ROWS_TABLES.values()],
                _added_rows_writer,
            ),
            properties={
                "refreshes": refresh_number,
                "pending": sorted({*properties.get("pending", ()), *batches}),
            },
        )
        self._void_report()
        self.tables.commit(changes)
        if refresh_number >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge any pending refreshes into the affected base tables."""
        properties = self.tables.properties()
        if pending := properties.get("pending"):
            affected_tables = [
                table
                for table, added_table in _ADDED_ROWS_TABLES.items()
                if added_table in pending
            ]
            self._rewrite(affected_tables, properties.get("lookup_layout", False))

    def lay_out(self) -> None:
        """Rewrite the large tables in the lookup layout, which later refreshes preserve."""
        self._rewrite(list(_LOOKUP_LAYOUT_WRITERS), lookup_layout=True)

    def _rewrite(self, tables: list[str], lookup_layout: bool) -> None:
        graph = self.read()
        snapshot = self.tables.snapshot()
        truncated_tables = {
            name: snapshot[name].limit(0)
            for name in self.tables.properties().get("pending", ())
        }
        changes = Changes(
            replace={
                **truncated_tables,
                **_with_standard_flag({table: graph[table] for table in tables}),
            },
            writers=_LOOKUP_LAYOUT_WRITERS if lookup_layout else {},
            properties={"lookup_layout": lookup_layout, "refreshes": 0, "pending": []},
        )
        self.tables.commit(changes)

    def _void_report(self) -> None:
        spark = self.tables.spark
        path = report_path(self.tables.location)
        if files.exists(spark, path):
            files.write_text(spark, path, "null")
