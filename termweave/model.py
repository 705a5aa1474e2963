"""Table collections passed between jobs: `Source` -> `Staging` -> `Graph`."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import SEPARATORS, edge_type
from termweave.operators.combining import union_all

# Built-in edge types, not derived from the source data.
IN_DOMAIN = "IN_DOMAIN"
FROM_VOCABULARY = "FROM_VOCABULARY"
HAS_ANCESTOR = "HAS_ANCESTOR"

# Node kind -> its table and key column. Keys are unique only within a kind.
NODE_KINDS = {
    "Concept": ("concept_nodes", "concept_id"),
    "Domain": ("domain_nodes", "domain_id"),
    "Vocabulary": ("vocabulary_nodes", "vocabulary_id"),
}

# Edge table -> destination node kind. The source node is always a concept.
EDGE_TABLES = {
    "in_domain_edges": "Domain",
    "from_vocabulary_edges": "Vocabulary",
    "semantic_edges": "Concept",
    "ancestor_edges": "Concept",
}

GRAPH_TABLES = (*(table for table, _ in NODE_KINDS.values()), *EDGE_TABLES)


class Tables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, with item and attribute access.

    A table given as a callable is loaded lazily on first access, so a job only lists the files
    it needs.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(f"{type(self).__name__} has no table {name!r}")
        return self[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]):
        """Return a copy with the given tables replaced or added."""
        return type(self)(**{**self._tables, **tables})


class Source(Tables):
    """The relational vocabulary tables and feeds. Their schemas are defined in `termweave.schemas`."""

    concept: DataFrame
    concept_synonym: DataFrame
    concept_relationship: DataFrame
    concept_ancestor: DataFrame
    concept_domain: DataFrame
    vocabulary: DataFrame
    concept_class: DataFrame
    relationship_type: DataFrame
    concept_revision: DataFrame
    relationship_revision: DataFrame
    concept_lookup: DataFrame

    @property
    def distinct_concepts(self) -> DataFrame:
        """Concepts deduplicated by id. Rows with the same id are assumed identical; only a load validates this."""
        return self.concept.dropDuplicates(["concept_id"])


class Staging(Tables):
    """The five staging tables, typed or cast to strings, that an extract produces for a load or bulk export."""

    concepts_optimized: DataFrame
    domain: DataFrame
    vocabulary: DataFrame
    concept_relationship: DataFrame
    concept_ancestor: DataFrame


class Graph(Tables):
    """A labelled property graph with one table per node kind and per edge family."""

    concept_nodes: DataFrame
    domain_nodes: DataFrame
    vocabulary_nodes: DataFrame
    in_domain_edges: DataFrame
    from_vocabulary_edges: DataFrame
    semantic_edges: DataFrame
    ancestor_edges: DataFrame

    def vertices(self) -> DataFrame:
        """Return the union of all node tables, keyed by `kind` and `node_key`."""
        nodes = union_all(
            self[table].withColumns(
                {"kind": F.lit(kind), "node_key": F.col(key).cast("string")}
            )
            for kind, (table, key) in NODE_KINDS.items()
        )
        return nodes.select(
            "kind",
            "node_key",
            "name",
            "concept_id",
            "labels",
            "vocabulary_reference",
            "vocabulary_version",
        )

    def edges(self) -> DataFrame:
        """Return the union of all edge tables. `dst_kind` and `dst` reference a vertex's `kind` and `node_key`."""
        edges = union_all(
            self[table].withColumns(
                {"dst_kind": F.lit(kind), "dst": F.col("dst").cast("string")}
            )
            for table, kind in EDGE_TABLES.items()
        )
        properties = [
            "valid_start",
            "valid_end",
            "invalid_reason",
            "min_levels",
            "max_levels",
        ]
        return edges.select("src", "dst_kind", "dst", "rel_type", *properties)

    def concept_edges(self) -> DataFrame:
        """Return the concept-to-concept edges, with concept ids as both endpoints."""
        return union_all([self.semantic_edges, self.ancestor_edges])

    def edges_named(self, name: str, style: str = "bulk") -> DataFrame:
        """Return the concept-to-concept edges whose type matches `name` after normalization."""
        # Views derive edge types at read time. This cheap prefilter skips that work for most non-matching rows.
        longest_part = max(re.split(SEPARATORS, name), key=len).lower()
        prefilter = F.isnull("relationship_id") | F.lower("relationship_id").contains(
            longest_part
        )
        return self.concept_edges().where(
            prefilter & (F.col("rel_type") == edge_type(F.lit(name), style))
        )

    def hierarchy_edges(self) -> DataFrame:
        """Return all HAS_ANCESTOR edges, including relationships whose name normalizes to that type."""
        return self.edges_named(HAS_ANCESTOR)

    def concepts_labelled(self, label: str) -> DataFrame:
        """Return the concept nodes with the given `label`."""
        return self.concept_nodes.where(F.array_contains("labels", label))

    def create_views(self, prefix: str = "") -> None:
        """Register the seven tables, `vertices` and `edges` as temporary views for Spark SQL."""
        for name, df in {
            **self,
            "vertices": self.vertices(),
            "edges": self.edges(),
        }.items():
            df.createOrReplaceTempView(prefix + name)
