"""Compare two snapshots of a graph or vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import GRAPH_TABLES, Graph, Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    skew_join,
    repartition_full_width,
    union_all,
    union_with_table_name,
)
from termweave.operators.links import is_valid_standard
from termweave.operators.mappings import get_standard_mappings
from termweave.schemas import RESOLVES_TO


def _count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of two tables with its occurrence counts in `before` and `after`.

    Repartitions first because nearly all rows of a table are unique, so map-side aggregation would only waste memory.
    """
    grouped = repartition_full_width(
        union_with_table_name({"before": before, "after": after}, "state"),
        *before.columns,
    ).groupBy(before.columns)
    return grouped.agg(
        F.expr("count_if(state = 'before') AS before"),
        F.expr("count_if(state = 'after') AS after"),
    )


def summarize_edge_changes(
    edges: DataFrame, replaced: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Count, per `rel_type`, the `edges` before and after a replacement and the endpoint pairs added and removed.

    `replaced` must contain all edges of each changed pair. Only these are shuffled; the others are just counted.
    """
    pair_counts = _count_row_occurrences(
        *(df.select("rel_type", "src", "dst") for df in (replaced, replacements))
    )
    deltas = pair_counts.selectExpr(
        "rel_type",
        "after - before AS gain",
        "before = 0 AS added",
        "after = 0 AS removed",
    )
    by_type = union_all(
        [edges.selectExpr("rel_type", "true AS existed"), deltas]
    ).groupBy("rel_type")
    return by_type.agg(
        F.expr("count(existed) AS edges_before"),
        F.expr("count(existed) + coalesce(sum(gain), 0) AS edges_after"),
        F.expr("count_if(added) AS pairs_added"),
        F.expr("count_if(removed) AS pairs_removed"),
    )


def reconcile(stored: Graph, expected: Graph) -> DataFrame:
    """Count the `matching`, `missing` and `unexpected` stored rows per `graph_table`, comparing all columns."""

    def compare_table(table: str) -> DataFrame:
        return _count_row_occurrences(stored[table], expected[table]).selectExpr(
            "coalesce(sum(least(before, after)), 0) AS matching",
            "coalesce(sum(greatest(after - before, 0)), 0) AS missing",
            "coalesce(sum(greatest(before - after, 0)), 0) AS unexpected",
        )

    return union_with_table_name(
        {table: compare_table(table) for table in GRAPH_TABLES}, "graph_table"
    )


def find_mapping_changes(
    before: Source, after: Source, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Find changed mappings from a `concept_id` to a standard `target_id`, with `change` set to 'gained' or 'lost'.

    `cause` is the first that applies: the 'concept' was added or removed, the 'target' became or ceased to be
    a valid standard concept, or the 'link' between them changed.
    """

    def symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
        return _count_row_occurrences(old, new).where("before = 0 OR after = 0")

    snapshots = before, after
    changed_mappings = symmetric_difference(
        *(
            filter_by_known_concepts(
                get_standard_mappings(s, link_type), s.concept, ["concept_id"]
            )
            for s in snapshots
        )
    )
    changed_concepts = symmetric_difference(
        *(s.concept.select("concept_id") for s in snapshots)
    )
    changed_targets = symmetric_difference(
        *(s.concept.where(is_valid_standard()).select("concept_id") for s in snapshots)
    )
    with_causes = skew_join(
        changed_mappings,
        changed_concepts.selectExpr("concept_id", "'concept' AS own"),
        "concept_id",
        "left",
    )
    with_causes = skew_join(
        with_causes,
        changed_targets.selectExpr("concept_id AS target_id", "'target' AS far"),
        "target_id",
        "left",
    )
    return with_causes.selectExpr(
        "concept_id",
        "target_id",
        "IF(before = 0, 'gained', 'lost') AS change",
        "coalesce(own, far, 'link') AS cause",
    )
