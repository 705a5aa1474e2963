"""Transitive closure of the direct hierarchy links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    many_to_many_join,
    union_all,
)
from termweave.operators.components import drop_cyclic_links
from termweave.operators.links import get_hierarchy_links
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)
from termweave.schemas import CLASSIFICATION, SCHEMAS, STANDARD


def transitive_closure(links: DataFrame, longest: bool = False) -> DataFrame:
    """Return each pair of distinct nodes connected by a path, with the shortest path length as `min_levels`.

    With `longest`, also return the longest path length as `max_levels`. This requires an acyclic graph.

    Uses path doubling: the maximum path length doubles in each iteration. Only prefixes of exactly the current
    maximum length are extended, so no path is built twice.
    """
    aggregates = (
        {"min_levels": F.min, "max_levels": F.max} if longest else {"min_levels": F.min}
    )
    path_length = F.col("max_levels" if longest else "min_levels")
    paths = links.where("src <> dst").selectExpr(
        "src", "dst", *(f"1 AS {name}" for name in aggregates)
    )
    max_length, has_frontier = 1, True
    while has_frontier:
        frontier = paths.where(path_length == max_length).selectExpr(
            "src", "dst AS middle"
        )
        joined = many_to_many_join(
            frontier, paths.withColumnRenamed("src", "middle"), "middle"
        ).where("src <> dst")
        extended_paths = joined.selectExpr(
            "src", "dst", *(f"{name} + {max_length} AS {name}" for name in aggregates)
        )
        grouped = paths.unionByName(extended_paths).groupBy("src", "dst")
        previous_paths, max_length = paths, 2 * max_length
        paths, has_frontier = materialize_counted(
            grouped.agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
            ),
            path_length == max_length,
        )
        drop_scratch_tables(previous_paths)
    return paths


def rebuild_ancestor_table(source: Source) -> DataFrame:
    """Build a `concept_ancestor` table for all concepts from the direct links, excluding links on a cycle."""
    paths = transitive_closure(
        drop_cyclic_links(materialize(get_hierarchy_links(source))), longest=True
    )
    self_pairs = source.distinct_concepts.selectExpr(
        "concept_id AS src", "concept_id AS dst", "0 AS min_levels", "0 AS max_levels"
    )
    return paths.unionByName(self_pairs).toDF(*SCHEMAS["concept_ancestor"].names)


def find_closure_drift(source: Source) -> DataFrame:
    """Find pairs of standard or classification concepts whose supplied distance differs from the computed one."""
    computed = transitive_closure(
        materialize(get_hierarchy_links(source))
    ).withColumnRenamed("min_levels", "computed")
    supplied = source.concept_ancestor.selectExpr(
        "ancestor_concept_id AS src",
        "descendant_concept_id AS dst",
        "min_levels_of_separation AS supplied",
    )
    pairs = union_all([computed, supplied.where("src <> dst")]).groupBy("src", "dst")
    pairs = pairs.agg(
        F.min("computed").alias("computed_levels"),
        F.min("supplied").alias("supplied_levels"),
    )
    eligible_concepts = source.concept.where(
        F.col("standard_concept").isin(STANDARD, CLASSIFICATION)
    )
    return filter_by_known_concepts(
        pairs.where("computed_levels IS DISTINCT FROM supplied_levels"),
        eligible_concepts,
    ).selectExpr(
        "src AS ancestor_id",
        "dst AS descendant_id",
        "computed_levels",
        "supplied_levels",
        """CASE WHEN supplied_levels IS NULL THEN 'not_supplied'
                WHEN computed_levels IS NULL THEN 'no_path' ELSE 'levels' END AS difference""",
    )
