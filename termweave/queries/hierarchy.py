"""Concept hierarchy queries over the source ancestor table and the transitive closure of the direct links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.model import Source
from termweave.operators import closure, components, hierarchy, traversal
from termweave.operators.links import (
    get_concept_links,
    get_hierarchy_links,
    to_undirected,
)
from termweave.plans.derive import rebuild_ancestors
from termweave.queries import sql
from termweave.runtime.scratch import scratch_path
from termweave.sources.parquet import read_source

_ANCESTRY_CTE = f"""
listed AS (
    SELECT descendant_concept_id AS concept_id, ancestor_concept_id AS ancestor_id,
           min(min_levels_of_separation) AS distance, max(max_levels_of_separation) AS longest
    FROM concept_ancestor
    WHERE ancestor_concept_id <> descendant_concept_id
      AND {sql.known("ancestor_concept_id", "descendant_concept_id")}
    GROUP BY ALL),
ancestry AS (
    SELECT concept_id, ancestor_id, distance FROM listed UNION SELECT concept_id, concept_id, 0 FROM concept)"""

_COMMON_ANCESTORS_CTE = f"""{sql.VALID_LINKS}, {_ANCESTRY_CTE},
pairs AS (
    SELECT DISTINCT least(src, dst) AS concept_a, greatest(src, dst) AS concept_b FROM valid_links
    WHERE relationship_id = 'Akin to' AND src <> dst),
common AS (
    SELECT concept_a, concept_b, a.ancestor_id, a.distance::BIGINT + b.distance AS distance
    FROM pairs JOIN ancestry a ON a.concept_id = concept_a
    JOIN ancestry b ON b.concept_id = concept_b AND b.ancestor_id = a.ancestor_id)"""

_LINKS_CTE = f"""{sql.VALID_LINKS}, links AS (
    SELECT DISTINCT src, dst FROM valid_links JOIN relationship_type USING (relationship_id)
    WHERE defines_ancestry = 'Y')"""

_REACHABILITY_CTE = "reach AS (FROM links UNION SELECT reach.src, links.dst FROM reach JOIN links ON links.src = reach.dst)"


def _get_related_pairs(source: Source, link_type: str) -> DataFrame:
    return to_undirected(get_concept_links(source, link_type)).toDF(
        "concept_a", "concept_b"
    )


def hierarchy_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each concept's ancestor and descendant counts, depth, height and role in the source hierarchy."""
    return hierarchy.compute_hierarchy_metrics(read_source(spark, folder))


HIERARCHY_METRICS_SQL = f"""
WITH {sql.CONCEPTS}, {_ANCESTRY_CTE}
SELECT concept_id, coalesce(above, 0) AS ancestor_count, coalesce(below, 0) AS descendant_count,
       coalesce(up, 0) AS depth, coalesce(down, 0) AS height,
       CASE WHEN above > 0 AND below > 0 THEN 'inner' WHEN above > 0 THEN 'leaf' WHEN below > 0 THEN 'root'
            ELSE 'isolated' END AS node_role
FROM concepts
LEFT JOIN (SELECT concept_id, count(*) AS above, max(longest) AS up FROM listed GROUP BY ALL) USING (concept_id)
LEFT JOIN (SELECT ancestor_id, count(*) AS below, max(longest) AS down FROM listed GROUP BY ALL)
    ON ancestor_id = concept_id
"""


def lookup_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lookup counts through the hierarchy without double counting when a concept has multiple parents."""
    source = read_source(spark, folder)
    return hierarchy.roll_up_lookups(source.concept_lookup, source)


LOOKUP_ROLLUP_SQL = f"""
WITH {_ANCESTRY_CTE}
SELECT ancestor_id AS concept_id, count(*) FILTER (ancestry.concept_id = ancestor_id) AS direct_lookups,
       count(*) AS total_lookups, count(DISTINCT requester) AS requester_count
FROM (SELECT DISTINCT * FROM concept_lookup) JOIN ancestry USING (concept_id) GROUP BY ancestor_id
"""


def lowest_common_ancestor(
    spark: SparkSession, folder: str, link_type: str = "Akin to"
) -> DataFrame:
    """Find the lowest common ancestor of each pair of related concepts and the path length through it."""
    source = read_source(spark, folder)
    return hierarchy.find_lowest_common_ancestors(
        _get_related_pairs(source, link_type), source
    )


LOWEST_COMMON_ANCESTOR_SQL = f"""
WITH {_COMMON_ANCESTORS_CTE}
SELECT concept_a, concept_b, first(ancestor_id ORDER BY distance, ancestor_id) AS ancestor_id,
       min(distance) AS distance, count(ancestor_id) AS common_count
FROM pairs LEFT JOIN common USING (concept_a, concept_b) GROUP BY concept_a, concept_b
"""


def hierarchy_similarity(
    spark: SparkSession, folder: str, link_type: str = "Akin to"
) -> DataFrame:
    """Compute the Lin similarity of related concepts from the information content of their common ancestors."""
    source = read_source(spark, folder)
    return hierarchy.compute_information_similarity(
        _get_related_pairs(source, link_type), source
    )


HIERARCHY_SIMILARITY_SQL = f"""
WITH {sql.CONCEPTS}, {_COMMON_ANCESTORS_CTE},
content AS (SELECT ancestor_id, ln((SELECT count(*) FROM concepts) / count(*)) AS nats FROM ancestry GROUP BY 1),
shared AS (SELECT concept_a, concept_b, max(nats) AS best FROM common JOIN content USING (ancestor_id) GROUP BY ALL)
SELECT concept_a, concept_b, coalesce(best, 0) AS shared_information,
       if(a.nats + b.nats = 0, 0, 2 * shared_information / (a.nats + b.nats)) AS similarity
FROM pairs LEFT JOIN shared USING (concept_a, concept_b)
JOIN content a ON a.ancestor_id = concept_a JOIN content b ON b.ancestor_id = concept_b
"""


def hierarchy_transitivity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ancestors that a one-hop query misses because the source ancestor table is not transitively closed."""
    return hierarchy.find_transitivity_gaps(read_source(spark, folder).concept_ancestor)


HIERARCHY_TRANSITIVITY_GAPS_SQL = """
WITH listed AS (
    SELECT DISTINCT descendant_concept_id AS below, ancestor_concept_id AS above, min_levels_of_separation AS levels
    FROM concept_ancestor WHERE above <> below)
SELECT child.below AS descendant_id, parent.above AS ancestor_id, count(DISTINCT child.above) AS parent_count,
       min(child.above) AS first_parent_id
FROM listed child JOIN listed parent ON parent.below = child.above AND child.levels = 1
ANTI JOIN listed direct ON direct.below = child.below AND direct.above = parent.above
WHERE parent.above <> child.below GROUP BY ALL
"""


def inherited_relationships(
    spark: SparkSession, folder: str, link_type: str = "Has site"
) -> DataFrame:
    """Return the link targets (body sites by default) that each concept has directly or inherits from ancestors."""
    return hierarchy.find_inherited_links(read_source(spark, folder), link_type)


INHERITED_RELATIONSHIPS_SQL = f"""
WITH {sql.VALID_LINKS}, {_ANCESTRY_CTE}
SELECT concept_id, dst AS target_id, ancestor_id AS stated_by, distance
FROM ancestry JOIN valid_links ON src = ancestor_id AND relationship_id = 'Has site'
QUALIFY row_number() OVER (PARTITION BY concept_id, dst ORDER BY distance, ancestor_id) = 1
"""


def hierarchy_closure_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ancestor table from the direct links, write it as a source table, and return its rows."""
    ancestors = rebuild_ancestors(
        read_source(spark, folder), scratch_path(spark, "source")
    )
    return ancestors.toDF("ancestor_id", "descendant_id", "min_levels", "max_levels")


HIERARCHY_CLOSURE_REBUILD_SQL = f"""
WITH RECURSIVE {_LINKS_CTE}, {_REACHABILITY_CTE},
acyclic AS (FROM links ANTI JOIN reach ON reach.src = links.dst AND reach.dst = links.src),
paths AS (
    SELECT concept_id AS ancestor_id, concept_id AS descendant_id, 0 AS levels FROM concept
    UNION SELECT ancestor_id, dst, levels + 1 FROM paths JOIN acyclic ON src = descendant_id)
SELECT ancestor_id, descendant_id, min(levels) AS min_levels, max(levels) AS max_levels FROM paths GROUP BY ALL
"""


def hierarchy_closure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find differences between the source ancestor table and the transitive closure of the direct links."""
    return closure.find_closure_drift(read_source(spark, folder))


HIERARCHY_CLOSURE_DRIFT_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
paths(ancestor_id, descendant_id, computed_levels) USING KEY (ancestor_id, descendant_id) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.ancestor_id, dst, paths.computed_levels + 1 FROM paths JOIN links ON src = paths.descendant_id
    ANTI JOIN recurring.paths seen ON seen.ancestor_id = paths.ancestor_id AND seen.descendant_id = dst),
supplied AS (
    SELECT ancestor_concept_id AS ancestor_id, descendant_concept_id AS descendant_id,
           min(min_levels_of_separation) AS supplied_levels
    FROM concept_ancestor GROUP BY ALL),
covered AS (SELECT concept_id FROM concept WHERE standard_concept IN ('S', 'C'))
SELECT *, CASE WHEN supplied_levels IS NULL THEN 'not_supplied' WHEN computed_levels IS NULL THEN 'no_path'
               ELSE 'levels' END AS difference
FROM paths FULL JOIN supplied USING (ancestor_id, descendant_id)
WHERE computed_levels IS DISTINCT FROM supplied_levels AND ancestor_id <> descendant_id
  AND ancestor_id IN (FROM covered) AND descendant_id IN (FROM covered)
"""


def hierarchy_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find concepts that are part of a hierarchy cycle, grouped by strongly connected component."""
    return components.find_cyclic_components(
        get_hierarchy_links(read_source(spark, folder))
    )


HIERARCHY_CYCLES_SQL = f"""
WITH RECURSIVE {_LINKS_CTE}, {_REACHABILITY_CTE}
SELECT down.src AS concept_id, min(down.dst) AS group_id, count(*) AS group_size
FROM reach down JOIN reach up ON up.src = down.dst AND up.dst = down.src GROUP BY down.src
"""


def hierarchy_root_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find one shortest path from a hierarchy root to each concept, for browsing and breadcrumbs."""
    return traversal.find_root_paths(read_source(spark, folder))


HIERARCHY_ROOT_PATHS_SQL = f"""
WITH RECURSIVE {sql.CONCEPTS}, {_LINKS_CTE},
paths(concept_id, root_id, depth, id_path) USING KEY (concept_id) AS (
    SELECT concept_id, concept_id, 0, concept_id::VARCHAR FROM concepts
    WHERE concept_id NOT IN (SELECT dst FROM links WHERE src <> dst)
    UNION ALL
    SELECT dst, arg_min(paths.root_id, src), min(paths.depth) + 1, arg_min(paths.id_path, src) || '/' || dst
    FROM paths JOIN links ON src = paths.concept_id ANTI JOIN recurring.paths seen ON seen.concept_id = dst
    GROUP BY dst)
SELECT concept_id, root_id, depth, id_path FROM concepts LEFT JOIN paths USING (concept_id)
"""
