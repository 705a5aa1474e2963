"""Iterative graph algorithms over the relationship graph."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import components, traversal
from termweave.operators.combining import skew_join
from termweave.operators.communities import detect_communities
from termweave.operators.graph import graph_view
from termweave.operators.links import get_concept_links
from termweave.operators.pagerank import pagerank
from termweave.operators.patterns import Step, match_chain
from termweave.operators.profiles import SAMPLE_CONCEPT_ID
from termweave.queries import sql
from termweave.schemas import KIND_OF, RESOLVES_TO, SUPERSEDED_BY, InputError
from termweave.sources.parquet import read_source


def replacement_chains(
    spark: SparkSession, folder: str, link_type: str = SUPERSEDED_BY
) -> DataFrame:
    """Resolve each retired concept to its current replacement by following its replacement chain."""
    return traversal.replacement_chains(read_source(spark, folder), link_type)


REPLACEMENT_CHAINS_SQL = f"""
WITH RECURSIVE {sql.VALID_LINKS},
retired AS (SELECT DISTINCT concept_id FROM concept WHERE invalid_reason IS NOT NULL),
successors AS (
    SELECT src, min(dst) AS dst FROM valid_links
    WHERE relationship_id = 'Superseded by' AND src IN (FROM retired) GROUP BY src),
walks AS (
    SELECT concept_id, concept_id AS final_id, [concept_id] AS trail FROM retired
    UNION ALL SELECT concept_id, dst, list_append(trail, dst) FROM walks JOIN successors ON src = final_id
    WHERE NOT list_contains(trail, dst))
SELECT concept_id,
       CASE WHEN final_id IS NULL THEN 'cycle' WHEN final_id IN (FROM retired) THEN 'dead_end' ELSE 'resolved' END
           AS status,
       final_id, (len(trail) - 1)::INT AS hops
FROM retired LEFT JOIN (FROM walks ANTI JOIN successors ON src = final_id) USING (concept_id)
"""


def mapping_components(
    spark: SparkSession,
    folder: str,
    link_types: tuple[str, ...] = (RESOLVES_TO, SUPERSEDED_BY),
) -> DataFrame:
    """Group equivalent concepts into connected components over mapping and replacement links."""
    return components.find_mapping_components(read_source(spark, folder), link_types)


MAPPING_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.CONCEPTS}, {sql.VALID_LINKS},
joins AS (
    SELECT unnest([src, dst]) AS one, unnest([dst, src]) AS other FROM valid_links
    WHERE relationship_id IN ('Resolves to', 'Superseded by') AND src <> 0 AND dst <> 0),
smallest(concept_id, component_id) USING KEY (concept_id) AS (
    SELECT concept_id, concept_id FROM concepts
    UNION ALL
    SELECT other, min(smallest.component_id) FROM smallest JOIN joins ON one = smallest.concept_id
    JOIN recurring.smallest held ON held.concept_id = other AND held.component_id > smallest.component_id
    GROUP BY other)
SELECT concept_id, component_id, count(*) OVER component AS component_size,
       count(*) FILTER (standard_concept = 'S') OVER component AS standard_count
FROM concepts JOIN smallest USING (concept_id) WINDOW component AS (PARTITION BY component_id)
"""


def nearest_standard_concept(
    spark: SparkSession,
    folder: str,
    link_types: tuple[str, ...] = (RESOLVES_TO, SUPERSEDED_BY, KIND_OF),
) -> DataFrame:
    """Find the nearest standard concept for all other concepts, following mapping, replacement and parent links."""
    return traversal.find_nearest_standard_concepts(
        read_source(spark, folder), link_types
    )


NEAREST_STANDARD_CONCEPT_SQL = f"""
WITH RECURSIVE {sql.CONCEPTS}, {sql.VALID_LINKS},
reached(concept_id, standard_id, hops) USING KEY (concept_id) AS (
    SELECT concept_id, concept_id, 0 FROM concepts WHERE standard_concept = 'S' AND invalid_reason IS NULL
    UNION ALL
    SELECT src, min(reached.standard_id), min(reached.hops) + 1
    FROM reached JOIN valid_links ON dst = reached.concept_id ANTI JOIN recurring.reached seen ON seen.concept_id = src
    WHERE relationship_id IN ('Resolves to', 'Superseded by', 'Kind of') GROUP BY src)
SELECT concept_id, standard_id, hops FROM concepts LEFT JOIN reached USING (concept_id) WHERE hops IS DISTINCT FROM 0
"""


def hops_from_concept(
    spark: SparkSession, folder: str, concept_id: int = SAMPLE_CONCEPT_ID
) -> DataFrame:
    """Find the shortest path from one concept to every concept reachable over valid relationships."""
    return traversal.find_shortest_paths_from(read_source(spark, folder), concept_id)


HOPS_FROM_CONCEPT_SQL = f"""
WITH RECURSIVE {sql.CONCEPTS}, {sql.VALID_LINKS},
reached(concept_id, hops, previous_id) USING KEY (concept_id) AS (
    SELECT concept_id, 0, NULL::BIGINT FROM concepts WHERE concept_id = {SAMPLE_CONCEPT_ID}
    UNION ALL
    SELECT dst, min(reached.hops) + 1, min(src)
    FROM reached JOIN valid_links ON src = reached.concept_id ANTI JOIN recurring.reached seen ON seen.concept_id = dst
    GROUP BY dst)
FROM reached
"""


def graph_pattern_match(
    spark: SparkSession,
    folder: str,
    labels: Sequence[str] = ("Remedy:Standard", "Ailment", "Standard", "BodySite"),
    names: Sequence[str] = ("may ease", "has ancestor", "Has site"),
    directions: Sequence[str] = ("out", "in", "out"),
) -> DataFrame:
    """Match a path pattern and return its concept IDs (`a_id`, `b_id`, ...), endpoint names and `path_count`.

    `labels` has one entry per node, with multiple labels separated by ':'. `names` and `directions` have one per edge.
    The default pattern goes from remedies to the ailments they ease, then to their descendants, then to body sites.
    """
    if not len(labels) - 1 == len(names) == len(directions) or not set(directions) <= {
        "out",
        "in",
    }:
        raise InputError(
            "A chain needs a name and a direction, 'out' or 'in', between each two entries of labels"
        )
    graph = graph_view(read_source(spark, folder), check_ends=False)
    start_labels, *step_labels = (
        [label for label in entry.split(":") if label] for entry in labels
    )
    steps = [
        Step(name, required, direction == "in")
        for name, required, direction in zip(names, step_labels, directions)
    ]
    aliases = [ascii_lowercase[i % 26] * (i // 26 + 1) for i in range(len(labels))]
    paths_df = match_chain(graph, start_labels, steps).toDF(
        *(f"{alias}_id" for alias in aliases), "path_count"
    )
    for endpoint in dict.fromkeys([aliases[0], aliases[-1]]):
        names_df = graph.concept_nodes.selectExpr(
            f"concept_id AS {endpoint}_id", f"name AS {endpoint}_name"
        )
        paths_df = skew_join(paths_df, names_df, f"{endpoint}_id")
    return paths_df.select(
        *(name for name in paths_df.columns if name != "path_count"), "path_count"
    )


GRAPH_PATTERN_MATCH_SQL = f"""
WITH {sql.GRAPH},
labelled AS (SELECT concept_id, name, string_split(labels, ':') AS labels FROM nodes WHERE kind = 'Concept')
SELECT a.concept_id AS a_id, b.concept_id AS b_id, c.concept_id AS c_id, d.concept_id AS d_id,
       a.name AS a_name, d.name AS d_name, count(*) AS path_count
FROM concept_edges eases
JOIN concept_edges below ON below.dst = eases.dst
JOIN concept_edges site ON site.src = below.src
JOIN labelled a ON a.concept_id = eases.src AND list_has_all(a.labels, ['Remedy', 'Standard'])
JOIN labelled b ON b.concept_id = eases.dst AND list_contains(b.labels, 'Ailment')
JOIN labelled c ON c.concept_id = site.src AND list_contains(c.labels, 'Standard')
JOIN labelled d ON d.concept_id = site.dst AND list_contains(d.labels, 'BodySite')
WHERE eases.rel_type = 'MAY_EASE' AND below.rel_type = 'HAS_ANCESTOR' AND site.rel_type = 'HAS_SITE'
GROUP BY ALL
"""


def concept_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each concept's PageRank score over valid relationships, using 20 iterations."""
    source = read_source(spark, folder)
    return pagerank(source.concept, get_concept_links(source))


CONCEPT_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.CONCEPTS}, {sql.VALID_LINKS},
shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM (SELECT DISTINCT src, dst FROM valid_links WHERE src <> dst)),
ranks AS (
    SELECT concept_id, 1 / count(*) OVER () AS score, concept_id NOT IN (SELECT src FROM shares) AS sink, 0 AS step
    FROM concepts
    UNION ALL
    SELECT concept_id, (0.15 + 0.85 * sum(if(sink, score, 0)) OVER ()) / count(*) OVER () + 0.85 * coalesce(inflow, 0),
           sink, step + 1
    FROM ranks
    LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM ranks JOIN shares ON src = concept_id GROUP BY dst)
        ON dst = concept_id
    WHERE step < 20)
SELECT concept_id, score FROM ranks WHERE step = 20
"""


def concept_communities(
    spark: SparkSession,
    folder: str,
    ignored_types: Sequence[str] = ("In module", "Module of"),
) -> DataFrame:
    """Detect communities of densely linked concepts. Metadata links are ignored because they connect everything."""
    source = read_source(spark, folder)
    filtered_df = source.concept_relationship.where(
        ~F.col("relationship_id").isin(*ignored_types)
    )
    return detect_communities(
        source.concept,
        get_concept_links(source.replace(concept_relationship=filtered_df)),
    )
