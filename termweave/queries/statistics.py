"""Exact and approximate statistics on graph size and structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import sketches, statistics
from termweave.operators.combining import union_with_table_name
from termweave.operators.graph import graph_view
from termweave.operators.links import get_concept_links
from termweave.queries import sql
from termweave.sources.parquet import read_source


def node_counts_by_label_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Count nodes per label combination, sorted by descending count."""
    counts = statistics.count_nodes_by_label_combination(
        graph_view(read_source(spark, folder))
    )
    return counts.orderBy(F.desc("node_count"), "labels")


NODE_COUNTS_BY_LABEL_COMBINATION_SQL = f"""
WITH {sql.GRAPH} SELECT labels, count(*) AS node_count FROM nodes GROUP BY labels ORDER BY node_count DESC, labels
"""


def node_counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count nodes per individual label, including the total node count on each row."""
    return statistics.count_nodes_by_label(
        graph_view(read_source(spark, folder))
    ).orderBy("label")


NODE_COUNTS_BY_LABEL_SQL = f"""
WITH {sql.GRAPH}
SELECT label, count(*) AS node_count, (SELECT count(*) FROM nodes) AS total_nodes
FROM (SELECT unnest(string_split(labels, ':')) AS label FROM nodes) GROUP BY label ORDER BY label
"""


def node_count_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total node count."""
    return statistics.count_total_nodes(graph_view(read_source(spark, folder)))


NODE_COUNT_TOTAL_SQL = f"WITH {sql.GRAPH} SELECT count(*) AS node_count FROM nodes"


def relationship_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count edges by type across all four edge families."""
    return statistics.count_edges_by_type(
        graph_view(read_source(spark, folder))
    ).orderBy("rel_type")


RELATIONSHIP_COUNTS_BY_TYPE_SQL = f"""
WITH {sql.GRAPH} SELECT rel_type, count(*) AS edge_count FROM edges GROUP BY rel_type ORDER BY rel_type
"""


def graph_schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count semantic edges by source domain label, edge type and destination domain label."""
    return statistics.summarize_schema(
        graph_view(read_source(spark, folder), check_ends=False)
    )


GRAPH_SCHEMA_SUMMARY_SQL = f"""
WITH {sql.GRAPH}, labelled AS (SELECT concept_id, {sql.label("domain_id")} AS label FROM concepts)
SELECT a.label AS src_label, rel_type, b.label AS dst_label, count(*) AS edge_count,
       count(DISTINCT src) AS source_count, count(DISTINCT dst) AS target_count
FROM concept_edges JOIN labelled a ON a.concept_id = src JOIN labelled b ON b.concept_id = dst
WHERE family = 'semantic' GROUP BY ALL
"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of concepts per edge family."""
    return statistics.degree_distribution(graph_view(read_source(spark, folder)))


_DEGREES_CTE = "degrees AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT concept_id, '{family}' AS family, '{direction}' AS direction, count({endpoint}) AS degree
            FROM concepts LEFT JOIN concept_edges ON {endpoint} = concept_id AND concept_edges.family = '{family}'
            GROUP BY concept_id"""
        for family in ("semantic", "ancestor")
        for direction, endpoint in (("out", "src"), ("in", "dst"))
    )
)
DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.GRAPH}, {_DEGREES_CTE} SELECT family, direction, degree, count(*) AS concept_count FROM degrees GROUP BY ALL
"""


def top_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-degree concepts per domain; these hubs slow down traversals."""
    return statistics.top_hubs(graph_view(read_source(spark, folder)))


TOP_HUBS_SQL = f"""
WITH {sql.GRAPH}, {_DEGREES_CTE}, totals AS (
    SELECT concept_id, (sum(degree) FILTER (direction = 'in'))::BIGINT AS in_degree,
           (sum(degree) FILTER (direction = 'out'))::BIGINT AS out_degree
    FROM degrees GROUP BY concept_id)
SELECT domain_id,
       (row_number() OVER (PARTITION BY domain_id ORDER BY in_degree + out_degree DESC, concept_id))::INT AS place,
       concept_id, concept_name AS name, in_degree, out_degree
FROM concepts JOIN totals USING (concept_id) QUALIFY place <= 10
"""


def vocabulary_growth(
    spark: SparkSession, folder: str, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Count the concepts that became valid, expired or remained valid at year end, per vocabulary and year."""
    return statistics.vocabulary_growth(
        read_source(spark, folder).distinct_concepts, first_year, last_year
    )


VOCABULARY_GROWTH_SQL = f"""
WITH {sql.CONCEPTS}
SELECT vocabulary_id, y::INT AS calendar_year, count(*) FILTER (year(valid_start_date) = y) AS started,
       count(*) FILTER (year(valid_end_date) = y) AS ended,
       count(*) FILTER (year(valid_start_date) <= y AND year(valid_end_date) > y) AS carried_over
FROM (SELECT *, unnest(range(2000, 2026)) AS y FROM concepts WHERE valid_end_date >= valid_start_date)
GROUP BY vocabulary_id, y
"""


def validation_sample(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of concepts for post-load spot checks, stratified by vocabulary and domain."""
    strata = ["vocabulary_id", "domain_id"]
    concepts = (
        read_source(spark, folder)
        .concept.selectExpr("concept_id", *strata, "concept_name AS name")
        .distinct()
    )
    return statistics.stratified_sample(concepts, strata, size, seed).select(
        *concepts.columns, "stratum_size"
    )


def approx_edge_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct sources, destinations and endpoint pairs to load per edge type."""
    return sketches.estimate_edge_cardinalities(
        read_source(spark, folder).concept_relationship
    )


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of out-degree per vocabulary, for sizing traversals."""
    return sketches.estimate_degree_quantiles(read_source(spark, folder))


def approx_heavy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: target ids referenced by at least 0.5% of the relationship or ancestor rows."""
    source = read_source(spark, folder)
    heavy_hitters_by_family = {
        "semantic": sketches.find_heavy_hitters(
            source.concept_relationship, "concept_id_2"
        ),
        "ancestor": sketches.find_heavy_hitters(
            source.concept_ancestor, "ancestor_concept_id"
        ),
    }
    return union_with_table_name(heavy_hitters_by_family, "family")


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of concepts reachable from each concept within two hops over valid links."""
    source = read_source(spark, folder)
    return sketches.estimate_two_hop_reach(source.concept, get_concept_links(source))
