"""Counts that describe a graph and its vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import format_labels, node_label
from termweave.model import Graph
from termweave.operators.combining import node_join, union_all, union_with_table_name
from termweave.operators.grouping import top_k_per_group
from termweave.runtime.scratch import materialize
from termweave.runtime.session import use_small_partitions

_EDGE_FAMILIES = ("semantic", "ancestor")
_DIRECTIONS = ("in", "out")


def count_total_nodes(graph: Graph) -> DataFrame:
    """One row with the `node_count` of the whole graph."""
    return graph.vertices().selectExpr("count(*) AS node_count")


def count_nodes_by_label_combination(graph: Graph) -> DataFrame:
    """The `node_count` per combination of `labels`. Nodes without a label are skipped."""
    labelled = graph.vertices().select(format_labels().alias("labels"))
    return (
        labelled.groupBy("labels")
        .agg(F.count_if(F.col("labels") != "").alias("node_count"))
        .where("node_count > 0")
    )


def count_nodes_by_label(graph: Graph) -> DataFrame:
    """The `node_count` per single `label`, beside the graph's `total_nodes`."""
    counts = (
        graph.vertices()
        .select(F.explode_outer("labels").alias("label"))
        .groupBy("label")
    )
    counts = counts.agg(F.count("label").alias("node_count")).where("node_count > 0")
    return counts.withColumn("total_nodes", count_total_nodes(graph).scalar())


def count_edges_by_type(graph: Graph) -> DataFrame:
    """The `edge_count` per `rel_type`, over all four families."""
    return graph.edges().groupBy("rel_type").agg(F.count("*").alias("edge_count"))


def summarize_schema(graph: Graph) -> DataFrame:
    """Which domain labels the semantic edges join, with the numbers of edges and of distinct ends."""
    labels = materialize(
        graph.concept_nodes.select("concept_id", node_label("domain_id").alias("label"))
    )
    edges = graph.semantic_edges.select("src", "dst", "rel_type")
    edges = materialize(node_join(edges, labels.toDF("src", "src_label"), "src"))
    edges = node_join(edges, labels.toDF("dst", "dst_label"), "dst")
    return edges.groupBy("src_label", "rel_type", "dst_label").agg(
        F.count("*").alias("edge_count"),
        F.count_distinct("src").alias("source_count"),
        F.count_distinct("dst").alias("target_count"),
    )


def degrees(graph: Graph) -> DataFrame:
    """Every concept's `semantic_in`, `semantic_out`, `ancestor_in` and `ancestor_out`, from one aggregation."""
    edges = union_with_table_name(
        {
            family: graph[f"{family}_edges"].select("src", "dst")
            for family in _EDGE_FAMILIES
        },
        "family",
    )
    ends = edges.selectExpr(
        "family", "stack(2, src, 'out', dst, 'in') AS (concept_id, direction)"
    )
    counts = [
        F.expr(
            f"count_if(family = '{family}' AND direction = '{direction}') AS {family}_{direction}"
        )
        for family in _EDGE_FAMILIES
        for direction in _DIRECTIONS
    ]
    return (
        union_all([ends, graph.concept_nodes.select("concept_id")])
        .groupBy("concept_id")
        .agg(*counts)
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """The `concept_count` per `family`, `direction` and `degree`, degree 0 included."""
    cases = [
        f"'{family}', '{direction}', {family}_{direction}"
        for family in _EDGE_FAMILIES
        for direction in _DIRECTIONS
    ]
    listed = degrees(graph).selectExpr(
        f"stack({len(cases)}, {', '.join(cases)}) AS (family, direction, degree)"
    )
    return listed.groupBy("family", "direction", "degree").agg(
        F.count("*").alias("concept_count")
    )


def top_hubs(graph: Graph, k: int = 10) -> DataFrame:
    """The `k` concepts with the most edges in each domain; ties go to the smaller id. Runs the ranking as a job."""
    totals = degrees(graph).selectExpr(
        "concept_id",
        "semantic_in + ancestor_in AS in_degree",
        "semantic_out + ancestor_out AS out_degree",
    )
    concepts = graph.concept_nodes.select("concept_id", "domain_id", "name").join(
        totals, "concept_id"
    )
    hubs = top_k_per_group(
        concepts,
        ["domain_id"],
        [F.expr("in_degree + out_degree").desc(), "concept_id"],
        k,
    )
    with use_small_partitions(hubs.sparkSession):
        return materialize(
            hubs.select(
                "domain_id", "place", "concept_id", "name", "in_degree", "out_degree"
            )
        )


def vocabulary_growth(
    concepts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Per vocabulary and year, how many concepts `started`, `ended` and were `carried_over` into the next."""
    if last_year < first_year:
        raise ValueError(
            f"The years {first_year} to {last_year} are in the wrong order"
        )
    lifespans = (
        concepts.where("valid_end_date >= valid_start_date")
        .groupBy(
            "vocabulary_id",
            F.year("valid_start_date").alias("born"),
            F.year("valid_end_date").alias("gone"),
        )
        .count()
    )
    yearly = lifespans.withColumn(
        "calendar_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    )
    return yearly.groupBy("vocabulary_id", "calendar_year").agg(
        F.expr("sum(IF(born = calendar_year, count, 0)) AS started"),
        F.expr("sum(IF(gone = calendar_year, count, 0)) AS ended"),
        F.expr(
            "sum(IF(born <= calendar_year AND gone > calendar_year, count, 0)) AS carried_over"
        ),
    )


def stratified_sample(
    concepts: DataFrame, strata: list[str], size: int, seed: int
) -> DataFrame:
    """`size` concepts from each stratum, or all of a smaller one, with the `stratum_size`.

    Concepts are drawn in the order of a seeded hash of their id, so row order and partitioning don't matter.
    """
    drawn = top_k_per_group(
        concepts, strata, [F.xxhash64(F.lit(seed), "concept_id")], size
    ).drop("place")
    return drawn.join(
        concepts.groupBy(*strata).agg(F.count("*").alias("stratum_size")), strata
    )
