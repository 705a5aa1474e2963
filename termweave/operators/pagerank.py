"""PageRank by power iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.combining import skew_join, union_all
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize_counted,
    materialize_with_metrics,
)
from termweave.runtime.session import get_shuffle_partitions

# Number of salt values per node, chosen to limit each adjacency list to roughly 4,096 entries.
_NUM_SALTS_SQL = "ceil(degree / 4096)"

_MIN_LINKS_PER_TASK = 50_000


def _build_adjacency_lists(
    links: DataFrame, degrees: DataFrame, link_count: int
) -> DataFrame:
    """Collect link targets (`ends`) per `concept_id` and `salt`, partitioned and sorted for a join on those keys."""
    salted_links = skew_join(links, degrees, {"src": "concept_id"})
    salted_links = salted_links.selectExpr(
        "src AS concept_id", f"pmod(xxhash64(dst), {_NUM_SALTS_SQL}) AS salt", "dst"
    )
    num_partitions = min(
        link_count // _MIN_LINKS_PER_TASK + 1,
        get_shuffle_partitions(links.sparkSession),
    )
    grouped_links = salted_links.repartition(
        num_partitions, "concept_id", "salt"
    ).groupBy("concept_id", "salt")
    return grouped_links.agg(F.collect_list("dst").alias("ends")).sortWithinPartitions(
        "concept_id", "salt"
    )


def pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `concept_id`. Scores sum to 1.

    Links are deduplicated and self-loops are ignored. A sink (a node with no outgoing links) distributes its score
    evenly across all nodes. Both endpoints of every link must exist in `nodes`. Links are partitioned once up
    front; each iteration shuffles only scores.
    """
    links, link_count = materialize_counted(
        links.where("src <> dst").select("src", "dst").distinct()
    )
    links_and_nodes = union_all(
        [links.selectExpr("src AS concept_id", "dst"), nodes.select("concept_id")]
    )
    degrees, totals = materialize_with_metrics(
        links_and_nodes.groupBy("concept_id").agg(F.count("dst").alias("degree")),
        nodes=F.count("*"),
        sinks=F.count_if(F.col("degree") == 0),
    )
    node_count = max(totals["nodes"], 1)
    adjacency_lists = _build_adjacency_lists(links, degrees, link_count).persist()
    # Each score is a base score shared by all nodes plus the node's own damped inflow.
    base_score = 1 / node_count
    state = degrees.withColumn("inflow", F.lit(0.0))
    sink_inflow = 0.0
    try:
        for _ in range(iterations):
            contributions = state.where("degree > 0").selectExpr(
                "concept_id",
                f"explode(sequence(0, {_NUM_SALTS_SQL} - 1)) AS salt",
                f"{damping}D * ({base_score}D + inflow) / degree AS inflow",
            )
            messages = adjacency_lists.join(
                contributions.hint("merge"), ["concept_id", "salt"]
            )
            messages = messages.selectExpr("explode(ends) AS concept_id", "inflow")
            messages_by_node = union_all([messages, degrees]).groupBy("concept_id")
            previous_state, base_score = (
                state,
                (1 - damping + damping * (base_score * totals["sinks"] + sink_inflow))
                / node_count,
            )
            state, metrics = materialize_with_metrics(
                messages_by_node.agg(
                    F.expr("max(degree) AS degree"),
                    F.expr("coalesce(sum(inflow), 0D) AS inflow"),
                ),
                sink_inflow=F.expr("coalesce(sum(IF(degree = 0, inflow, 0D)), 0D)"),
            )
            sink_inflow = metrics["sink_inflow"]
            drop_scratch_tables(previous_state)
    finally:
        adjacency_lists.unpersist()
    return state.select("concept_id", (base_score + F.col("inflow")).alias("score"))
