"""Concept embeddings computed by iterative random projection (FastRP; Chen et al., 2019).

The model is a distributed table with one row per concept, so it never has to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import repartition_full_width, union_all
from termweave.operators.ends import drop_dangling_edges
from termweave.operators.links import (
    symmetrize_links,
    get_listed_parents,
    to_undirected,
    valid_links,
)
from termweave.runtime.scratch import materialize, materialize_counted

# Concepts whose degree exceeds the threshold are hubs. The threshold is raised for graphs that could otherwise have
# too many hubs to broadcast. Neither setting affects the embeddings.
_HUB_DEGREE_THRESHOLD = 500
_MAX_HUBS = 50_000


def _normalize_vectors(
    df: DataFrame, coordinates: list[str], output_col: str, *keep_cols: str
) -> DataFrame:
    """Select `keep_cols` and the L2-normalised array of the `coordinates` expressions as `output_col`."""
    axes = [f"x{axis}" for axis in range(len(coordinates))]
    df = df.selectExpr(
        *keep_cols, *(f"{expr} AS {axis}" for expr, axis in zip(coordinates, axes))
    )
    norm = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)})"
    scaled = df.selectExpr("*", f"coalesce(try_divide(1D, {norm}), 0D) AS scale")
    return scaled.selectExpr(
        *keep_cols,
        f"array({', '.join(f'float({axis} * scale)' for axis in axes)}) AS {output_col}",
    )


def _propagate_states(
    edges: DataFrame, states: DataFrame, hub_threshold: int, coordinates: list[str]
) -> DataFrame:
    """Run one round of message passing and return each concept's new `state` and `previous` state.

    `coordinates` are SQL expressions that extract the vector components from a state. States are weighted by the
    inverse square root of `degree` so that hubs don't make all vectors alike. Hub states are broadcast, and only
    hub sums are partially aggregated before the shuffle, so a task only ever holds sums for the hubs or for its
    own partition of concepts.
    """
    nodes = repartition_full_width(states.where("concept_id IS NOT NULL"), "concept_id")
    hubs = states.where(F.col("degree") > hub_threshold).toDF(
        "dst", "hub_degree", "hub_state"
    )
    weight = F.pow("degree", -0.5)

    def gather_messages(edge_subset: DataFrame) -> DataFrame:
        non_hub_edges = repartition_full_width(
            edge_subset.where("hub_dst IS NULL").select("src", "dst"), "dst"
        )
        joined = non_hub_edges.join(
            nodes.withColumnRenamed("concept_id", "dst").hint("merge"), "dst"
        ).drop("dst")
        return union_all([joined, edge_subset.where("hub_dst").select("src", "dst")])

    def sum_messages(messages: DataFrame, output_col: str) -> DataFrame:
        messages = messages.join(F.broadcast(hubs), "dst", "left")
        messages = messages.withColumns(
            {
                column: F.coalesce(column, f"hub_{column}")
                for column in ("degree", "state")
            }
        )
        sums = F.array(*(F.expr(f"sum(pull * {expr})") for expr in coordinates)).alias(
            output_col
        )
        return (
            messages.withColumn("pull", weight)
            .groupBy("src")
            .agg(sums)
            .withColumnRenamed("src", "concept_id")
        )

    non_hub_sums = sum_messages(
        repartition_full_width(gather_messages(edges.where("hub_src IS NULL")), "src"),
        "sums",
    )
    hub_sums = sum_messages(gather_messages(edges.where("hub_src")), "hub_sums")
    df = nodes.join(non_hub_sums.hint("merge"), "concept_id", "left").join(
        hub_sums.hint("merge"), "concept_id", "left"
    )
    df = df.withColumns(
        {
            "sums": F.coalesce("sums", "hub_sums"),
            "pull": weight,
            "previous": F.col("state"),
        }
    )
    totals = [
        f"coalesce(sums[{axis}], 0D) + pull * {expr}"
        for axis, expr in enumerate(coordinates)
    ]
    return _normalize_vectors(df, totals, "state", "concept_id", "degree", "previous")


def embed_concepts(
    source: Source, dimensions: int = 32, hops: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `embedding` per `concept_id`. Concepts with similar neighbourhoods have a high dot product.

    Each concept is initialised with a random sign vector. Every hop replaces it with a weighted sum of its own and
    its neighbours' vectors, down-weighting hubs. The embedding is the normalised sum of the vectors after each hop.
    Concepts are neighbours if they share a valid link or are listed as parent and child.
    """
    if dimensions < 1 or hops < 1:
        raise ValueError("An embedding needs at least one dimension and one hop")
    pairs = union_all(
        [
            valid_links(source.concept_relationship),
            get_listed_parents(source.concept_ancestor),
        ]
    )
    pairs, pair_count = materialize_counted(
        to_undirected(drop_dangling_edges(pairs, source.concept))
    )
    edges = symmetrize_links(pairs)
    hub_threshold = max(_HUB_DEGREE_THRESHOLD, 2 * pair_count // _MAX_HUBS)
    endpoints = union_all(
        [
            edges.selectExpr("src AS concept_id"),
            source.distinct_concepts.select("concept_id"),
        ]
    )
    degrees = materialize(
        endpoints.groupBy("concept_id").agg(F.count("*").alias("degree"))
    )
    hubs = degrees.where(F.col("degree") > hub_threshold)
    for side in ("src", "dst"):
        edges = edges.join(
            F.broadcast(
                hubs.selectExpr(f"concept_id AS {side}", f"true AS hub_{side}")
            ),
            side,
            "left",
        )

    # The initial state is just the concept id; the first hop hashes it to derive the random sign vector.
    signs = [
        f"(getbit(xxhash64({seed}, {axis // 64}, state), {axis % 64}) * 2 - 1)"
        for axis in range(dimensions)
    ]
    latest = _propagate_states(
        edges, degrees.withColumn("state", F.col("concept_id")), hub_threshold, signs
    )
    history = []
    for _ in range(hops - 1):
        history.append(materialize(latest.drop("previous")))
        latest = _propagate_states(
            edges,
            history[-1],
            hub_threshold,
            [f"state[{axis}]" for axis in range(dimensions)],
        )
    vector_cols = ["state", "previous"][:hops]
    for hop, states in enumerate(history[:-1]):
        vector_cols.append(f"state_{hop}")
        latest = latest.join(
            states.selectExpr("concept_id", f"state AS state_{hop}").hint("merge"),
            "concept_id",
        )
    totals = [
        " + ".join(f"double({column}[{axis}])" for column in vector_cols)
        for axis in range(dimensions)
    ]
    # Materialise to block predicate pushdown: a filter pushed through both normalisations grows as O(dimensions^4).
    return materialize(_normalize_vectors(latest, totals, "embedding", "concept_id"))


def find_most_similar(embeddings: DataFrame, concept_id: int, k: int = 10) -> DataFrame:
    """Return the `k` nearest neighbours of a concept in embedding space, with their cosine `similarity`."""
    query_vector = (
        embeddings.where(F.col("concept_id") == concept_id).select("embedding").scalar()
    )
    candidates = embeddings.where(F.col("concept_id") != concept_id).withColumn(
        "probe", query_vector
    )
    dot_product = F.expr(
        "aggregate(zip_with(embedding, probe, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )
    scored = candidates.select("concept_id", dot_product.alias("similarity"))
    return scored.dropna().orderBy(F.desc("similarity"), "concept_id").limit(k)
