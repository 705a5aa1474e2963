"""Predict which listed relationship type links a pair of concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.learning.splits import with_split
from termweave.model import Source
from termweave.operators.combining import listing_join, skew_join
from termweave.runtime.scratch import materialize
from termweave.schemas import LINK_KEY

# Features of each link endpoint, ordered from coarse to fine. Each level also includes all previous levels.
_CONCEPT_FEATURES = (
    "coalesce(standard_concept, '-'), invalid_reason IS NULL",
    "concept_class_id",
    "vocabulary_id",
    "domain_id",
)

_CONTEXT_KEYS = ["level", "context"]

# Number of training links at which a context reaches half of its maximum weight.
_SMOOTHING_COUNT = 4

# Weight of a context relative to the next coarser level.
_REFINEMENT_WEIGHT = 2


def _build_link_contexts(source: Source) -> DataFrame:
    """Return the distinct links between concepts with `contexts`: hashes of increasingly specific endpoint features."""
    profiles = [
        f"xxhash64({', '.join(_CONCEPT_FEATURES[: level + 1])})"
        for level in range(len(_CONCEPT_FEATURES))
    ]
    concept_features = source.concept.selectExpr(
        "concept_id", "length(concept_name)", *profiles
    ).distinct()
    links = source.concept_relationship.select(*LINK_KEY).distinct()
    for side in (1, 2):
        columns = [
            "concept_id",
            f"length_{side}",
            *(f"profile_{side}_{level}" for level in range(len(_CONCEPT_FEATURES))),
        ]
        links = skew_join(
            links, concept_features.toDF(*columns), {f"concept_id_{side}": "concept_id"}
        )
    # Broader concepts tend to be older (smaller ids) and to have shorter names, which helps predict link direction.
    id_order = "concept_id_1 = concept_id_2, concept_id_1 < concept_id_2"
    hashes = [
        f"xxhash64({id_order}, profile_1_{level}, profile_2_{level})"
        for level in range(len(_CONCEPT_FEATURES))
    ]
    contexts = ["0L", *hashes, f"xxhash64({hashes[-1]}, sign(length_1 - length_2))"]
    return links.selectExpr(
        *LINK_KEY,
        f"array({', '.join(contexts)}) AS contexts",
        f"{contexts[-1]} AS finest",
    )


def _predict_types_by_context(links: DataFrame) -> DataFrame:
    """Return the `predicted_type` for each observed `finest` context, by weighted vote across all context levels."""
    train_count = F.count_if(F.col("split") == "train").alias("seen")
    counts = materialize(
        links.groupBy("finest", "contexts", "relationship_id").agg(train_count)
    )
    exploded = counts.select("*", F.posexplode("contexts").alias(*_CONTEXT_KEYS))
    type_counts = (
        exploded.where("seen > 0")
        .groupBy(*_CONTEXT_KEYS, "relationship_id")
        .agg(F.sum("seen").alias("seen"))
    )
    # Each window partition has at most one row per listed type.
    frequency = F.col("seen") / (
        F.sum("seen").over(Window.partitionBy(*_CONTEXT_KEYS)) + _SMOOTHING_COUNT
    )
    # Integer sums don't depend on row order, which keeps predictions deterministic.
    votes = type_counts.withColumn(
        "vote",
        (frequency * F.pow(F.lit(_REFINEMENT_WEIGHT), "level") * 1e9).cast("long"),
    )
    context_votes = skew_join(
        exploded.select("finest", *_CONTEXT_KEYS).distinct(), votes, _CONTEXT_KEYS
    )
    scores = context_votes.groupBy("finest", "relationship_id").agg(
        F.sum("vote").alias("score")
    )
    best_type = F.max(F.struct("score", "relationship_id"))["relationship_id"]
    return scores.groupBy("finest").agg(best_type.alias("predicted_type"))


def predict_link_types(source: Source) -> DataFrame:
    """Return each distinct link between two concepts with its `split` and the `predicted_type` for its endpoints.

    The model is an interpolated frequency table. Each link belongs to a series of increasingly specific contexts.
    Each context votes for types by their relative frequency among its 'train' links, and carries more weight the
    more specific it is and the more training links it has.
    """
    larger_id = F.greatest("concept_id_1", "concept_id_2")
    links = materialize(
        with_split(
            _build_link_contexts(source),
            source.relationship_type,
            "relationship_id",
            larger_id,
        )
    )
    predictions = listing_join(
        links, materialize(_predict_types_by_context(links)), "finest", "left"
    )
    return predictions.select(*LINK_KEY, "split", "predicted_type")
