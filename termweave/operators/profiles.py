"""Build concept profiles and the graph validation report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import concept_labels
from termweave.functions.text import split_list
from termweave.model import Graph, Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    repartition_full_width,
    union_all,
)
from termweave.operators.graph import graph_view_from_concepts
from termweave.operators.grouping import count_with_smallest
from termweave.operators.lookups import (
    find_concepts_by_id,
    find_descendant_edges,
    out_neighbors,
)
from termweave.operators.statistics import (
    count_edges_by_type,
    count_nodes_by_label_combination,
)
from termweave.runtime.scratch import materialize
from termweave.runtime.session import use_small_partitions

# Report defaults: the concept to profile and the maximum number of sample names in each of its two summaries.
SAMPLE_CONCEPT_ID = 1177480
MAX_NEIGHBOR_NAMES = 3
MAX_HIERARCHY_NAMES = 5


def summarize_concept_nodes(concept_nodes: DataFrame) -> DataFrame:
    """Return the id, name, labels and `synonym_count` of each concept node."""
    return concept_nodes.selectExpr(
        "concept_id",
        "name",
        "labels",
        "CAST(size(synonyms) AS BIGINT) AS synonym_count",
    )


def summarize_source_concepts(source: Source, *extra_columns: str) -> DataFrame:
    """Return the `summarize_concept_nodes` columns plus `extra_columns` from the source, without collecting synonyms."""
    synonym_count = F.sum(F.size(split_list("concept_synonym_name")))
    synonym_counts = source.concept_synonym.groupBy("concept_id").agg(
        synonym_count.alias("pieces")
    )
    return source.distinct_concepts.join(synonym_counts, "concept_id", "left").select(
        "concept_id",
        F.col("concept_name").alias("name"),
        concept_labels().alias("labels"),
        F.coalesce("pieces", F.lit(0)).alias("synonym_count"),
        *extra_columns,
    )


def _summarize_outgoing_edges(
    graph: Graph, seeds: int | DataFrame | None, max_names: int
) -> DataFrame:
    neighbors = out_neighbors(graph, seeds)
    group_keys = ["concept_id", "rel_type"]
    if not max_names:
        return neighbors.groupBy(*group_keys).count()
    summary = count_with_smallest(neighbors, group_keys, "neighbor_name", max_names)
    return summary.withColumnRenamed("smallest", "sample_neighbors")


def relationships_summary(
    graph: Graph,
    seeds: int | DataFrame | None = None,
    max_names: int = MAX_NEIGHBOR_NAMES,
) -> DataFrame:
    """Return the edge `count` and the first `max_names` `sample_neighbors` per concept and outgoing edge type.

    `sample_neighbors` is omitted if `max_names` is 0. `seeds` is a single id or a DataFrame of concepts. Without it,
    all concepts are summarised, and source ids are checked against the concept nodes only after aggregation.
    """
    summary = _summarize_outgoing_edges(graph, seeds, max_names)
    return (
        filter_by_known_concepts(summary, graph.concept_nodes, ["concept_id"])
        if seeds is None
        else summary
    )


def ancestors_summary(
    graph: Graph,
    concepts: DataFrame,
    max_names: int = MAX_HIERARCHY_NAMES,
    seeds: int | DataFrame | None = None,
) -> DataFrame:
    """Add the `count` of each concept's incoming HAS_ANCESTOR edges and the first `max_names` `sample_ancestors`.

    These edges come from the concept's *descendants*; the field names are the ones that consumers of the
    validation report expect. `lookups.ancestors` traverses in the opposite direction. If `concepts` is small, also
    pass it (or its single id) as `seeds` to avoid aggregating unrelated edges.
    """
    summary = count_with_smallest(
        find_descendant_edges(graph, seeds),
        ["concept_id"],
        "descendant_name",
        max_names,
    )
    return concepts.join(summary, "concept_id", "left").selectExpr(
        *concepts.columns,
        "coalesce(count, 0) AS count",
        "coalesce(smallest, array()) AS sample_ancestors",
    )


def build_concept_profiles(
    graph: Graph,
    concept_summaries: DataFrame,
    neighbor_names: int = MAX_NEIGHBOR_NAMES,
    seeds: int | DataFrame | None = None,
) -> DataFrame:
    """Add a `relationships_summary` map keyed by edge type and an `ancestors_summary` struct to each concept.

    See `ancestors_summary` for how to use `seeds`. Without `seeds`, the outgoing edge summary is materialized
    eagerly and the joins use the full number of shuffle partitions.
    """
    summary_by_type = _summarize_outgoing_edges(graph, seeds, neighbor_names)
    map_entry = F.struct("rel_type", F.struct(*summary_by_type.columns[2:]))
    outgoing_summary = summary_by_type.groupBy("concept_id").agg(
        F.sort_array(F.collect_list(map_entry)).alias("entries")
    )
    if seeds is None:
        with use_small_partitions(concept_summaries.sparkSession):
            # Force a sort-merge join: these arrays compress so well that Spark would broadcast hundreds of megabytes.
            outgoing_summary = materialize(outgoing_summary).hint("merge")
        concept_summaries = repartition_full_width(concept_summaries, "concept_id")
    profiles = ancestors_summary(graph, concept_summaries, seeds=seeds).join(
        outgoing_summary, "concept_id", "left"
    )
    return profiles.select(
        *concept_summaries.columns,
        F.map_from_entries(F.coalesce("entries", F.array())).alias(
            "relationships_summary"
        ),
        F.struct("count", "sample_ancestors").alias("ancestors_summary"),
    )


def build_source_profiles(
    source: Source, neighbor_names: int = MAX_NEIGHBOR_NAMES
) -> DataFrame:
    """Build profiles for all concepts directly from the source, scanning its concept table only once."""
    with use_small_partitions(source.concept.sparkSession):
        concepts = materialize(
            summarize_source_concepts(source, "domain_id", "vocabulary_id")
        )
        concept_summaries = concepts.drop("domain_id", "vocabulary_id")
        return build_concept_profiles(
            graph_view_from_concepts(source, concepts),
            concept_summaries,
            neighbor_names,
        )


def validation_report(graph: Graph, sample_id: int = SAMPLE_CONCEPT_ID) -> DataFrame:
    """Return one row with node counts (descending), edge counts (by type) and the profile of `sample_id`, if found."""
    sample_profile = build_concept_profiles(
        graph,
        summarize_concept_nodes(find_concepts_by_id(graph.concept_nodes, sample_id)),
        seeds=sample_id,
    )
    sections = [
        count_nodes_by_label_combination(graph).selectExpr(
            "struct(-node_count, labels AS key, node_count AS value) AS nodes"
        ),
        count_edges_by_type(graph).selectExpr(
            "struct(rel_type AS key, edge_count AS value) AS edges"
        ),
        sample_profile.select(F.struct(*sample_profile.columns).alias("sample")),
    ]

    def collect_sorted_map(column: str) -> Column:
        sorted_entries = F.sort_array(F.collect_list(column))
        return F.map_from_arrays(sorted_entries["key"], sorted_entries["value"])

    return union_all(sections).agg(
        collect_sorted_map("nodes").alias("node_counts_by_label_combination"),
        collect_sorted_map("edges").alias("relationship_counts_by_type"),
        F.first("sample", ignorenulls=True).alias("sample_concept_verification"),
    )
