"""Build the property graph: typed nodes, labels derived from the data, and typed edges.

The builders accept either string or typed staging columns. A non-integer id is cast to null, while a malformed
date fails the job. Edges are never deduplicated, so duplicates, self-loops and invalid rows are all preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import concept_labels, edge_type
from termweave.functions.text import split_list
from termweave.model import (
    FROM_VOCABULARY,
    HAS_ANCESTOR,
    IN_DOMAIN,
    Graph,
    Source,
    Staging,
)
from termweave.operators.combining import listing_join, union_all, union_with_table_name
from termweave.operators.ends import drop_dangling_edges, with_endpoint_flags
from termweave.operators.staging import filter_known_synonyms, with_synonyms

_LINK_SAMPLE_SIZE = 10_000
_MAX_CACHED_SPELLINGS = 64


def concept_nodes(concepts: DataFrame) -> DataFrame:
    """Build one Concept node per staged concept, with its synonyms and labels as arrays."""
    typed = concepts.selectExpr(
        "try_cast(concept_id AS BIGINT) AS concept_id",
        "concept_name AS name",
        "domain_id",
        "vocabulary_id",
        "concept_class_id",
        "standard_concept",
        "concept_code",
        "CAST(valid_start_date AS DATE) AS valid_start_date",
        "CAST(valid_end_date AS DATE) AS valid_end_date",
        "invalid_reason",
        "synonyms",
    )
    return typed.withColumns(
        {"synonyms": split_list("synonyms"), "labels": concept_labels()}
    )


def domain_nodes(domains: DataFrame) -> DataFrame:
    """Build one Domain node per row."""
    return domains.selectExpr(
        "domain_id",
        "domain_name AS name",
        "try_cast(domain_concept_id AS BIGINT) AS concept_id",
        "array('Domain') AS labels",
    )


def vocabulary_nodes(vocabularies: DataFrame) -> DataFrame:
    """Build one Vocabulary node per row."""
    return vocabularies.selectExpr(
        "vocabulary_id",
        "vocabulary_name AS name",
        "try_cast(vocabulary_concept_id AS BIGINT) AS concept_id",
        "vocabulary_reference",
        "vocabulary_version",
        "array('Vocabulary') AS labels",
    )


def memoized_edge_type(relationships: DataFrame, style: str = "bulk") -> Column:
    """Return the `edge_type` of `relationship_id`, precomputed for the most frequent values.

    Those values come from a sample of rows. All others fall back to per-row evaluation, so the result is the same.
    """
    sample_groups = (
        relationships.select("relationship_id")
        .dropna()
        .limit(_LINK_SAMPLE_SIZE)
        .groupBy("relationship_id")
    )
    ranked = (
        sample_groups.count()
        .orderBy(F.desc("count"))
        .select("relationship_id", edge_type("relationship_id", style))
    )
    type_map = F.create_map(
        *(F.lit(value) for row in ranked.take(_MAX_CACHED_SPELLINGS) for value in row)
    )
    return F.coalesce(
        type_map.cast("map<string, string>")[F.col("relationship_id")],
        edge_type("relationship_id", style),
    )


def build_semantic_candidates(
    relationships: DataFrame, rel_type: Column | None = None
) -> DataFrame:
    """Build one edge per relationship row, without validating endpoints. `rel_type` defaults to the bulk style.

    The raw `relationship_id` is kept as a property because later revisions use it to identify a link.
    """
    rel_type = edge_type("relationship_id") if rel_type is None else rel_type
    return relationships.withColumn("rel_type", rel_type).selectExpr(
        "try_cast(concept_id_1 AS BIGINT) AS src",
        "try_cast(concept_id_2 AS BIGINT) AS dst",
        "rel_type",
        "CAST(valid_start_date AS DATE) AS valid_start",
        "CAST(valid_end_date AS DATE) AS valid_end",
        "invalid_reason",
        "relationship_id",
    )


def build_ancestor_candidates(ancestors: DataFrame) -> DataFrame:
    """Build one descendant-to-ancestor edge per row, without validating endpoints."""
    return ancestors.selectExpr(
        "try_cast(descendant_concept_id AS BIGINT) AS src",
        "try_cast(ancestor_concept_id AS BIGINT) AS dst",
        f"'{HAS_ANCESTOR}' AS rel_type",
        "try_cast(min_levels_of_separation AS INT) AS min_levels",
        "try_cast(max_levels_of_separation AS INT) AS max_levels",
    )


def select_concept_keys(concepts: DataFrame) -> DataFrame:
    """Select the three concept key columns needed to build edges."""
    return concepts.selectExpr(
        "try_cast(concept_id AS BIGINT) AS concept_id", "domain_id", "vocabulary_id"
    )


def _listed(concepts: DataFrame, lookup_table: DataFrame, join_key: str) -> DataFrame:
    return listing_join(concepts, lookup_table.select(join_key), join_key, "semi")


def in_domain_edges(concepts: DataFrame, domains: DataFrame) -> DataFrame:
    """Build an edge from each concept to its domain, if the domain exists."""
    matched = _listed(concepts, domains, "domain_id")
    return matched.selectExpr(
        "concept_id AS src", "domain_id AS dst", f"'{IN_DOMAIN}' AS rel_type"
    )


def from_vocabulary_edges(
    concepts: DataFrame, domains: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Build an edge from each concept to its vocabulary, if both its domain and its vocabulary exist."""
    matched = _listed(
        _listed(concepts, domains, "domain_id"), vocabularies, "vocabulary_id"
    )
    return matched.selectExpr(
        "concept_id AS src", "vocabulary_id AS dst", f"'{FROM_VOCABULARY}' AS rel_type"
    )


def build_graph(
    staging: Staging,
    concept_keys: DataFrame | None = None,
    rel_type: Column | None = None,
) -> Graph:
    """Build the graph from the staging tables. Dangling edges are dropped; see `dropped_edges`.

    `concept_keys` is a copy of the `select_concept_keys` output that is cheaper to scan than the staged concepts.
    `rel_type` is the expression that derives the type of a semantic edge.
    """
    concept_keys = (
        select_concept_keys(staging.concepts_optimized)
        if concept_keys is None
        else concept_keys
    )
    return Graph(
        concept_nodes=lambda: concept_nodes(staging.concepts_optimized),
        domain_nodes=lambda: domain_nodes(staging.domain),
        vocabulary_nodes=lambda: vocabulary_nodes(staging.vocabulary),
        in_domain_edges=lambda: in_domain_edges(concept_keys, staging.domain),
        from_vocabulary_edges=lambda: from_vocabulary_edges(
            concept_keys, staging.domain, staging.vocabulary
        ),
        semantic_edges=lambda: drop_dangling_edges(
            build_semantic_candidates(staging.concept_relationship, rel_type),
            concept_keys,
        ),
        ancestor_edges=lambda: drop_dangling_edges(
            build_ancestor_candidates(staging.concept_ancestor), concept_keys
        ),
    )


def staging_view(source: Source) -> Staging:
    """Return the equivalent of `stage` for a source with valid keys.

    Concepts are deduplicated by id, so unused columns are never read.
    """
    return Staging(
        concepts_optimized=lambda: with_synonyms(
            source.distinct_concepts, filter_known_synonyms(source)
        ),
        domain=lambda: source.concept_domain,
        vocabulary=lambda: source.vocabulary,
        concept_relationship=lambda: source.concept_relationship,
        concept_ancestor=lambda: source.concept_ancestor,
    )


def graph_view(source: Source, check_ends: bool = True, style: str = "bulk") -> Graph:
    """Return the graph that loading `source` would store, as a lazy view over the source tables.

    Operators that join both endpoints of an edge to their nodes already drop dangling edges. They can pass
    `check_ends=False` to skip endpoint validation, which on a large source triggers a job when an edge table
    is accessed.
    """
    rel_type = edge_type("relationship_id", style)
    graph = build_graph(staging_view(source), source.concept, rel_type).replace(
        in_domain_edges=lambda: in_domain_edges(
            source.distinct_concepts, source.concept_domain
        ),
        from_vocabulary_edges=lambda: from_vocabulary_edges(
            source.distinct_concepts, source.concept_domain, source.vocabulary
        ),
    )
    if check_ends:
        return graph
    return graph.replace(
        semantic_edges=lambda: build_semantic_candidates(
            source.concept_relationship, rel_type
        ),
        ancestor_edges=lambda: build_ancestor_candidates(source.concept_ancestor),
    )


def graph_view_from_concepts(source: Source, concepts: DataFrame) -> Graph:
    """Return a `graph_view` that reuses an existing table of concept nodes and skips endpoint validation."""
    return graph_view(source, check_ends=False).replace(
        concept_nodes=concepts,
        in_domain_edges=lambda: in_domain_edges(concepts, source.concept_domain),
        from_vocabulary_edges=lambda: from_vocabulary_edges(
            concepts, source.concept_domain, source.vocabulary
        ),
    )


def with_missing_endpoint_reason(edges: DataFrame, concepts: DataFrame) -> DataFrame:
    """Add a `reason` column naming the missing endpoints of each concept edge, or null if both exist."""
    flagged = with_endpoint_flags(edges, concepts)
    missing_src = ~F.col("has_src")
    missing_dst = ~F.col("has_dst")
    reason = (
        F.when(missing_src & missing_dst, "missing_both")
        .when(missing_src, "missing_src")
        .when(missing_dst, "missing_dst")
    )
    return flagged.select(*edges.columns, reason.alias("reason"))


def _validate_membership_edges(concepts: DataFrame, staging: Staging) -> DataFrame:
    """Return each concept's domain and vocabulary edges with a drop `reason`, which is null for valid edges."""
    for key, lookup_table in {
        "domain_id": staging.domain,
        "vocabulary_id": staging.vocabulary,
    }.items():
        concepts = listing_join(
            concepts,
            lookup_table.selectExpr(key, f"true AS known_{key}").distinct(),
            key,
            "left",
        )
    when_unknown_domain = "WHEN known_domain_id IS NULL THEN 'unknown_domain'"
    when_unknown_vocabulary = (
        "WHEN known_vocabulary_id IS NULL THEN 'unknown_vocabulary'"
    )
    return concepts.selectExpr(
        "concept_id AS src",
        f"""stack(2,
            'in_domain', domain_id, CASE {when_unknown_domain} END,
            'from_vocabulary', vocabulary_id, CASE {when_unknown_domain} {when_unknown_vocabulary} END) AS (family, dst, reason)""",
    )


def validate_edges(staging: Staging) -> DataFrame:
    """Return every candidate edge with its `family` and a drop `reason`, which is null for valid edges."""
    concept_keys = select_concept_keys(staging.concepts_optimized)
    edges_by_family = {
        "semantic": build_semantic_candidates(staging.concept_relationship).select(
            "src", "dst", "relationship_id"
        ),
        "ancestor": build_ancestor_candidates(staging.concept_ancestor).select(
            "src", "dst"
        ),
    }
    edges = with_missing_endpoint_reason(
        union_with_table_name(edges_by_family, "family"), concept_keys
    )
    return union_all(
        [
            edges.withColumn("dst", F.col("dst").cast("string")),
            _validate_membership_edges(concept_keys, staging),
        ]
    )


def dropped_edges(staging: Staging) -> DataFrame:
    """Return the edges that `build_graph` drops, as `family`, `src`, `dst`, `relationship_id` and `reason`."""
    return validate_edges(staging).where(F.col("reason").isNotNull())
