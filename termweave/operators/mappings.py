"""Mappings between source codes and the standard concepts they resolve to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.naming import is_standard
from termweave.model import Source
from termweave.operators.combining import (
    filter_by_known_concepts,
    many_to_many_join,
    skew_join,
    tiled_join,
    union_all,
)
from termweave.operators.grouping import label_by_first_match, with_group_aggregates
from termweave.operators.links import is_valid_standard, valid_links
from termweave.runtime.scratch import materialize
from termweave.schemas import RESOLVES_TO

_CODE_KEYS = ["vocabulary_id", "concept_code"]


def get_standard_mappings(source: Source, link_type: str = RESOLVES_TO) -> DataFrame:
    """Return the distinct (`concept_id`, `target_id`) pairs of valid links to valid standard concepts."""
    links = valid_links(source.concept_relationship, link_type)
    standard_links = filter_by_known_concepts(
        links, source.concept.where(is_valid_standard()), ["dst"]
    )
    return standard_links.selectExpr("src AS concept_id", "dst AS target_id").distinct()


def translate_codes(
    codes: DataFrame, source: Source, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Map distinct (`vocabulary_id`, `concept_code`) pairs to their standard targets and add a `status`.

    A code without a target yields one row, with status 'unmapped', or 'unknown_code' if it matches no concept.
    """
    matched_concepts = skew_join(
        source.concept.select("concept_id", *_CODE_KEYS), codes, _CODE_KEYS, "semi"
    ).distinct()
    mapped = skew_join(
        get_standard_mappings(source, link_type), matched_concepts, "concept_id"
    ).select(*_CODE_KEYS, "target_id")
    # One row per (code, target) pair, plus one row with a null target per known code.
    code_targets = materialize(
        union_all([mapped, matched_concepts.select(_CODE_KEYS)]).distinct()
    )
    targets = source.concept.where(is_valid_standard()).selectExpr(
        "concept_id AS target_id",
        "concept_name AS target_name",
        "domain_id AS target_domain_id",
    )
    translated = skew_join(
        skew_join(code_targets, targets.distinct(), "target_id"), codes, _CODE_KEYS
    )
    target_counts = code_targets.groupBy(_CODE_KEYS).agg(
        F.count("target_id").alias("targets")
    )
    untranslated = codes.join(target_counts, _CODE_KEYS, "left").where(
        "coalesce(targets, 0) = 0"
    )
    return union_all(
        [
            translated.withColumn("status", F.lit("mapped")),
            untranslated.withColumn(
                "status", F.expr("IF(targets IS NULL, 'unknown_code', 'unmapped')")
            ),
        ]
    ).select(*codes.columns, "status", *targets.columns)


def compute_mapping_coverage(source: Source, link_type: str = RESOLVES_TO) -> DataFrame:
    """Count the concepts with at least one standard target, and those with several, by vocabulary and domain."""
    target_counts = (
        get_standard_mappings(source, link_type).groupBy("concept_id").count()
    )
    grouped = source.distinct_concepts.join(
        target_counts, "concept_id", "left"
    ).groupBy("vocabulary_id", "domain_id")
    return grouped.agg(
        F.count("*").alias("concept_count"),
        F.count_if(is_standard()).alias("standard_count"),
        F.count("count").alias("mapped_count"),
        F.count_if(F.col("count") > 1).alias("multi_mapped_count"),
    ).withColumn("coverage", F.col("mapped_count") / F.col("concept_count"))


def build_crosswalk(
    source: Source,
    from_vocabulary: str,
    to_vocabulary: str,
    link_type: str = RESOLVES_TO,
) -> DataFrame:
    """Pair concepts from two vocabularies that share a standard target, and flag pairs with identical target sets."""
    concepts = source.concept.where(
        F.col("vocabulary_id").isin(from_vocabulary, to_vocabulary)
    )
    codes = concepts.select("concept_id", *_CODE_KEYS).distinct()
    mapped = skew_join(get_standard_mappings(source, link_type), codes, "concept_id")
    mapped = materialize(
        with_group_aggregates(mapped, ["concept_id"], targets=F.count("*"))
    )

    def select_mappings(prefix: str, vocabulary: str) -> DataFrame:
        return mapped.where(F.col("vocabulary_id") == vocabulary).selectExpr(
            "target_id",
            f"concept_id AS {prefix}_id",
            f"concept_code AS {prefix}_code",
            f"targets AS {prefix}_targets",
        )

    pair_columns = ["from_id", "to_id", "from_code", "to_code"]
    matches = tiled_join(
        select_mappings("from", from_vocabulary),
        select_mappings("to", to_vocabulary),
        "target_id",
    )
    shared_counts = matches.groupBy(*pair_columns, "from_targets", "to_targets").count()
    return shared_counts.selectExpr(
        *pair_columns,
        "count AS shared_targets",
        "count = greatest(from_targets, to_targets) AS same_targets",
    )


def expand_concept_sets(
    members: DataFrame, set_column: str, source: Source, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Expand each set of `concept_id`s with their descendants, then with the concepts that resolve to any of those.

    `origin` is 'requested', 'descendant' or 'source', in that order of precedence.
    """

    def filter_known(df: DataFrame) -> DataFrame:
        return filter_by_known_concepts(df, source.concept, ["concept_id"])

    def expand_one_hop(concept_sets: DataFrame, links: DataFrame) -> DataFrame:
        seeds = concept_sets.select(set_column, F.col("concept_id").alias("via"))
        return many_to_many_join(filter_known(links), seeds, "via").drop("via")

    keys = [set_column, "concept_id"]
    requested_members = filter_known(members.select(keys).dropna()).distinct()
    descendant_links = source.concept_ancestor.selectExpr(
        "ancestor_concept_id AS via", "descendant_concept_id AS concept_id"
    )
    reverse_mappings = valid_links(source.concept_relationship, link_type).selectExpr(
        "dst AS via", "src AS concept_id"
    )
    members_by_origin = {
        "requested": requested_members,
        "descendant": expand_one_hop(requested_members, descendant_links),
    }
    expanded_members = materialize(
        label_by_first_match(members_by_origin, keys, "origin")
    )
    source_members = (
        expand_one_hop(expanded_members, reverse_mappings)
        .select(keys)
        .distinct()
        .join(expanded_members, keys, "anti")
    )
    return union_all(
        [expanded_members, source_members.withColumn("origin", F.lit("source"))]
    )
