"""Self-contained subsets of a vocabulary. Each subset is itself a `Source`, so any job can take it as input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import filter_by_known_concepts, union_all
from termweave.operators.grouping import label_by_first_match
from termweave.operators.links import valid_links
from termweave.schemas import RESOLVES_TO


def filter_valid_on(source: Source, as_of_date: date) -> Source:
    """Keep the concepts and relationships valid on `as_of_date`. Ancestor rows have no dates and are not filtered."""
    is_effective = (
        F.lit(as_of_date.isoformat())
        .cast("date")
        .between(F.col("valid_start_date"), F.col("valid_end_date"))
    )
    return source.replace(
        concept=source.concept.where(is_effective),
        concept_relationship=source.concept_relationship.where(is_effective),
    )


def select_vocabulary_members(
    source: Source, vocabularies: Sequence[str], link_type: str = RESOLVES_TO
) -> DataFrame:
    """Return the concepts in `vocabularies`, their link targets and the ancestors of both.

    The `reason` column labels these 'chosen', 'target' and 'ancestor' respectively.
    """

    def get_neighbors(edges: DataFrame, src_concepts: DataFrame) -> DataFrame:
        dst_ids = (
            filter_by_known_concepts(edges, src_concepts, ["src"])
            .selectExpr("dst AS concept_id")
            .distinct()
        )
        return filter_by_known_concepts(dst_ids, source.concept, ["concept_id"])

    selected = source.concept.where(F.col("vocabulary_id").isin(*vocabularies)).select(
        "concept_id"
    )
    targets = get_neighbors(
        valid_links(source.concept_relationship, link_type), selected
    )
    ancestor_edges = source.concept_ancestor.selectExpr(
        "descendant_concept_id AS src", "ancestor_concept_id AS dst"
    )
    ancestors = get_neighbors(ancestor_edges, union_all([selected, targets]))
    return label_by_first_match(
        {"chosen": selected, "target": targets, "ancestor": ancestors},
        ["concept_id"],
        "reason",
    )


def build_induced_source(source: Source, members: DataFrame) -> Source:
    """Restrict `source` to the subgraph induced by `members`, plus the domains and vocabularies they reference.

    A missing domain or vocabulary gets a placeholder row with its id as the name, to avoid dangling edges.
    """
    concepts = filter_by_known_concepts(source.concept, members, ["concept_id"])

    def build_lookup_table(table: str, key_col: str, name_col: str) -> DataFrame:
        referenced = (
            concepts.select(key_col).distinct().join(source[table], key_col, "left")
        )
        return referenced.withColumn(name_col, F.coalesce(name_col, key_col))

    return source.replace(
        concept=concepts,
        concept_synonym=filter_by_known_concepts(
            source.concept_synonym, members, ["concept_id"]
        ),
        concept_domain=build_lookup_table("concept_domain", "domain_id", "domain_name"),
        vocabulary=build_lookup_table("vocabulary", "vocabulary_id", "vocabulary_name"),
        concept_relationship=filter_by_known_concepts(
            source.concept_relationship, members, ["concept_id_1", "concept_id_2"]
        ),
        concept_ancestor=filter_by_known_concepts(
            source.concept_ancestor,
            members,
            ["descendant_concept_id", "ancestor_concept_id"],
        ),
    )
