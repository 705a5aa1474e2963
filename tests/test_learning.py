"""Evaluate the models on held-out data."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.learning.domains import predict_domains
from termweave.learning.embeddings import embed_concepts, find_most_similar
from termweave.learning.link_types import predict_link_types
from termweave.learning.mapping_suggestions import suggest_mappings
from termweave.learning.missing_links import mine_rules, suggest_missing_links
from termweave.operators.links import get_concept_links
from termweave.operators.mappings import get_standard_mappings
from termweave.queries import sql, suggestions
from termweave.schemas import LINK_KEY
from termweave.sources.parquet import read_source
from tests.support.comparing import to_multiset, run_sql
from tests.support.tables import concept, link


@pytest.fixture
def source(spark, folders):
    return read_source(spark, folders["medium"])


def test_domain_model_accuracy_on_test_split(spark, folders):
    rows = (
        suggestions.predict_concept_domain(spark, folders["medium"])
        .where("split = 'test'")
        .collect()
    )
    assert len(rows) > 500
    assert mean(row.predicted_domain == row.domain_id for row in rows) > 0.8


def test_domain_model_predicts_all_concepts_from_names_without_label_leakage(
    odd_source,
):
    concepts_df = odd_source.distinct_concepts
    rows = predict_domains(concepts_df, odd_source.concept_domain).collect()
    names_by_id = dict(concepts_df.select("concept_id", "concept_name").collect())
    known_domains = {row.domain_id for row in odd_source.concept_domain.collect()}
    assert sorted(row.concept_id for row in rows) == sorted(names_by_id)
    for concept_id, split, domain, _ in rows:
        assert split == (
            "unlisted"
            if domain not in known_domains
            else "train" if concept_id % 5 else "test"
        )
    assert {row.predicted_domain for row in rows} <= {
        row.domain_id for row in rows if row.split == "train"
    }
    assert len(
        {(names_by_id[row.concept_id], row.predicted_domain) for row in rows}
    ) == len(set(names_by_id.values()))

    relabeled_df = concepts_df.withColumn(
        "domain_id", F.expr("IF(concept_id % 5 = 0, 'Shared', domain_id)")
    ).repartition(3)
    rerun_df = predict_domains(relabeled_df, odd_source.concept_domain).select(
        "concept_id", "predicted_domain"
    )
    assert to_multiset(rerun_df) == to_multiset(
        [(row.concept_id, row.predicted_domain) for row in rows]
    )


@pytest.mark.parametrize(
    ("other_id", "domain", "link_type"), [(10, None, None), (11, "Ailment", "Akin to")]
)
def test_models_handle_empty_or_single_row_training_set(
    source_of, other_id, domain, link_type
):
    minimal_source = source_of(
        concept=[concept(5, ""), concept(other_id)],
        concept_domain=[("Ailment", "Ailment", 0)],
        concept_relationship=[link(5, other_id, "Akin to"), link(5, 5, "unlisted")],
        relationship_type=[("Akin to", "Akin to", "N", "N", "Akin to", 0)],
    )
    assert [
        row.predicted_domain
        for row in predict_domains(
            minimal_source.concept, minimal_source.concept_domain
        ).collect()
    ] == [domain] * 2
    assert [
        row.predicted_type for row in predict_link_types(minimal_source).collect()
    ] == [link_type] * 2


def test_link_type_model_accuracy_on_test_split(spark, folders):
    rows = (
        suggestions.predict_relationship_type(spark, folders["medium"])
        .where("split = 'test'")
        .collect()
    )
    assert len(rows) > 1_000
    assert mean(row.predicted_type == row.relationship_id for row in rows) > 0.7


def test_link_type_model_predicts_all_links_from_endpoints_without_label_leakage(
    folders, odd_source
):
    rows = predict_link_types(odd_source).collect()
    links_sql = f"SELECT DISTINCT {', '.join(LINK_KEY)} FROM concept_relationship WHERE {sql.known(*LINK_KEY[:2])}"
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        run_sql(folders["odd"], links_sql)[1]
    )
    assert {row.predicted_type for row in rows} <= {
        row.relationship_id for row in rows if row.split == "train"
    }
    predictions = {(*row[:2], row.predicted_type) for row in rows}
    assert len(predictions) == len({row[:2] for row in rows})

    masked_label = F.expr(
        "IF(greatest(concept_id_1, concept_id_2) % 5 = 0, 'Akin to', relationship_id)"
    )
    relabeled_source = odd_source.replace(
        concept_relationship=odd_source.concept_relationship.withColumn(
            "relationship_id", masked_label
        )
    )
    assert {
        (*row[:2], row.predicted_type)
        for row in predict_link_types(relabeled_source).collect()
    } == predictions


def test_mapping_suggestion_hit_rate_on_held_out_concepts(source):
    held_out_df = source.concept.where(
        "standard_concept IS NULL AND concept_id % 5 = 0"
    )
    ground_truth = set(
        to_multiset(
            get_standard_mappings(source).join(held_out_df, "concept_id", "semi")
        )
    )
    hits = ground_truth & set(
        to_multiset(suggest_mappings(source).select("concept_id", "target_id"))
    )
    assert len(dict(ground_truth)) > 100
    assert len(dict(hits)) / len(dict(ground_truth)) > 0.75


def test_mapping_suggestions_rank_valid_targets_and_ignore_held_out_links(odd_source):
    rows = suggest_mappings(odd_source).collect()
    concepts_by_id = {row.concept_id: row for row in odd_source.concept.collect()}
    suggestions_by_concept = defaultdict(list)
    for row in sorted(rows):
        suggestions_by_concept[row.concept_id].append(row)
        assert concepts_by_id[
            row.concept_id
        ].standard_concept is None and row.held_out == (row.concept_id % 5 == 0)
        assert (
            concepts_by_id[row.target_id].standard_concept,
            concepts_by_id[row.target_id].invalid_reason,
        ) == ("S", None)
    for _, ranks, targets, scores, _ in (
        zip(*candidates) for candidates in suggestions_by_concept.values()
    ):
        assert ranks == (1, 2, 3)[: len(set(targets))]
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)

    held_out_ids = [
        concept_id
        for concept_id, row in concepts_by_id.items()
        if row.standard_concept is None and concept_id % 5 == 0
    ]
    train_links_df = odd_source.concept_relationship.where(
        ~F.col("concept_id_1").isin(held_out_ids)
        & ~F.col("concept_id_2").isin(held_out_ids)
    )
    assert rows and to_multiset(
        suggest_mappings(odd_source.replace(concept_relationship=train_links_df))
    ) == to_multiset(rows)


def test_missing_link_recall_for_links_held_out_in_one_or_both_directions(source):
    one_way_mask = F.expr("pmod(hash(concept_id_1, concept_id_2), 50) = 0")
    symmetric_mask = F.expr(
        "relationship_id IN ('Kind of', 'Has kind') AND pmod(hash(concept_id_1 + concept_id_2), 20) = 0"
    )
    train_df = source.concept_relationship.where(~one_way_mask & ~symmetric_mask)
    suggested_links = set(
        to_multiset(
            suggest_missing_links(source.replace(concept_relationship=train_df)).select(
                *LINK_KEY
            )
        )
    )
    assert not suggested_links & set(to_multiset(train_df.select(*LINK_KEY)))
    assert len(suggested_links) < 0.15 * train_df.count()
    for holdout_mask, min_recall in ((one_way_mask, 0.75), (symmetric_mask, 0.6)):
        held_out_df = source.concept_relationship.where(holdout_mask).where(
            "invalid_reason IS NULL AND concept_id_1 <> concept_id_2"
        )
        assert (
            mean(
                triple in suggested_links
                for triple in to_multiset(held_out_df.select(*LINK_KEY))
            )
            > min_recall
        )


def test_link_suggestions_report_rule_and_exclude_invalidated_links(source_of):
    links = [link(0, child, "Has kind") for child in range(1, 21)] + [
        link(child, 0, "Kind of") for child in range(3, 21)
    ]
    hierarchy_source = source_of(
        concept=map(concept, range(21)),
        concept_relationship=[*links, link(2, 0, "Kind of", invalid="D")],
    )
    assert to_multiset(suggest_missing_links(hierarchy_source)) == to_multiset(
        [(1, 1, 0, "Kind of", 18 / 25, "reverse of Has kind")]
    )


def test_concept_with_two_parents_gets_suggestions_from_both(source_of):
    links = [link(parent, parent + 2, "Has site") for parent in (0, 1)] + [
        link(4, 0, "Kind of"),
        link(4, 1, "Kind of"),
    ]
    for child in range(5, 25):
        links += [
            link(child, child % 2, "Kind of"),
            link(child, child % 2 + 2, "Has site"),
        ]
    suggestions_df = suggest_missing_links(
        source_of(concept=map(concept, range(25)), concept_relationship=links)
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [
            (4, site - 1, site, "Has site", 20 / 27, "Kind of > Has site")
            for site in (2, 3)
        ]
    )


def test_rule_mining_counts_billions_of_hub_paths_without_materializing_them(spark):
    edges_df = spark.range(1, 60_001).selectExpr(
        "stack(3, id, 0L, 'In module', 0L, id, 'Module of', id, id % 60000 + 1, 'Akin to') AS (src, dst, step)"
    )
    (rule,) = mine_rules(edges_df).where("pattern = 'In module > Module of'").collect()
    assert (rule.relationship_id, rule.confidence) == (
        "Akin to",
        60_000 / (60_000 * 59_999 + 5),
    )


def test_embeddings_score_held_out_links_above_random_pairs(source):
    holdout_mask = F.expr(
        "pmod(hash(concept_id_1 + concept_id_2), 10) = 0 AND concept_id_1 <> concept_id_2"
    )
    train_source, held_out_source = (
        source.replace(concept_relationship=source.concept_relationship.where(mask))
        for mask in (~holdout_mask, holdout_mask)
    )
    vectors = {
        concept_id: np.array(vector)
        for concept_id, vector in embed_concepts(train_source).collect()
    }
    rng, ids = random.Random(0), sorted(vectors)
    pairs = get_concept_links(
        held_out_source, "Akin to", "Kind of", "Has site"
    ).collect()
    assert (
        mean(
            float(vectors[a] @ vectors[b] > vectors[a] @ vectors[rng.choice(ids)])
            for a, b in pairs
        )
        > 0.75
    )


def test_embeddings_are_normalized_cover_all_concepts_and_support_similarity_search(
    odd_source,
):
    embeddings_df = embed_concepts(odd_source, dimensions=70, hops=2)
    vectors = {
        concept_id: np.array(vector) for concept_id, vector in embeddings_df.collect()
    }
    assert len(vectors) == odd_source.distinct_concepts.count()
    assert all(
        len(vector) == 70 and vector @ vector == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )
    expected = sorted(
        set(vectors) - {1}, key=lambda other_id: -vectors[1] @ vectors[other_id]
    )[:4]
    assert [
        row.concept_id for row in find_most_similar(embeddings_df, 1, k=4).collect()
    ] == expected
