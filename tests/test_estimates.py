"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from termweave.operators.sketches import estimate_edge_cardinalities, find_heavy_hitters
from termweave.operators.statistics import stratified_sample
from termweave.queries import sql, statistics
from tests.support.comparing import to_multiset, run_sql
from tests.support.session import configured


@pytest.fixture(params=["medium", "odd"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_cardinalities_are_within_five_percent(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT {sql.REL_TYPE}, count(*), count(DISTINCT concept_id_1), count(DISTINCT concept_id_2),
                   count(DISTINCT (concept_id_1, concept_id_2))
            FROM concept_relationship GROUP BY 1""",
    )
    estimates = statistics.approx_edge_cardinalities(spark, folder).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_cardinalities_stay_accurate_beyond_sketch_capacity(spark):
    links_df = spark.range(600_000).selectExpr(
        "id % 200000 AS concept_id_1",
        "id % 3 AS concept_id_2",
        "'a' AS relationship_id",
    )
    assert estimate_edge_cardinalities(links_df).first()[1:] == pytest.approx(
        (600_000, 200_000, 3, 600_000), rel=0.03
    )


def test_degree_quantiles_are_within_one_percent_rank_error(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""WITH {sql.GRAPH} SELECT vocabulary_id, list(degree) FROM (
                SELECT vocabulary_id, count(src) AS degree
                FROM concepts LEFT JOIN concept_edges ON src = concept_id AND family = 'semantic'
                GROUP BY vocabulary_id, concept_id) GROUP BY vocabulary_id""",
    )
    rows = statistics.approx_degree_quantiles(spark, folder).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(name, percentile) for name, _ in exact_rows for percentile in (50, 90, 99)]
    )
    for vocabulary, percentile, degree, count, max_degree in rows:
        degrees = dict(exact_rows)[vocabulary]
        assert degree in degrees and (count, max_degree) == (len(degrees), max(degrees))
        assert (
            100 * sum(other < degree for other in degrees) <= (percentile + 1) * count
        )
        assert (
            100 * sum(other <= degree for other in degrees) >= (percentile - 1) * count
        )


def test_heavy_hitters_include_all_frequent_targets_and_no_infrequent_ones(
    spark, folder
):
    rows = statistics.approx_heavy_targets(spark, folder).collect()
    target_sql_by_family = {
        "semantic": "concept_id_2 FROM concept_relationship",
        "ancestor": "ancestor_concept_id FROM concept_ancestor",
    }
    for family, target_sql in target_sql_by_family.items():
        counts = Counter(
            target for (target,) in run_sql(folder, f"SELECT {target_sql}")[1]
        )
        total, heavy_hitters = counts.total(), {
            row.concept_id: row for row in rows if row.family == family
        }
        assert {
            target for target, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for target, row in heavy_hitters.items():
            assert counts[target] >= 0.004 * total and row.total_rows == total
            assert abs(row.estimated_rows - counts[target]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(0, 600_000, 1, 3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 ELSE id END AS target"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimated_counts = {
            row.concept_id: row.estimated_rows
            for row in find_heavy_hitters(ids_df, "target").collect()
        }
    assert estimated_counts == pytest.approx({-1: 200_000, -2: 4_000}, abs=600)


def test_two_hop_reach_estimate_is_close_to_exact_count(spark, folder):
    edges_sql = f"WITH {sql.VALID_LINKS} SELECT src, dst FROM valid_links UNION SELECT concept_id, concept_id FROM concept"
    adjacency = defaultdict(set)
    for src, dst in run_sql(folder, edges_sql)[1]:
        adjacency[src].add(dst)
    rows = statistics.approx_two_hop_reach(spark, folder).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(node, len(neighbors)) for node, neighbors in adjacency.items()]
    )
    for node, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set().union(*(adjacency[neighbor] for neighbor in adjacency[node]))),
            rel=0.1,
            abs=2,
        )


def test_sample_has_expected_size_per_stratum(spark, folder):
    _, concepts = run_sql(
        folder,
        "SELECT DISTINCT concept_id, vocabulary_id, domain_id, concept_name FROM concept",
    )
    stratum_sizes = Counter(row[1:3] for row in concepts)
    rows = statistics.validation_sample(spark, folder).collect()
    assert Counter(row[1:3] for row in rows) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert to_multiset(rows) <= to_multiset(
        [(*row, stratum_sizes[row[1:3]]) for row in concepts]
    )


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    concepts_df = spark.range(20_000).selectExpr(
        "id AS concept_id", "id DIV 10 AS stratum"
    )
    sample = stratified_sample(concepts_df, ["stratum"], size=3, seed=1).collect()
    assert list(
        Counter(row.concept_id % 10 for row in sample).values()
    ) == pytest.approx([600] * 10, rel=0.15)
    assert to_multiset(
        stratified_sample(concepts_df.repartition(5), ["stratum"], size=3, seed=1)
    ) == to_multiset(sample)
    assert to_multiset(
        stratified_sample(concepts_df, ["stratum"], size=3, seed=2)
    ) != to_multiset(sample)
