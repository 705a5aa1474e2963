"""Test the iterative graph algorithms against brute-force results on random graphs and worst-case topologies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

import pytest

from termweave.operators import traversal
from termweave.operators.closure import transitive_closure
from termweave.operators.communities import detect_communities
from termweave.operators.components import connected_components, find_cyclic_components
from termweave.operators.graph import graph_view
from termweave.operators.pagerank import pagerank
from termweave.operators.patterns import Step, match_chain
from termweave.queries import sql
from termweave.queries.traversals import concept_communities
from tests.support.comparing import to_multiset, run_sql
from tests.support.session import configured
from tests.support.tables import concept, create_dataframe, link


def generate_random_edges(
    num_nodes: int, num_edges: int, seed: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


SHUFFLED_NODES = random.Random(0).sample(range(40), 40)
GRAPH_TOPOLOGIES = {
    "sparse": generate_random_edges(40, 45, seed=1),
    "dense": generate_random_edges(40, 90, seed=2),
    "ring with a tail": [
        *pairwise(SHUFFLED_NODES),
        (SHUFFLED_NODES[29], SHUFFLED_NODES[0]),
    ],
    "chain of cycles": [
        *pairwise(SHUFFLED_NODES[:18]),
        *((SHUFFLED_NODES[i + 1], SHUFFLED_NODES[i]) for i in range(0, 18, 3)),
    ],
    "hub": [(7, node) for node in range(30)] + [(3, 7), (3, 7)],
}


@pytest.fixture(params=GRAPH_TOPOLOGIES)
def links(request):
    return GRAPH_TOPOLOGIES[request.param]


def table(spark, links):
    return create_dataframe(spark, links, "src long, dst long")


def nodes(spark, num_nodes=40):
    return spark.range(num_nodes).toDF("concept_id")


def compute_shortest_distances(links, start) -> dict[int, int]:
    """Return the shortest distance from `start` to each reachable node, counting only paths of at least one hop."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            dst for src, dst in links if src in frontier and dst not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def test_cyclic_components_match_strongly_connected_components(spark, links):
    distances = {node: compute_shortest_distances(links, node) for node in range(40)}
    components = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in range(40)
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if component
    ]
    assert to_multiset(find_cyclic_components(table(spark, links))) == to_multiset(
        expected
    )


def test_connected_components_match_undirected_reachability(spark, links):
    undirected_links = links + [(dst, src) for src, dst in links]
    labels = dict(connected_components(nodes(spark), table(spark, links)).collect())
    for node in range(40):
        assert {other for other in labels if labels[other] == labels[node]} == {
            node,
            *compute_shortest_distances(undirected_links, node),
        }


def test_long_chain_is_one_component(spark):
    chain_df = spark.range(4_999).selectExpr("id AS src", "id + 1 AS dst")
    assert (
        connected_components(nodes(spark, 5_000), chain_df)
        .select("label")
        .distinct()
        .count()
        == 1
    )


def test_closure_computes_shortest_distances_in_cyclic_graphs(spark, links):
    expected = [
        (src, dst, distance)
        for src in range(40)
        for dst, distance in compute_shortest_distances(links, src).items()
        if src != dst
    ]
    assert to_multiset(transitive_closure(table(spark, links))) == to_multiset(expected)


def test_closure_computes_longest_distances_in_dag(spark):
    links = [
        *pairwise(range(20)),
        *(
            (src, dst)
            for src, dst in generate_random_edges(40, 150, seed=3)
            if src < dst
        ),
    ]
    distances = {node: compute_shortest_distances(links, node) for node in range(40)}

    @cache
    def compute_longest_distance(start: int, end: int) -> int:
        successors = [
            dst for src, dst in links if src == start and end in distances[dst]
        ]
        return 1 + max(
            (compute_longest_distance(dst, end) for dst in successors), default=0
        )

    expected = [
        (src, dst, distance, compute_longest_distance(src, dst))
        for src in distances
        for dst, distance in distances[src].items()
    ]
    assert to_multiset(
        transitive_closure(table(spark, links), longest=True)
    ) == to_multiset(expected)


def test_shortest_path_search_traverses_entire_long_chain(source_of):
    source = source_of(
        concept=map(concept, range(30)),
        concept_relationship=[link(*edge, "next") for edge in pairwise(range(30))],
    )
    expected = [(node, node, node - 1 if node else None) for node in range(30)]
    assert to_multiset(traversal.find_shortest_paths_from(source, 0)) == to_multiset(
        expected
    )
    assert traversal.find_shortest_paths_from(source, 99).isEmpty()


def test_deep_bfs_limits_tables_per_scan_and_skips_visited_nodes(spark, monkeypatch):
    links = [*pairwise(range(40)), *((node, node // 3) for node in range(40))]
    original_scan = traversal.scan_together
    table_counts = []
    monkeypatch.setattr(
        traversal,
        "scan_together",
        lambda tables: table_counts.append(len(tables)) or original_scan(tables),
    )
    assert to_multiset(
        traversal.breadth_first_search(table(spark, links), nodes(spark, 1))
    ) == to_multiset(list(enumerate(range(40))))
    *per_level_counts, final_scan_count = table_counts
    assert max(per_level_counts) == 8 and final_scan_count == 4 + 9


@pytest.mark.parametrize(
    "chain",
    [
        [],
        [("Akin to", False), ("AKIN-TO", True), ("akin to", False)],
        [
            ("Has ancestor", True),
            ("Akin to", False),
            ("has ancestor", False),
            ("has_ancestor", False),
        ],
    ],
)
def test_match_chain_equals_brute_force_enumeration(source_of, chain):
    akin_edges = generate_random_edges(7, 30, seed=4)
    ancestor_edges = generate_random_edges(7, 16, seed=5)
    source = source_of(
        concept=[
            concept(concept_id, standard="S" if concept_id % 2 else None)
            for concept_id in range(6)
        ],
        concept_relationship=[link(*edge, "Akin to") for edge in akin_edges]
        + [link(*ancestor_edges[0], "has-ancestor")],
        concept_ancestor=[(dst, src, 1, 1) for src, dst in ancestor_edges],
    )
    edges = [(*edge, "a") for edge in akin_edges] + [
        (*edge, "h") for edge in [ancestor_edges[0], *ancestor_edges]
    ]
    paths = [((start,), ()) for start in (1, 3, 5)]
    for rel_type, reverse in chain:
        paths = [
            ((*visited, src if reverse else dst), (*used_edge_ids, edge_id))
            for visited, used_edge_ids in paths
            for edge_id, (src, dst, type_initial) in enumerate(edges)
            if type_initial == rel_type[0].lower()
            and (dst if reverse else src) == visited[-1]
            if edge_id not in used_edge_ids and max(src, dst) < 6
        ]
    expected = [
        (*visited, count)
        for visited, count in Counter(visited for visited, _ in paths).items()
    ]
    steps = [Step(rel_type, ["Ailment"], reverse) for rel_type, reverse in chain]
    assert expected and to_multiset(
        match_chain(graph_view(source), ["Ailment", "Standard"], steps)
    ) == to_multiset(expected)


def test_replacement_chains_handle_long_chains_cycles_and_dead_ends(source_of):
    edges = [
        *pairwise(range(301)),
        *pairwise(range(400, 450)),
        (449, 440),
        (500, 501),
        (500, 502),
        (501, 999),
    ]
    deprecated_ids = [*range(300), *range(400, 450), 500, 501]
    source = source_of(
        concept=[
            concept(300),
            concept(502),
            *(concept(concept_id, invalid="U") for concept_id in deprecated_ids),
        ],
        concept_relationship=[link(*edge, "Superseded by") for edge in edges],
    )
    expected = [
        (concept_id, "resolved", 300, 300 - concept_id) for concept_id in range(300)
    ]
    expected += [(concept_id, "cycle", None, None) for concept_id in range(400, 450)]
    assert to_multiset(traversal.replacement_chains(source)) == to_multiset(
        [*expected, (500, "dead_end", 501, 1), (501, "dead_end", 501, 0)]
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_reference_implementation(spark, iterations):
    out_neighbors = defaultdict(set)
    for src, dst in GRAPH_TOPOLOGIES["sparse"]:
        out_neighbors[src] |= {dst} - {src}
    scores = dict.fromkeys(range(40), 1 / 40)
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(range(40), 0.3 / 40)
        for node, score in previous_scores.items():
            for neighbor in out_neighbors[node] or range(40):
                scores[neighbor] += 0.7 * score / (len(out_neighbors[node]) or 40)
    ranks_df = pagerank(
        nodes(spark), table(spark, GRAPH_TOPOLOGIES["sparse"]), iterations, damping=0.7
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_community_detection_recovers_sparsely_connected_cliques(spark):
    clique_edges = [
        edge
        for start in range(0, 36, 6)
        for edge in combinations(range(start, start + 6), 2)
    ]
    communities_df = detect_communities(
        nodes(spark, 37),
        table(spark, clique_edges + list(pairwise(range(0, 36, 6))) + [(36, 36)]),
    )
    assert to_multiset(communities_df) == to_multiset(
        [(node, node - node % 6, 6) for node in range(36)] + [(36, 36, 1)]
    )


def test_detects_dense_communities_despite_low_initial_modularity_gain(spark):
    edges_df = spark.range(1_600 * 400).selectExpr(
        "id div 400 AS src", "id div 160000 * 400 + id % 400 AS dst"
    )
    communities_df = detect_communities(nodes(spark, 1_600), edges_df)
    assert to_multiset(communities_df) == to_multiset(
        [(node, node - node % 400, 400) for node in range(1_600)]
    )


def test_communities_are_deterministic_and_have_high_modularity(spark, folders):
    rows = concept_communities(spark, folders["medium"]).collect()
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert to_multiset(
            concept_communities(spark, folders["medium"])
        ) == to_multiset(rows)
    _, links = run_sql(
        folders["medium"],
        f"""WITH {sql.VALID_LINKS} SELECT DISTINCT least(src, dst), greatest(src, dst) FROM valid_links
            WHERE src <> dst AND relationship_id NOT IN ('In module', 'Module of')""",
    )
    labels = {row.concept_id: row.community_id for row in rows}
    sizes = Counter(labels.values())
    volumes = Counter(labels[node] for edge in links for node in edge)
    assert all(
        labels[community_id] == community_id <= node and sizes[community_id] == size
        for node, community_id, size in rows
    )
    internal_edge_count = sum(labels[src] == labels[dst] for src, dst in links)
    assert (
        internal_edge_count / len(links)
        - sum((volume / (2 * len(links))) ** 2 for volume in volumes.values())
        > 0.5
    )
