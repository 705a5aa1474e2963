"""Check queries against hand-computed results on small tables."""

from __future__ import annotations

from datetime import date, datetime
from math import log

import pytest

from termweave.queries import audits, hierarchy, mappings, releases, traversals
from tests.support.comparing import to_multiset
from tests.support.tables import OPEN, START, concept, link, write_source

REFERENCE_TABLES = {
    "concept_domain": [("Ailment", "Ailment", 1)],
    "vocabulary": [("VOC", "VOC", None, None, 1)],
    "concept_class": [("Class", "Class", 1)],
    "relationship_type": [
        ("Has kind", "", "Y", "Y", "Kind of", 1),
        ("Kind of", "", "Y", "N", "Has kind", 1),
    ],
}


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def lookup(
    lookup_id, concept_id=None, requester=None, vocabulary=None, code=None, on=1
):
    return (lookup_id, day(on), requester, concept_id, None, vocabulary, code)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the reference tables plus the given tables and collects a multiset."""

    def run_query(query, **tables):
        return to_multiset(
            query(
                spark,
                write_source(
                    tmp_path_factory.mktemp("source"), **REFERENCE_TABLES | tables
                ),
            )
        )

    return run_query


def test_reference_audit_checks_every_foreign_key(answer):
    result = answer(
        audits.source_reference_audit,
        concept=[concept(1, domain="ailment", vocabulary="VOC ")] * 2,
        concept_synonym=[(11, "name", 12)],
        concept_relationship=[link(13, 14, "Akin to")],
        concept_ancestor=[(15, 16, 1, 1)],
        concept_domain=[("Ailment", "", 17)],
        vocabulary=[("VOC", "", None, None, 18)],
        concept_class=[("Other", "", 19)],
        relationship_type=[("Has kind", "", "Y", "Y", "Kind of", 0)],
    )
    assert result == to_multiset(
        [
            ("concept", "domain_id", "ailment", 2),
            ("concept", "vocabulary_id", "VOC ", 2),
            ("concept", "concept_class_id", "Class", 2),
            ("concept_synonym", "concept_id", "11", 1),
            ("concept_synonym", "language_concept_id", "12", 1),
            ("concept_relationship", "concept_id_1", "13", 1),
            ("concept_relationship", "concept_id_2", "14", 1),
            ("concept_relationship", "relationship_id", "Akin to", 1),
            ("concept_ancestor", "ancestor_concept_id", "15", 1),
            ("concept_ancestor", "descendant_concept_id", "16", 1),
            ("concept_domain", "domain_concept_id", "17", 1),
            ("vocabulary", "vocabulary_concept_id", "18", 1),
            ("concept_class", "concept_class_concept_id", "19", 1),
            ("relationship_type", "reverse_relationship_id", "Kind of", 1),
            ("relationship_type", "relationship_concept_id", "0", 1),
        ]
    )


def test_column_profile(answer):
    names = ["a,b", "a,b", "", "é😀", None]
    result = answer(
        audits.source_column_profile, concept_synonym=[(10, name, 0) for name in names]
    )
    assert result.total() == 23
    assert ("concept_synonym", "concept_synonym_name", 5, 1, 1, 3, 3, 2, 1) in result
    assert ("concept_synonym", "concept_id", 5, 0, 0, 1, 2, 0, 0) in result
    assert ("concept", "concept_id", 0, 0, 0, 0, None, 0, 0) in result


def test_validity_audit(answer):
    expired_concept = (*concept(2)[:7], START, date(1999, 1, 1), None)
    links = [
        link(2, 1, "Akin to"),
        link(2, 1, "Akin to"),
        link(9, 1, "Kind of", invalid="D"),
    ]
    assert answer(
        audits.validity_audit,
        concept=[concept(1, invalid=""), expired_concept],
        concept_relationship=links,
    ) == to_multiset(
        [
            ("concept", "VOC", "invalid_but_open", 1),
            ("concept", "VOC", "invalid_standard", 1),
            ("concept", "VOC", "ends_before_start", 1),
            ("concept", "VOC", "ended_without_reason", 1),
            ("concept_relationship", "Akin to", "valid_to_invalid", 1),
            ("concept_relationship", "Kind of", "invalid_but_open", 1),
        ]
    )


def test_parallel_and_missing_reverse_edges(answer):
    links = [
        link(1, 2, "Has kind"),
        link(1, 2, "Has kind"),
        link(1, 2, "has-kind", ""),
        link(2, 1, "Kind of", "D"),
    ]
    links += [
        link(1, 9, "Has kind"),
        link(1, 9, "Has kind"),
        link(2, 8, "Has kind"),
        link(8, 2, "Kind of"),
    ]
    tables = {"concept": [concept(1), concept(2)], "concept_relationship": links}
    assert answer(audits.parallel_edges, **tables) == to_multiset(
        [(1, 2, "HAS_KIND", 3, 2, 2)]
    )
    assert answer(audits.missing_reverse_edges, **tables) == to_multiset(
        [
            (1, 2, "Has kind", "Kind of", "withdrawn"),
            (1, 9, "Has kind", "Kind of", "absent"),
        ]
    )


def test_split_synonyms_and_ambiguous_terms(answer):
    tables = {
        "concept": [
            concept(1, "Sore  Knee"),
            concept(2, "other", "Remedy", standard=None),
            concept(3, "third"),
        ],
        "concept_synonym": [
            (1, "a|b|", 0),
            (1, "a", 0),
            (2, " sore\tknee", 0),
            (9, "third", 0),
            (9, "x|y", 0),
        ],
    }
    assert answer(audits.synonym_split_audit, **tables) == to_multiset(
        [(1, 2, 4, 1, 3)]
    )
    assert answer(audits.ambiguous_terms, **tables) == to_multiset(
        [("sore knee", 2, 1, 2, 1)]
    )


def test_load_path_parity_and_bulk_import_preflight(answer):
    tables = {
        "concept": [concept(1), concept(2, domain="??")],
        "vocabulary": [("VOC", "", None, None, 1), ("Ailment", "", None, None, 1)],
        "concept_relationship": [link(1, 2, "Has (x)"), link(1, 9, "--")],
        "concept_ancestor": [(1, 2, 1, 1)],
    }
    assert answer(audits.load_path_parity, **tables) == to_multiset(
        [
            ("IN_DOMAIN", 1, 2, 1),
            ("FROM_VOCABULARY", 1, 2, 1),
            ("HAS_ANCESTOR", 1, 1, 1),
            ("HAS_X", 0, 1, 0),
            ("HAS_X_", 1, 0, 0),
            ("", 0, 1, 0),
        ]
    )
    assert answer(audits.bulk_import_preflight, **tables) == to_multiset(
        [
            ("nodes_domain", "duplicate_id", 1),
            ("nodes_vocabulary", "duplicate_id", 1),
            ("nodes_concept", "empty_label", 1),
            ("rels_in_domain", "ambiguous_end", 1),
            ("rels_in_domain", "missing_end", 1),
            ("rels_semantic", "empty_type", 1),
            ("rels_semantic", "missing_end", 1),
        ]
    )


def test_mappings(answer):
    codes = {3: ("KDX9", "a"), 4: ("KDX9", "b"), 5: ("KDX10", "x"), 6: ("KDX10", "y")}
    mapping_links = [
        link(*endpoints, "Resolves to")
        for endpoints in [(3, 1), (3, 2), (5, 1), (5, 2), (6, 2), (4, 5)]
    ]
    tables = {
        "concept": [
            concept(1, "one"),
            concept(2, "two"),
            *(
                concept(n, vocabulary=vocabulary, standard=None, code=code)
                for n, (vocabulary, code) in codes.items()
            ),
        ],
        "concept_relationship": [
            *mapping_links,
            link(4, 1, "Resolves to", invalid="D"),
        ],
        "concept_ancestor": [(1, 4, 1, 1), (1, 9, 1, 1)],
        "concept_lookup": [
            lookup(9, 1, "lab"),
            *(lookup(n, None, None, "KDX9", c) for n, c in enumerate("aabx")),
        ],
    }
    assert answer(mappings.map_codes_to_standard, **tables) == to_multiset(
        [
            ("KDX9", "a", 2, "mapped", 1, "one", "Ailment"),
            ("KDX9", "a", 2, "mapped", 2, "two", "Ailment"),
            ("KDX9", "b", 1, "unmapped", None, None, None),
            ("KDX9", "x", 1, "unknown_code", None, None, None),
        ]
    )
    assert answer(mappings.mapping_coverage, **tables) == to_multiset(
        [
            ("VOC", "Ailment", 2, 2, 0, 0, 0.0),
            ("KDX9", "Ailment", 2, 0, 1, 1, 0.5),
            ("KDX10", "Ailment", 2, 0, 2, 1, 1.0),
        ]
    )
    expected_crosswalk = [(3, 5, "a", "x", 2, True), (3, 6, "a", "y", 1, False)]
    assert answer(mappings.vocabulary_crosswalk, **tables) == to_multiset(
        expected_crosswalk
    )
    expected_members = [
        ("lab", 1, "requested"),
        ("lab", 4, "descendant"),
        ("lab", 3, "source"),
        ("lab", 5, "source"),
    ]
    assert answer(mappings.concept_set_expansion, **tables) == to_multiset(
        expected_members
    )


# 1 is the parent of 2 and 3, 2 is the parent of 4, and 5 is isolated. The ancestor table omits the transitive pair (1, 4).
HIERARCHY_TABLES = {
    "concept": [concept(concept_id) for concept_id in range(1, 6)],
    "concept_ancestor": [
        (1, 1, 0, 0),
        (1, 2, 1, 1),
        (1, 3, 2, 3),
        (2, 4, 1, 1),
        (2, 4, 1, 1),
    ],
    "concept_relationship": [
        *(link(*endpoints, "Has kind") for endpoints in [(1, 2), (1, 3), (2, 4)]),
        *(link(*endpoints, "Akin to") for endpoints in [(3, 2), (2, 5)]),
        *(link(*endpoints, "Has site") for endpoints in [(1, 5), (2, 5)]),
    ],
    "concept_lookup": [
        lookup(1, 4, "lab"),
        lookup(1, 4, "lab"),
        lookup(2, 2, "ward"),
        lookup(3, 2),
        lookup(4, 9),
    ],
}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            hierarchy.hierarchy_metrics,
            [
                (1, 0, 2, 0, 3, "root"),
                (2, 1, 1, 1, 1, "inner"),
                (3, 1, 0, 3, 0, "leaf"),
                (4, 1, 0, 1, 0, "leaf"),
                (5, 0, 0, 0, 0, "isolated"),
            ],
        ),
        (hierarchy.lookup_rollup, [(4, 1, 1, 1), (2, 2, 3, 2), (1, 0, 2, 1)]),
        (hierarchy.lowest_common_ancestor, [(2, 3, 1, 3, 1), (2, 5, None, None, 0)]),
        (hierarchy.hierarchy_transitivity_gaps, [(4, 1, 1, 2)]),
        (
            hierarchy.inherited_relationships,
            [(1, 5, 1, 0), (2, 5, 2, 0), (3, 5, 1, 2), (4, 5, 2, 1)],
        ),
        (
            hierarchy.hierarchy_closure_drift,
            [(1, 3, 1, 2, "levels"), (1, 4, 2, None, "not_supplied")],
        ),
        (
            hierarchy.hierarchy_root_paths,
            [
                (1, 1, 0, "1"),
                (2, 1, 1, "1/2"),
                (3, 1, 1, "1/3"),
                (4, 1, 2, "1/2/4"),
                (5, 5, 0, "5"),
            ],
        ),
    ],
)
def test_hierarchy(answer, query, expected):
    assert answer(query, **HIERARCHY_TABLES) == to_multiset(expected)


def test_hierarchy_similarity(answer):
    sibling_pair, unrelated_pair = sorted(
        answer(hierarchy.hierarchy_similarity, **HIERARCHY_TABLES)
    )
    assert sibling_pair == pytest.approx(
        (2, 3, log(5 / 3), 2 * log(5 / 3) / (log(5 / 2) + log(5)))
    )
    assert unrelated_pair == (2, 5, 0.0, 0.0)


def test_graph_pattern_matches_path_from_remedy_to_body_site(answer):
    result = answer(
        traversals.graph_pattern_match,
        concept=[
            concept(1, "pill", "Remedy"),
            concept(2),
            concept(3),
            concept(4, "knee", "Body Site"),
        ],
        concept_relationship=[
            link(1, 2, "May ease"),
            link(1, 2, "may-ease", "D"),
            link(3, 4, "Has site"),
        ],
        concept_ancestor=[(2, 3, 1, 1)] * 3 + [(3, 2, 1, 1)],
    )
    assert result == to_multiset([(1, 2, 3, 4, "pill", "knee", 6)])


def test_releases(answer):
    changes = [
        (2, "upsert", concept(1, "overtaken")),
        (2, "upsert", concept(1, "new", invalid="D")),
        (3, "upsert", concept(1, "new", invalid="D")),
        (4, "delete", concept(2)),
        (5, "upsert", concept(4, "born")),
    ]
    tables = {
        "concept": [concept(1, "old"), concept(2, "gone"), concept(3, "same")],
        "concept_relationship": [
            link(*endpoints, "Resolves to") for endpoints in [(3, 1), (2, 3), (4, 3)]
        ],
        "concept_revision": [
            (revision_id, day(release_day), operation, *row)
            for revision_id, (release_day, operation, row) in enumerate(changes)
        ],
        "relationship_revision": [(0, day(2), "upsert", *link(3, 3, "Resolves to"))],
        "concept_lookup": [
            lookup(1, 1, on=1),
            lookup(2, 1, on=2),
            lookup(3, 2, on=9),
            lookup(4, 4, on=4),
        ],
    }
    assert answer(releases.release_diff, **tables) == to_multiset(
        [
            (1, "changed", "concept_name,invalid_reason", "old", "new"),
            (2, "removed", None, "gone", None),
            (4, "added", None, None, "born"),
        ]
    )
    shared_attributes = "Ailment", "VOC", "Class", "S", "c", START, OPEN
    assert answer(releases.concept_history, **tables) == to_multiset(
        [
            (1, 1, None, day(2), "old", *shared_attributes, None),
            (1, 2, day(2), None, "new", *shared_attributes, "D"),
            (2, 1, None, day(4), "gone", *shared_attributes, None),
            (3, 1, None, None, "same", *shared_attributes, None),
            (4, 1, day(5), None, "born", *shared_attributes, None),
        ]
    )
    assert answer(releases.lookup_as_of_request, **tables) == to_multiset(
        [
            (1, 1, "found", None, "old", "S", None),
            (2, 1, "found", 1, "new", "S", "D"),
            (3, 2, "deleted", 3, None, None, None),
            (4, 4, "unknown", None, None, None, None),
        ]
    )
    assert answer(releases.mapping_drift, **tables) == to_multiset(
        [
            (3, 1, "lost", "target"),
            (2, 3, "lost", "concept"),
            (4, 3, "gained", "concept"),
            (3, 3, "gained", "link"),
        ]
    )
