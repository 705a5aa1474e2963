"""Predict missing links using AMIE-style rule mining on the graph.

A rule states that two concepts connected by a path pattern also have a link of a given type; for example,
"Kind of > Has site" implies "Has site". Its confidence is the fraction of pattern matches that have the link.
Matches without the link become suggestions, with the pattern reported to curators as evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import listing_join, skew_join, tiled_join, union_all
from termweave.operators.ends import drop_dangling_edges
from termweave.operators.grouping import top_k_per_group
from termweave.operators.links import symmetrize_links, get_listed_parents, valid_links
from termweave.runtime.scratch import materialize
from termweave.schemas import LINK_KEY

# Placeholder edge type used in patterns for parent edges from the ancestor table.
LISTED_PARENT = "(listed parent)"

# Pseudocount of negative examples added to every pattern so that rare patterns get low confidence.
_CONFIDENCE_SMOOTHING = 5

_PATH_PATTERN_SQL = "concat(first, ' > ', second) AS pattern"


def _build_one_hop_patterns(edges: DataFrame) -> DataFrame:
    """Return each one-hop `pattern` with the (`src`, `dst`) pairs it matches."""
    reversed_edges = edges.selectExpr(
        "dst AS src", "src AS dst", "concat('reverse of ', step) AS pattern"
    )
    return union_all(
        [
            reversed_edges,
            edges.where(F.col("step") == LISTED_PARENT).withColumnRenamed(
                "step", "pattern"
            ),
        ]
    )


def _build_linked_pairs(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct linked pairs, with the smaller id as `src` and a `kind` id, and the lookup table of kinds.

    A kind is a combination of forward (`there`) and backward (`back`) edge types, with the `count` of pairs that
    have it. The same pair in the opposite direction has the kind id `~kind`.
    """
    pairs = edges.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).agg(
        F.expr("sort_array(collect_list(IF(src < dst, step, NULL))) AS there"),
        F.expr("sort_array(collect_list(IF(src > dst, step, NULL))) AS back"),
    )
    pairs = materialize(pairs.selectExpr("low AS src", "high AS dst", "there", "back"))
    kinds = materialize(
        pairs.groupBy("there", "back")
        .count()
        .withColumn("kind", F.monotonically_increasing_id())
    )
    encoded_pairs = materialize(
        listing_join(pairs, kinds, ["there", "back"]).select("src", "dst", "kind")
    )
    both_directions = (
        "stack(2, kind, there, back, ~kind, back, there) AS (kind, there, back)"
    )
    return encoded_pairs, kinds.selectExpr(both_directions, "count")


def _count_two_hop_paths(edges: DataFrame, kinds: DataFrame) -> DataFrame:
    """Return partial counts of two-hop paths between different concepts per `pattern`, without enumerating paths."""
    inbound = edges.groupBy(
        F.col("dst").alias("middle"), F.col("step").alias("first")
    ).agg(F.expr("count(*) AS ins"))
    outbound = edges.groupBy(
        F.col("src").alias("middle"), F.col("step").alias("second")
    ).agg(F.expr("count(*) AS outs"))
    cycles = kinds.withColumn("first", F.explode("there")).withColumn(
        "second", F.explode("back")
    )
    path_counts = inbound.join(outbound, "middle").selectExpr(
        _PATH_PATTERN_SQL, "double(ins) * outs AS count"
    )
    return union_all(
        [path_counts, cycles.selectExpr(_PATH_PATTERN_SQL, "-count AS count")]
    )


def _count_triangles(pairs: DataFrame) -> DataFrame:
    """Count triangles, grouped by the kinds of their edges `ab`, `bc` and `ac`.

    Each triangle is found once, from its lowest-degree vertex `a`, which avoids pairing up a hub's neighbours.
    """
    degrees = materialize(symmetrize_links(pairs).groupBy("src").count())
    with_degrees = pairs
    for side in ("src", "dst"):
        with_degrees = skew_join(
            with_degrees, degrees.toDF(side, f"{side}_degree"), side
        )
    oriented = with_degrees.withColumn(
        "rises", F.expr("src_degree <= dst_degree")
    ).selectExpr(
        "IF(rises, src, dst) AS a",
        "IF(rises, dst, src) AS b",
        "IF(rises, kind, ~kind) AS ab",
    )
    oriented = materialize(oriented)
    wedges = skew_join(oriented, oriented.toDF("a", "c", "ac"), "a").where("b < c")
    return (
        skew_join(wedges, pairs.toDF("b", "c", "bc"), ["b", "c"])
        .groupBy("ab", "bc", "ac")
        .count()
    )


def _count_closed_paths(pairs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Return partial counts of two-hop paths per `pattern` and `relationship_id` directly linking their endpoints."""
    # Each triangle contains six two-hop paths: one through each vertex, in both directions.
    paths = materialize(_count_triangles(pairs)).selectExpr(
        """stack(6, ab, bc, ac, ~bc, ~ab, ~ac,
                    ac, ~bc, ab, bc, ~ac, ~ab,
                    ~ab, ac, bc, ~ac, ab, ~bc) AS (first_kind, second_kind, link_kind)""",
        "count",
    )
    for kind_col, type_col in {
        "first_kind": "first",
        "second_kind": "second",
        "link_kind": "relationship_id",
    }.items():
        paths = listing_join(
            paths,
            kinds.select("kind", F.explode("there").alias(type_col)),
            {kind_col: "kind"},
        )
    return paths.selectExpr(
        _PATH_PATTERN_SQL, "first", "second", "relationship_id", "count"
    )


def mine_rules(edges: DataFrame) -> DataFrame:
    """Compute the `confidence` with which each `pattern` implies each `relationship_id`.

    `edges` must be deduplicated and contain no self-loops. Two-hop patterns also include their edge types as
    `first` and `second`.
    """
    pairs, kinds = _build_linked_pairs(edges)
    reverse_sql = "transform(back, step -> concat('reverse of ', step))"
    parent_sql = f"filter(there, step -> step = '{LISTED_PARENT}')"
    one_hop = kinds.selectExpr(
        f"explode(concat({reverse_sql}, {parent_sql})) AS pattern", "there", "count"
    )
    one_hop_positives = one_hop.selectExpr(
        "pattern", "explode(there) AS relationship_id", "count"
    )
    positives = union_all([_count_closed_paths(pairs, kinds), one_hop_positives])
    positives = positives.where(F.col("relationship_id") != LISTED_PARENT)
    support = positives.groupBy("pattern", "first", "second", "relationship_id").agg(
        F.sum("count").alias("support")
    )
    counts = union_all(
        [_count_two_hop_paths(edges, kinds), one_hop.select("pattern", "count")]
    ).groupBy("pattern")
    rules = support.join(counts.agg(F.sum("count").alias("count")), "pattern")
    return rules.withColumn(
        "confidence", F.expr(f"support / (count + {_CONFIDENCE_SMOOTHING})")
    ).drop("support", "count")


def _paths(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `src` and `dst` of every path matching a two-hop pattern in `rules`.

    Each pattern matches roughly support / confidence paths.
    """
    patterns = rules.select("first", "second").dropna().distinct()
    second_hops = listing_join(
        edges.selectExpr("src AS middle", "dst", "step AS second"),
        patterns,
        "second",
        "semi",
    )
    first_hops = listing_join(
        edges.selectExpr("src", "dst AS middle", "step AS first"),
        patterns,
        "first",
        "semi",
    )
    # Limit fan-out: replicate a first hop only for patterns whose second hop exists at its destination.
    first_hops = skew_join(
        first_hops,
        second_hops.groupBy("middle").agg(F.collect_set("second").alias("onward")),
        "middle",
    )
    first_hops = listing_join(
        first_hops, patterns, "first", where=F.expr("array_contains(onward, second)")
    )
    join_key = "struct(middle, second) AS joint"
    first_hops = materialize(first_hops.selectExpr("src", "first", join_key))
    paths = tiled_join(
        first_hops, second_hops.selectExpr("dst", join_key), "joint"
    ).withColumn("second", F.col("joint.second"))
    return paths.where("src <> dst").selectExpr("src", "dst", _PATH_PATTERN_SQL)


def suggest_missing_links(
    source: Source, k: int = 10, min_confidence: float = 0.3
) -> DataFrame:
    """Return the top `k` missing links per concept, with the `score` and pattern (`evidence`) of the best rule.

    Links already present in `concept_relationship` are never suggested, even if they have been withdrawn.
    """
    links = union_all(
        [
            valid_links(source.concept_relationship),
            get_listed_parents(source.concept_ancestor),
        ]
    )
    edges = links.where("src <> dst").selectExpr(
        "src", "dst", f"coalesce(relationship_id, '{LISTED_PARENT}') AS step"
    )
    edges = materialize(drop_dangling_edges(edges, source.concept).distinct())
    rules = materialize(mine_rules(edges).where(F.col("confidence") >= min_confidence))
    matches = union_all([_build_one_hop_patterns(edges), _paths(edges, rules)])
    inferred = listing_join(
        matches, rules.select("pattern", "relationship_id", "confidence"), "pattern"
    )
    inferred = inferred.withColumnsRenamed(
        {"src": "concept_id_1", "dst": "concept_id_2"}
    )
    missing = inferred.join(
        source.concept_relationship.select(*LINK_KEY).distinct(), list(LINK_KEY), "anti"
    )
    candidates = missing.groupBy(*LINK_KEY).agg(
        F.max(F.struct("confidence", "pattern")).alias("best")
    )
    candidates = candidates.selectExpr(
        *LINK_KEY, "best.confidence AS score", "best.pattern AS evidence"
    )
    ranked = top_k_per_group(
        candidates,
        ["concept_id_1"],
        [F.desc("score"), "concept_id_2", "relationship_id"],
        k,
    )
    return ranked.select(
        "concept_id_1", "place", "concept_id_2", "relationship_id", "score", "evidence"
    )
