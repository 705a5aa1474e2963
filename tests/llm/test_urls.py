"""Tests for URL canonicalization and filtering. All hosts and credentials are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from termweave.llm.bloom import build_bloom_filter, probe_bloom_filter
from termweave.llm.queries import URL_RULES
from termweave.llm.urls import canonicalize_url, apply_url_rules
from tests.llm.support import (
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support.comparing import to_multiset

RULES_SCHEMA = "host string, path string, verdict string"


def make_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "string(id) AS key")
    bloom = build_bloom_filter(keys_df.where("id < 10000"))
    matched_df = keys_df.where(F.size(probe_bloom_filter(F.array("key"), bloom)) > 0)
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 90
    assert build_bloom_filter(keys_df, most_bytes=640).nbytes == 640


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_url_rules_match_brute_force_even_with_saturated_bloom_filter(
    spark, filter_bytes
):
    rng = random.Random(2)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in itertools.product(["a", "ba", "c"], repeat=depth)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/", "/y"]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(40)
    ]
    pages = [
        (host, path, f"https://{host.upper()}{path}?n={n}")
        for host in hosts
        for path in paths
        for n in range(2)
    ]
    blocklist = {url for *_, url in rng.sample(pages, 60)} | {
        f"http://other/{n}" for n in range(2_000)
    }
    normalized_blocklist = {url.replace("/?", "?") for url in blocklist}
    expected = []
    for host, path, url in pages:
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(
            matches,
            default=(
                0,
                "block" if url.replace("/?", "?") in normalized_blocklist else "allow",
                None,
            ),
        )
        expected.append((url, host, path, rule, verdict))
    pages = make_urls_df(spark, [url for *_, url in pages])
    result_df = apply_url_rules(
        pages,
        table(spark, rules, RULES_SCHEMA),
        make_urls_df(spark, blocklist),
        most_filter_bytes=filter_bytes,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_equivalent_urls_have_same_canonical_url(spark):
    variants = [
        "HTTP://user:pw@WWW.Shop.test.:443/A/?b=2&utm_source=x&a=1#top",
        "https://shop.test/A?a=1&b=2&",
    ]
    canonical_df = make_urls_df(
        spark, [*variants, "http://shop.test/", "shop.test", None]
    ).select(canonicalize_url(F.col("url")))
    assert [url for url, in canonical_df.collect()] == ["shop.test/A?a=1&b=2"] * 2 + [
        "shop.test",
        None,
        None,
    ]


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x/" * 500_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=http://b.net/", "example.net", "", None, "allow"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://É.Example.NET/EN/#/en/", "É.example.net", "/EN/", "net/", "block"),
        (
            f"http://m.example.net{long_path}",
            "m.example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("http://tie.test/a", "tie.test", "/a", "tie.test", "block"),
    ]
    edge_case_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "", None),
        ("tie.test", None, "allow"),
    ]
    rules_df = table(
        spark,
        [*URL_RULES, *URL_RULES, *edge_case_rules, ("TIE.test", "", "block")],
        RULES_SCHEMA,
    )
    pages_df = make_urls_df(spark, [row[0] for row in expected])
    assert to_multiset(
        apply_url_rules(pages_df, rules_df, make_urls_df(spark, [None, ""]))
    ) == to_multiset(expected)


def test_handles_empty_tables_and_clashing_columns(spark):
    assert (
        apply_url_rules(
            make_urls_df(spark, []), table(spark, URL_RULES, RULES_SCHEMA)
        ).count()
        == 0
    )
    pages_df = with_clashing_columns(
        make_urls_df(spark, ["http://a.net/"]), "host", "suspects"
    )
    result_df = apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA))
    assert_clashing_columns_preserved(result_df)
    assert to_multiset(result_df.select("host", "verdict")) == to_multiset(
        [("a.net", "allow")]
    )
