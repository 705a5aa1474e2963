"""URL filtering against rule lists and blocklists that may be too large to broadcast.

Each blocklisted URL and rule is indexed by a key, and each page URL generates a few lookup keys. A Bloom filter
over the index rules out most pages without a shuffle. Only the candidate matches go through an exact hash join
with the index, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.bloom import build_bloom_filter, probe_bloom_filter
from termweave.llm.texts import ascii_lower, join_results, wrap_rows, unwrap_rows
from termweave.operators.combining import skew_join, union_all
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Stripped when normalizing a host: credentials, a leading "www.", a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?$"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)="


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Normalizes the host, drops the scheme, fragment, trailing slashes and tracking parameters, and sorts the query.
    """
    host, path, query = _parse_url(url)
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(
        F.regexp_replace(host, _HOST_STRIP_PATTERN, ""), F.rtrim(path, F.lit("/"))
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("#"), path)


def _build_rule_index(
    rules: DataFrame, blocklist: DataFrame | None
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the highest-priority `entry` per `key`, and the rules' distinct (host depth, path length) pairs."""
    rules = rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("depth"), F.length(path).alias("length")
    )
    entries = [
        rules.select(
            _rule_key(host, path).alias("key"),
            F.concat(host, path).alias("rule"),
            "verdict",
            shape.alias("shape"),
        )
    ]
    if blocklist is not None:
        blocked_urls = blocklist.select(
            canonicalize_url(F.col("url")).alias("key"), F.lit(BLOCK).alias("verdict")
        )
        entries.append(blocked_urls.dropna())
    entry = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    merged = union_all(entries).groupBy("key", "shape").agg(F.max(entry).alias("entry"))
    rule_index, metrics = materialize_with_metrics(
        merged, shapes=F.collect_set("shape")
    )
    return rule_index, sorted(map(tuple, metrics["shapes"]))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: int = 16,
    most_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, if any, and a `verdict`.

    `rules` has `host`, `path` and `verdict` ("allow" or "block") columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, and "block" wins ties. A page
    with no matching rule is blocked if its canonical URL matches that of a `url` in `blocklist`, and allowed otherwise.

    A URL that is null or lacks "://" gets an empty host and path and is allowed. All pages are returned, including
    duplicates. Entries without a host or a valid verdict are ignored, and a null rule path matches every path. The
    Bloom filter size affects how many pages reach the join, but never the verdicts.
    """
    rule_index, shapes = _build_rule_index(rules, blocklist)
    host, path, _ = _parse_url(F.col("url"))
    canonical_url = (
        F.lit(None).cast("string")
        if blocklist is None
        else canonicalize_url(F.col("url"))
    )
    prefixes = (
        _rule_key(F.substring_index("host", ".", -depth), F.substring("path", 1, n))
        for depth, n in shapes
    )
    pages = wrap_rows(pages, host=host, path=path, whole=canonical_url)
    pages = pages.withColumn(
        "keys", F.array_distinct(F.array_compact(F.array("whole", *prefixes)))
    )
    bloom = build_bloom_filter(rule_index, bits_per_key, most_filter_bytes)
    pages = pages.withColumn("suspects", probe_bloom_filter(F.col("keys"), bloom))
    unmatched = pages.where(F.size("suspects") == 0)
    candidates = pages.where(F.size("suspects") > 0)

    # Pages from a hot host share the same candidate keys, so deduplicate them to one row before the join.
    candidate_keys = (
        candidates.select("suspects")
        .distinct()
        .withColumn("key", F.explode("suspects"))
    )
    matches = skew_join(
        candidate_keys, rule_index.select("key", "entry").hint("shuffle_hash"), "key"
    )
    best_matches = materialize(
        matches.groupBy("suspects").agg(F.max("entry").alias("entry"))
    )
    drop_scratch_tables(rule_index)
    return unwrap_rows(
        union_all(
            [unmatched, join_results(candidates, best_matches, "suspects", "left")]
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("entry.rule"),
        verdict=F.coalesce("entry.verdict", F.lit(ALLOW)),
    )
