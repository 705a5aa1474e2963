"""Near-duplicate detection with SetSketch LSH banding, a Jaccard estimate filter and exact verification.

Candidate pairs are never materialized. Each LSH bucket is keyed by its smallest node, the pivot, and all buckets
of a pivot form its neighborhood. A task processes a neighborhood and returns only a spanning forest.

A neighborhood that is too large for one task is split into blocks, each including the pivot. The per-block forests
merge a large cluster of true near duplicates in linear time. Cross-block comparisons are then needed only for texts
outside that cluster that share enough shingles to match, and are distributed over tiles. No bucket is truncated.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm import arrays, setsketch
from termweave.llm.texts import (
    join_results,
    wrap_rows,
    fingerprint,
    map_texts,
    text_or_empty,
    unwrap_rows,
)
from termweave.operators.combining import skew_join, repartition_full_width
from termweave.operators.components import connected_components
from termweave.operators.grouping import with_group_aggregates
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
)

_ALPHABET = arrays.build_byte_alphabet(rb"[\x20\x09-\x0D]")


class SimilarityConfig(NamedTuple):
    """Similarity settings and per-task size targets for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of `width`-word shingles,
    or a single shingle if it has fewer words. Two texts match if their sets of 64-bit shingle hashes have a
    Jaccard similarity of at least `threshold`. The sketches miss a pair exactly at the threshold with a
    probability of about 1e-6. A block holds about `block_texts` texts or `block_shingles` shingles.
    """

    threshold: float = 0.8
    width: int = 5
    block_texts: int = 1_000
    block_shingles: int = 500_000


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, with per-text offsets."""
    words = arrays.split_words(*arrays.encode_bytes(texts, _ALPHABET))
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = arrays.hash_word_ngrams(words, width)[
        arrays.concat_ranges(words.bounds[:-1], counts)
    ]
    return arrays.unique_per_segment(shingles, arrays.sizes_to_offsets(counts))


def _meets_threshold(
    common: np.ndarray | Column, total_size: np.ndarray | Column, threshold: float
) -> np.ndarray | Column:
    """Check whether two sets sharing `common` elements meet the Jaccard threshold, using integer arithmetic."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return common * ratio.denominator >= (total_size - common) * ratio.numerator


def _hash_bands(threshold: float) -> Column:
    """Return an array with one hash per LSH band of the `sketch` column."""
    band_bytes = setsketch.choose_band_width(threshold) * setsketch.REGISTER_BYTES
    starts = range(
        1,
        setsketch.NUM_REGISTERS * setsketch.REGISTER_BYTES - band_bytes + 2,
        band_bytes,
    )
    return F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("sketch", start, band_bytes))
            for start in starts
        )
    )


def _find_spanning_links(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the verified matches in a tile, as edges between `label` values."""
    # Sort so that a retried task emits the same edges, since part of its earlier output may already have been read.
    tile = tile.sort_by("node")
    shingles, offsets = build_shingle_sets(
        tile["text"].combine_chunks(), likeness.width
    )
    sizes = np.diff(offsets)
    labels = tile["label"].to_numpy().copy()
    sketches = (
        arrays.to_utf8_bytes(tile["sketch"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(sizes), -1)
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
    _, shingles, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    num_shared = np.add.reduceat(doc_freqs[shingles] > 1, offsets[:-1])
    in_current = np.zeros(len(doc_freqs), bool)
    links = []
    for i, size in enumerate(sizes):
        others = i + np.flatnonzero(labels[i:] != labels[i])
        others = others[
            _meets_threshold(
                np.minimum(num_shared[i], num_shared[others]),
                size + sizes[others],
                likeness.threshold,
            )
        ]
        if not len(others):
            continue
        others = others[(bands[others] == bands[i]).any(axis=1)]
        estimates = setsketch.estimate_jaccard(
            sketches[i], size, sketches[others], sizes[others]
        )
        others = others[estimates >= setsketch.estimate_lower_bound(likeness.threshold)]
        current_ids = shingles[offsets[i] : offsets[i + 1]]
        other_ids = shingles[arrays.concat_ranges(offsets[others], sizes[others])]
        in_current[current_ids] = True
        common = np.add.reduceat(
            in_current[other_ids], arrays.sizes_to_offsets(sizes[others])[:-1]
        )
        in_current[current_ids] = False
        matched_labels = np.unique(
            labels[
                others[
                    _meets_threshold(common, size + sizes[others], likeness.threshold)
                ]
            ]
        )
        links += [(labels[i], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[i]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _links_by_tile(
    placed: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Join tile assignments to candidate texts on `node` and find the spanning edges per (`pivot`, `tile`)."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, likeness)

    with_texts = skew_join(
        placed.select("pivot", "tile", "node", "label"), suspects, "node"
    )
    tiles = repartition_full_width(with_texts, "pivot", "tile").withColumn(
        "bands", _hash_bands(likeness.threshold)
    )
    return tiles.groupBy("pivot", "tile").applyInArrow(find_links, "src long, dst long")


def _merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` with its `label` after merging the labels connected by `links`."""
    merged = connected_components(
        labels.selectExpr("node", "label AS concept_id"), links
    )
    return materialize(merged.select("node", "label"))


def _sketch_distinct_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct text with words: its `node` id, minimum doc id, row count, set size and sketch."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, width)
        sketches = pa.array(
            [row.tobytes() for row in setsketch.sketch_sets(shingles, offsets)]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), sketches], ["n_shingles", "sketch"]
        )

    sketched = docs.withColumn(
        "set",
        map_texts(
            docs.sparkSession, compute_sketches, "n_shingles long, sketch binary"
        ),
    )
    texts = sketched.groupBy("fingerprint", "set.n_shingles", "set.sketch")
    texts = texts.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    return materialize(
        texts.withColumn("node", F.monotonically_increasing_id()).where(
            "n_shingles > 0"
        )
    )


def _num_blocks(load: Column) -> Column:
    return F.ceil(load).cast("long")


def _build_neighborhoods(
    texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return (`pivot`, `node`) rows with their neighborhood's number of `blocks`, and the count with `blocks > 1`."""
    entries = texts.select(
        "node", "n_shingles", F.explode(_hash_bands(likeness.threshold)).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    buckets = materialize(buckets.where("members > 1").drop("members"))
    members = materialize(
        join_results(entries, buckets, "bucket").drop("bucket").distinct()
    )
    # Load is the fraction of a block that a member fills. Use a decimal so that sums don't depend on row order.
    load = F.greatest(
        F.lit(1 / likeness.block_texts), F.col("n_shingles") / likeness.block_shingles
    )
    with_load = members.withColumn(
        "load", F.least(load, F.lit(0.5)).cast("decimal(12, 9)")
    )
    with_load = with_group_aggregates(
        with_load, ["pivot"], blocks=_num_blocks(F.sum("load"))
    )
    result = materialize_counted(with_load, F.expr("blocks > 1"))
    drop_scratch_tables(buckets, members)
    return result


def _prune_candidates(
    oversized: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the members of oversized neighborhoods that have enough non-unique shingles to reach the threshold."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, likeness.width)
        return arrays.to_list_array(hashes.view(np.int64), offsets)

    shingle = F.explode_outer(
        map_texts(oversized.sparkSession, hash_shingles, "array<long>")
    )
    doc_freqs = (
        skew_join(suspects, oversized, "node", "semi")
        .select("node", shingle.alias("shingle"))
        .groupBy("shingle")
    )
    doc_freqs = doc_freqs.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    oversized = skew_join(
        with_group_aggregates(oversized, ["pivot"], smallest=F.min("n_shingles")),
        unique_counts,
        "node",
        "left",
    )
    num_shared = F.expr("n_shingles - coalesce(private, 0)")
    return oversized.where(
        _meets_threshold(
            num_shared,
            F.col("n_shingles") + F.greatest("smallest", num_shared),
            likeness.threshold,
        )
    )


def _build_cross_block_tiles(oversized: DataFrame) -> DataFrame:
    """Assign texts to tiles covering all pairs in a neighborhood, except those within its largest cluster."""
    clusters = oversized.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    layout = clusters.groupBy("pivot").agg(
        F.max_by("label", "load").alias("main"),
        _num_blocks(F.max("load")).alias("main_blocks"),
        _num_blocks(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    assignments = skew_join(
        oversized, materialize(layout.where("other_blocks > 0")), "pivot"
    ).selectExpr(
        "pivot",
        "node",
        "label",
        "IF(label = main, -1 - pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks)) AS block",
        "explode(sequence(IF(label = main, 0, -main_blocks), other_blocks - 1)) AS partner",
    )
    return assignments.withColumn(
        "tile", F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner"))
    )


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Cluster the texts that contain words.

    Returns one row per `fingerprint` with `n_shingles`, the cluster size (`members`) and its representative (`first`).
    """
    if not 0 < likeness.threshold <= 1 or likeness.width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    texts = _sketch_distinct_texts(docs, likeness.width)
    members, num_oversized = _build_neighborhoods(texts, likeness)
    candidate_keys = materialize(
        skew_join(texts.select("node", "fingerprint"), members, "node", "semi")
    )
    candidate_texts = join_results(docs, candidate_keys, "fingerprint").select(
        "node", F.make_valid_utf8("text").alias("text")
    )
    candidates = materialize(
        skew_join(
            candidate_texts.dropDuplicates(["node"]),
            texts.select("node", "sketch"),
            "node",
        )
    )

    blocks = F.expr(
        "explode(IF(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node, pivot), blocks))))"
    )
    assignments = members.select(
        "pivot", "node", F.col("node").alias("label"), blocks.alias("tile")
    )
    labels = _merge_labels(
        candidate_keys.selectExpr("node", "node AS label"),
        _links_by_tile(assignments, candidates, likeness),
    )
    if num_oversized:
        oversized = materialize(
            skew_join(
                _prune_candidates(members.where("blocks > 1"), candidates, likeness),
                labels,
                "node",
            )
        )
        labels = _merge_labels(
            labels,
            _links_by_tile(_build_cross_block_tiles(oversized), candidates, likeness),
        )
        drop_scratch_tables(oversized)

    labeled = join_results(texts, labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    sort_key = F.struct(
        F.isnull("first_id").alias("unnamed"),
        F.col("first_id").alias("doc_id"),
        "fingerprint",
    )
    clusters = with_group_aggregates(
        labeled, ["label"], first=F.min(sort_key), members=F.sum("copies")
    )
    clusters = materialize(
        clusters.select("fingerprint", "n_shingles", "first", "members")
    )
    drop_scratch_tables(texts, members, candidate_keys, candidates, labels)
    return clusters


def _with_fingerprint(docs: DataFrame) -> DataFrame:
    return wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        text=F.col("text"),
        fingerprint=fingerprint(text_or_empty()),
    )


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` marks the rows with that id.
    Null texts and texts without words have no shingles and match nothing. Duplicate rows get the same result, and
    rows that share an id are grouped by text only. A group's `component_id` is null only if all its ids are null.
    """
    docs = _with_fingerprint(docs)
    joined = skew_join(
        docs.select("doc_id", "fingerprint"),
        _cluster_texts(docs, likeness),
        "fingerprint",
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each group of `find_near_duplicate_groups`.

    Ties are broken by row content. Rows without words belong to no group and are all kept.
    """
    docs = _with_fingerprint(docs)
    clusters = _cluster_texts(docs, likeness)
    duplicates = clusters.where("members > 1").selectExpr(
        "fingerprint",
        "fingerprint = first.fingerprint AS leads",
        "first.doc_id AS first_id",
    )
    duplicates = materialize(duplicates)
    drop_scratch_tables(clusters)
    is_representative = F.expr("leads AND doc_id <=> first_id")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Unique ids need no tie-breaking, so the texts go through one join instead of two.
        return unwrap_rows(
            join_results(docs, duplicates, "fingerprint", "anti", ~is_representative)
        )
    representatives = join_results(
        docs, duplicates, "fingerprint", "semi", is_representative
    )
    representatives = representatives.groupBy("fingerprint").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return unwrap_rows(
        join_results(docs, duplicates, "fingerprint", "anti")
        .select("row")
        .unionByName(representatives.select("row"))
    )
