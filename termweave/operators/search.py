"""Keyword search over concept names and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import distinct_words
from termweave.model import Source
from termweave.operators.combining import (
    LARGEST_KEY_TABLE_BYTES,
    filter_by_known_concepts,
    listing_join,
    skew_join,
    tiled_join,
    union_all,
)
from termweave.operators.grouping import top_k_per_group
from termweave.runtime.scratch import materialize


def get_concept_texts(source: Source) -> DataFrame:
    """Return one (`concept_id`, `text`) row per name and synonym of each known concept, keeping duplicates."""
    synonyms = filter_by_known_concepts(
        source.concept_synonym, source.concept, ["concept_id"]
    )
    return union_all(
        [
            source.concept.selectExpr("concept_id", "concept_name AS text"),
            synonyms.selectExpr("concept_id", "concept_synonym_name AS text"),
        ]
    )


def _select_blocking_words(
    word_sets: DataFrame, postings: DataFrame, common: int
) -> DataFrame:
    """Select the rarest `word` of each `wanted` set, plus the `second` rarest if the first occurs over `common` times.

    Sets containing a word that occurs in no term are dropped, since they cannot match.
    """
    frequencies = postings.groupBy("word").count()
    query_word_counts = skew_join(
        word_sets.withColumn("word", F.explode("wanted")), frequencies, "word", "left"
    )
    ranked_words = query_word_counts.groupBy("wanted").agg(
        F.sort_array(F.collect_set(F.struct("count", "word"))).alias("rarest")
    )
    return ranked_words.where("rarest[0].count IS NOT NULL").selectExpr(
        "wanted",
        "rarest[0].word AS word",
        f"IF(rarest[0].count > {common} AND size(rarest) > 1, rarest[1].word, '') AS second",
    )


def search_terms(
    queries: DataFrame,
    texts: DataFrame,
    k: int = 5,
    common: int = 100,
    tile_rows: int = 1_000,
) -> DataFrame:
    """Return the top `k` concepts per distinct `query_text` whose text has all query words and the fewest extra words.

    Each query is blocked on its rarest word, or on its two rarest if more than `common` texts contain the first.
    Every match contains those words, so the result is exact. Blocking keys that are skewed among both texts and
    queries are joined in tiles of about `tile_rows` by `tile_rows` rows.
    """
    tokenized_queries = queries.select(
        "query_text", distinct_words("query_text").alias("wanted")
    )
    # Ties are broken by smallest id, so only the first k concepts with the same words can reach the top k.
    terms = texts.select("concept_id", distinct_words("text").alias("words")).distinct()
    terms = top_k_per_group(terms, ["words"], ["concept_id"], k).drop("place")
    terms = materialize(terms.withColumn("term", F.monotonically_increasing_id()))
    postings = terms.withColumn("word", F.explode("words"))
    blocking_key = F.xxhash64("word", "second").alias("anchor")
    query_blocks = materialize(
        _select_blocking_words(
            tokenized_queries.select("wanted"), postings, common
        ).select("*", blocking_key)
    )

    # Only the few common words can start a pair, so each term's word pairs are generated without a shuffle.
    pair_first_words = materialize(
        query_blocks.where("second <> ''")
        .selectExpr("word", "true AS paired")
        .distinct()
    )
    term_blocks = listing_join(
        postings, pair_first_words, "word", "left", most_bytes=LARGEST_KEY_TABLE_BYTES
    )
    term_blocks = term_blocks.withColumn(
        "second", F.expr("explode(IF(paired, array_append(words, ''), array('')))")
    )
    # Shuffle only the term id and hashed blocking key, then join the words back for the keys that a query uses.
    query_keys = materialize(query_blocks.select("anchor").distinct())
    matched_term_keys = listing_join(
        term_blocks.select("term", blocking_key),
        query_keys,
        "anchor",
        "semi",
        most_bytes=LARGEST_KEY_TABLE_BYTES,
    )
    candidate_terms = materialize(skew_join(matched_term_keys, terms, "term"))
    matches = tiled_join(
        candidate_terms, query_blocks.select("anchor", "wanted"), "anchor", tile_rows
    )
    matches = matches.where(F.size(F.array_except("wanted", "words")) == 0).groupBy(
        "wanted", "concept_id"
    )
    scored_matches = matches.agg(
        F.min(F.size("words") - F.size("wanted")).alias("extra_words")
    )
    top_matches = top_k_per_group(
        scored_matches, ["wanted"], ["extra_words", "concept_id"], k
    )
    return skew_join(tokenized_queries, top_matches, "wanted").select(
        "query_text", "place", "concept_id", "extra_words"
    )
