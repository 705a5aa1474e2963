"""Suggest standard concepts for source concepts, based on their names, synonyms and existing mappings.

The model is a decision list. Its features (the `cue` column) are small sets of a text's rarest words. Each text
with a known target votes for that target under each of its features, and a source concept is assigned the targets
of its most reliable features. There is no pairwise text comparison, so the cost is linear in the total word count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import ascii_lower, distinct_words
from termweave.learning.splits import is_held_out
from termweave.model import Source
from termweave.operators.combining import filter_by_known_concepts, skew_join, union_all
from termweave.operators.grouping import top_k_per_group
from termweave.operators.links import is_valid_standard
from termweave.operators.mappings import get_standard_mappings
from termweave.runtime.scratch import materialize
from termweave.schemas import RESOLVES_TO

# Weight of a synonym relative to a name, and of a domain-agnostic feature relative to a domain-specific one.
_SYNONYM_WEIGHT = 0.5
_ANY_DOMAIN_WEIGHT = 0.6

# Matches an abbreviation with its trailing full stop, or a word.
_TOKEN_PATTERN = r"\p{Alpha}++\.|\p{Alnum}+"
_MIN_ABBREVIATION_LENGTH = 4

# Pseudocount added to each feature's vote total so that a single weak vote does not yield full confidence.
_VOTE_SMOOTHING = 0.5

# Domain-specific features: the rarest 1, 2, 3... words, and the rarest word paired with each other word.
# Domain-agnostic features: the rarest word, and all words. Strength scales with the fraction of the text covered.
_FEATURES_SQL = f"""inline(concat(
    transform(words, (word, i) -> struct(xxhash64(domain_id, slice(words, 1, i + 1)) AS cue, i + 1D AS covered)),
    transform(slice(words, 3, size(words)), word -> struct(xxhash64(domain_id, words[0], word) AS cue, 2D AS covered)),
    array(struct(xxhash64(words[0]) AS cue, {_ANY_DOMAIN_WEIGHT}D AS covered),
          struct(xxhash64(words) AS cue, {_ANY_DOMAIN_WEIGHT}D * size(words) AS covered))))"""


def _build_lexicon(targets: DataFrame) -> DataFrame:
    """Map each hashed `spelling` of a word in the target names to its `word` hash and frequency (`uses`).

    Spellings include prefixes followed by a full stop. Each such abbreviation maps to its most frequent expansion.
    """
    word_counts = (
        targets.select(F.explode(distinct_words("concept_name")).alias("word"))
        .groupBy("word")
        .count()
    )
    prefix_lengths = (
        f"sequence(least({_MIN_ABBREVIATION_LENGTH}, length(word)), length(word))"
    )
    spellings = word_counts.selectExpr(
        f"explode(array_append(transform({prefix_lengths}, n -> concat(left(word, n), '.')), word)) AS spelling",
        "struct(count AS uses, xxhash64(word) AS word) AS entry",
    )
    return spellings.groupBy(F.xxhash64("spelling").alias("spelling")).agg(
        F.max("entry").alias("entry")
    )


def _tokenize_by_rarity(
    concepts: DataFrame, synonyms: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Tokenise each concept name and synonym into the `words` found in the lexicon, sorted rarest first."""
    synonyms = skew_join(
        synonyms, concepts.select("concept_id", "domain_id").distinct(), "concept_id"
    )
    texts = union_all(
        df.select(
            "concept_id",
            "domain_id",
            ascii_lower(column).alias("text"),
            F.lit(weight).alias("weight"),
        )
        for df, column, weight in (
            (concepts, "concept_name", 1.0),
            (synonyms, "concept_synonym_name", _SYNONYM_WEIGHT),
        )
    )
    tokens = texts.withColumn(
        "spelling", F.explode(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
    )
    tokens = tokens.withColumns(
        {name: F.xxhash64(name) for name in ("spelling", "text")}
    )
    by_text = skew_join(tokens, lexicon, "spelling", "left").groupBy(
        "concept_id", "domain_id", "text"
    )
    by_text = by_text.agg(
        F.max("weight").alias("weight"),
        F.sort_array(F.collect_set("entry"))["word"].alias("words"),
    )
    return by_text.where("size(words) > 0").drop("text")


def _extract_features(texts: DataFrame, id_col: str) -> DataFrame:
    """Explode `texts` into one row per feature, with `id_col`, `cue` and `strength`.

    Each text produces many rows, so apply joins before calling this.
    """
    return texts.selectExpr("*", _FEATURES_SQL).selectExpr(
        id_col, "cue", "weight * covered / size(words) AS strength"
    )


def suggest_mappings(
    source: Source, k: int = 3, link_type: str = RESOLVES_TO
) -> DataFrame:
    """Return up to `k` valid standard `target_id`s, each with a `score`, per concept with a null `standard_concept`.

    Mappings of `held_out` source concepts are excluded from training so they can be used for evaluation.
    """
    is_source = F.isnull("standard_concept")
    held_out = is_held_out(F.col("concept_id"))
    sources = source.concept.where(is_source)
    targets = source.concept.where(is_valid_standard())
    train = filter_by_known_concepts(
        get_standard_mappings(source, link_type),
        sources.where(~held_out),
        ["concept_id"],
    )
    labels = materialize(
        train.unionByName(
            targets.selectExpr("concept_id", "concept_id AS target_id").distinct()
        )
    )

    concepts = source.concept.where(is_source | is_valid_standard())
    texts = materialize(
        _tokenize_by_rarity(
            concepts, source.concept_synonym, materialize(_build_lexicon(targets))
        )
    )
    # Decimal sums don't depend on row order, which keeps suggestions deterministic.
    vote = F.max(F.pow("strength", 2)).cast("decimal(8, 7)").alias("vote")
    train_features = _extract_features(
        skew_join(texts, labels, "concept_id"), "target_id"
    )
    votes = materialize(train_features.groupBy("cue", "target_id").agg(vote))
    # Pruning is safe: a target is scored by its best feature, so it can't reach a source's top k through a feature
    # for which it ranks outside the top k.
    top_targets = top_k_per_group(
        votes, ["cue"], [F.desc("vote"), "target_id"], k
    ).drop("place")
    rules = top_targets.join(
        votes.groupBy("cue").agg(F.sum("vote").cast("double").alias("turnout")), "cue"
    )

    source_features = _extract_features(
        filter_by_known_concepts(texts, sources, ["concept_id"]), "concept_id"
    )
    candidates = skew_join(source_features, rules, "cue").groupBy(
        "concept_id", "target_id"
    )
    scores = candidates.agg(
        F.expr(f"max(strength * vote / (turnout + {_VOTE_SMOOTHING}D)) AS score")
    )
    suggestions = top_k_per_group(
        scores, ["concept_id"], [F.desc("score"), "target_id"], k
    )
    return suggestions.select(
        "concept_id", "place", "target_id", "score", held_out.alias("held_out")
    )
