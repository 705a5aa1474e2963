"""Exact string similarity join by edit distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import ascii_lower
from termweave.operators.buckets import join_on_buckets
from termweave.operators.combining import skew_join, repartition_full_width
from termweave.runtime.scratch import materialize


@dataclass(frozen=True)
class _MaskedSegmentScheme:
    """Blocking scheme that masks some segments of a string and buckets it by the remaining ones.

    At most `edits` segments of a name can differ from a matching query. The two strings are equal once those
    segments are masked in both, allowing for edits that changed their length in the query. The masked text becomes
    the entry's `rest`, which can be bucketed recursively in the same way.
    """

    edits: int

    @property
    def _segments(self) -> int:
        return 2 * self.edits + 1

    def _numbered(self, prefix: str) -> list[str]:
        return [f"{prefix}_{index}" for index in range(self.edits)]

    def _masks(self, max_length_delta: int) -> str:
        """Build a SQL array of every combination of masked (`hidden`) segments and their possible length changes."""
        all_deltas = product(
            range(-max_length_delta, max_length_delta + 1), repeat=self.edits
        )
        valid_deltas = [
            deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_length_delta
        ]
        fields = self._numbered("hidden") + self._numbered("growth")
        masks = [
            ", ".join(
                f"{value} AS {field}"
                for field, value in zip(fields, masked_segments + deltas)
            )
            for masked_segments, deltas in product(
                combinations(range(self._segments), self.edits), valid_deltas
            )
        ]
        return f"array({', '.join(f'struct({mask})' for mask in masks)})"

    def _cuts(self) -> list[str]:
        """Build SQL expressions for the offsets in `rest` that delimit alternating unmasked and masked substrings."""
        offsets = ["0"]
        delta_cols = self._numbered("growth")
        for index, segment_col in enumerate(self._numbered("hidden")):
            for boundary in (0, 1):
                name_offset = f"CAST(({segment_col} + {boundary}) * span DIV {self._segments} AS INT)"
                offsets.append(
                    f"({' + '.join([name_offset, *delta_cols[: index + boundary]])})"
                )
        return [*offsets, "length(rest)"]

    def refine(self, entries: DataFrame, depth: int) -> DataFrame:
        masked = entries.selectExpr(
            "*", f"inline(IF(is_query, {self._masks(self.edits)}, {self._masks(0)}))"
        )
        # Segment boundaries depend on the name's length, which a query infers from its mask's length changes.
        masked = masked.withColumn(
            "span", F.expr(" - ".join(["length(rest)", *self._numbered("growth")]))
        )
        bounds = list(pairwise(self._cuts()))
        has_valid_bounds = " AND ".join(
            ["span >= 0", *(f"{start} <= {end}" for start, end in bounds[1::2])]
        )
        substrings = [
            f"substr(rest, {start} + 1, {end} - {start})" for start, end in bounds
        ]
        signature = ["bucket", "span", *self._numbered("hidden"), *substrings[0::2]]
        return masked.where(has_valid_bounds).selectExpr(
            "text",
            "is_query",
            f"xxhash64({', '.join(signature)}) AS bucket",
            f"concat({', '.join(substrings[1::2])}) AS rest",
            "false AS exhausted",
        )

    def worth_splitting(self, split_threshold: int) -> Column:
        # Another masking round costs far more per query than per name, and isn't selective once `rest` is very short.
        return F.expr(
            f"""count_if(NOT is_query) > {split_threshold / 2} AND count_if(is_query) > {split_threshold / 25}
                AND max(IF(is_query, 0, length(rest))) > {self.edits}"""
        )

    def sides(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            entries.where("is_query").selectExpr("bucket", "text AS query"),
            entries.where("NOT is_query").selectExpr("bucket", "text AS candidate"),
        )


def edit_distance_join(
    queries: DataFrame,
    names: DataFrame,
    max_edits: int = 2,
    split_threshold: int = 2_000,
) -> DataFrame:
    """Return each `query` and `candidate` pair with a Levenshtein `distance` of at most `max_edits`.

    Both inputs must have distinct `text` values. The result may contain duplicate pairs.
    """
    if max_edits < 1:
        raise ValueError(f"At least one edit must be allowed, not {max_edits}")
    texts = queries.selectExpr("text", "true AS is_query").unionByName(
        names.selectExpr("text", "false AS is_query")
    )
    entries = materialize(repartition_full_width(texts)).withColumn(
        "rest", F.col("text")
    )
    candidate_pairs = join_on_buckets(
        entries, _MaskedSegmentScheme(max_edits), split_threshold
    )
    distance = F.levenshtein("query", "candidate", max_edits).alias("distance")
    return candidate_pairs.select("query", "candidate", distance).where("distance >= 0")


def find_closest_concepts(
    queries: DataFrame, concepts: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the concept with the closest name by edit distance for each distinct `query_text`, ignoring ASCII case.

    Ties are broken by the smallest id. Queries with no name within `max_edits` are omitted.
    """
    normalized_queries = queries.select(
        "query_text", ascii_lower("query_text").alias("text")
    )
    names = concepts.groupBy(ascii_lower("concept_name").alias("text")).agg(
        F.min("concept_id").alias("concept_id"),
        F.min_by("concept_name", "concept_id").alias("name"),
    )
    matches = edit_distance_join(
        normalized_queries.select("text").distinct(), names.select("text"), max_edits
    )
    by_query = skew_join(matches, names, {"candidate": "text"}).groupBy(
        F.col("query").alias("text")
    )
    best_matches = by_query.agg(
        F.min(F.struct("distance", "concept_id", "name")).alias("best")
    )
    return skew_join(normalized_queries, best_matches, "text").select(
        "query_text", "best.concept_id", "best.name", "best.distance"
    )
