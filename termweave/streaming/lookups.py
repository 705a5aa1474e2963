"""Streaming jobs that resolve and monitor concept lookups.

Each micro-batch first filters the concepts to the requested keys, so the full concept table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.combining import skew_join
from termweave.runtime.scratch import materialize
from termweave.sources.store import Changes, TableStore
from termweave.streaming.feeds import deduplicate_stream, start_store_stream

LOOKUP_ANSWERS = "lookup_answers"
DAILY_MISSES = "daily_misses"

# Each lookup produces one join key, and each concept expands to four.
_JOIN_KEY = ["matched_by", "value", "scope"]
_REQUEST_KEY_EXPRS = (
    """CASE WHEN concept_id IS NOT NULL THEN 'id' WHEN concept_code IS NOT NULL THEN 'code'
            WHEN concept_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by""",
    "coalesce(CAST(concept_id AS STRING), concept_code, concept_name) AS value",
    """IF(concept_id IS NULL AND concept_code IS NOT NULL AND vocabulary_id IS NOT NULL,
          concat('in ', vocabulary_id), 'anywhere') AS scope""",
)
_CONCEPT_KEYS_EXPR = """stack(4,
    'id', CAST(concept_id AS STRING), 'anywhere',
    'code', concept_code, concat('in ', vocabulary_id),
    'code', concept_code, 'anywhere',
    'name', concept_name, 'anywhere') AS (matched_by, value, scope)"""

_CODE_KEY = ["vocabulary_id", "concept_code"]


def _match_requests(requests_df: DataFrame, concepts: DataFrame) -> DataFrame:
    concept_keys_df = concepts.selectExpr("concept_id", _CONCEPT_KEYS_EXPR)
    matched_keys_df = skew_join(
        concept_keys_df, requests_df, _JOIN_KEY, "semi"
    ).distinct()
    matches_df = matched_keys_df.groupBy(_JOIN_KEY).agg(
        F.count("*").alias("matches"), F.min("concept_id").alias("matched_id")
    )
    resolved_df = skew_join(requests_df, matches_df, _JOIN_KEY, "left")
    return resolved_df.selectExpr(
        "lookup_id", "matched_by", "coalesce(matches, 0) AS match_count", "matched_id"
    )


def resolve_lookups(
    lookups: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per lookup to `LOOKUP_ANSWERS`, with its `matched_by`, `match_count` and `matched_id`.

    An ID takes precedence over a code, and a code over a name. A code lookup is scoped to its vocabulary, if given.
    """

    def build_changes(batch_df: DataFrame) -> Changes:
        return Changes(
            append={
                LOOKUP_ANSWERS: _match_requests(
                    materialize(batch_df, store.spark), concepts
                )
            }
        )

    requests_df = deduplicate_stream(
        lookups.selectExpr("lookup_id", *_REQUEST_KEY_EXPRS), "lookup_id"
    )
    return start_store_stream(
        store, LOOKUP_ANSWERS, requests_df, build_changes, interval
    )


def _flag_misses(requests_df: DataFrame, concepts: DataFrame) -> DataFrame:
    matched_codes_df = skew_join(
        concepts.select(_CODE_KEY), requests_df, _CODE_KEY, "semi"
    ).distinct()
    flagged_df = skew_join(
        requests_df,
        matched_codes_df.withColumn("found", F.lit(True)),
        _CODE_KEY,
        "left",
    )
    return flagged_df.selectExpr(
        "request_day",
        "vocabulary_id",
        "1L AS lookup_count",
        "IF(found, 0L, 1L) AS miss_count",
    )


def count_daily_misses(
    lookups: DataFrame,
    concepts: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `DAILY_MISSES`: the number of code lookups and misses per `request_day` and vocabulary.

    A late-arriving lookup updates the counts for its request day, no matter how late it is.
    """

    def build_changes(batch_df: DataFrame) -> Changes:
        flagged_df = _flag_misses(materialize(batch_df, store.spark), concepts)
        counts_df = flagged_df.unionByName(
            store.read(DAILY_MISSES, default=flagged_df.limit(0))
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("lookup_count", "miss_count")]
        return Changes(
            replace={
                DAILY_MISSES: counts_df.groupBy("request_day", "vocabulary_id").agg(
                    *sum_exprs
                )
            }
        )

    code_lookups_df = lookups.dropna(subset=_CODE_KEY).selectExpr(
        "lookup_id", "CAST(requested_at AS DATE) AS request_day", *_CODE_KEY
    )
    return start_store_stream(
        store,
        DAILY_MISSES,
        deduplicate_stream(code_lookups_df, "lookup_id"),
        build_changes,
        interval,
    )
