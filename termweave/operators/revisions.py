"""Apply and query concept and link revisions. Per key, the latest `released_at` wins; `revision_id` breaks ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.model import Source
from termweave.operators.combining import skew_join, union_all
from termweave.operators.grouping import latest_per_key
from termweave.operators.timelines import (
    RUNNING_MAX,
    RUNNING_MIN,
    RUNNING_SUM,
    bucket_skewed_keys,
    with_running_aggregate,
)
from termweave.schemas import CONCEPT, DELETE, LINK_KEY

VERSION_COLUMNS = ("released_at", "revision_id")

_PROPERTIES = CONCEPT.names[1:]
_MAX_UNSPLIT_TIMELINE_ROWS = 100_000


def to_change_records(revisions: DataFrame) -> DataFrame:
    """Replace `change_kind` with a boolean `deleted` column."""
    return revisions.withColumn(
        "deleted", F.col("change_kind").eqNullSafe(DELETE)
    ).drop("change_kind")


def apply_changes(
    df: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply one upsert or delete per key to `df`, replacing or removing all existing rows with that key."""
    unchanged_rows = skew_join(df, latest_changes, keys, "anti")
    return unchanged_rows.unionByName(
        latest_changes.where("NOT deleted").select(df.columns)
    )


def build_latest_release(source: Source) -> Source:
    """Return `source` with all revisions applied to its concept and relationship tables."""

    def apply_revisions(
        df: DataFrame, revisions: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return apply_changes(
            df,
            latest_per_key(to_change_records(revisions), keys, VERSION_COLUMNS),
            keys,
        )

    return source.replace(
        concept=apply_revisions(
            source.concept, source.concept_revision, ["concept_id"]
        ),
        concept_relationship=apply_revisions(
            source.concept_relationship, source.relationship_revision, LINK_KEY
        ),
    )


def split_revision_batches(revisions: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split `revisions` into at most `max_batches` consecutive `revision_id` ranges."""
    min_id, max_id = revisions.agg(F.min("revision_id"), F.max("revision_id")).first()
    if min_id is None:
        return []
    ids_per_batch = (max_id - min_id) // max_batches + 1
    start_ids = range(min_id, max_id + 1, ids_per_batch)
    return [
        revisions.where(
            F.col("revision_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        for start in start_ids
    ]


def _get_latest_states(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per key, with the concept's properties in a `state` struct that is null for deletes."""
    state = F.when(~F.col("deleted"), F.struct(*_PROPERTIES)).alias("state")
    return latest_per_key(
        to_change_records(revisions).select("concept_id", *VERSION_COLUMNS, state),
        keys,
        VERSION_COLUMNS,
    )


def compute_release_diff(concepts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the concepts that are 'added', 'removed' or 'changed' as the net result of all `revisions`."""
    new_states = _get_latest_states(revisions, ["concept_id"]).selectExpr(
        "concept_id", "state AS new"
    )
    old_concepts = (
        skew_join(concepts, new_states, "concept_id", "semi")
        .select(CONCEPT.names)
        .distinct()
    )
    joined_states = new_states.join(
        old_concepts.select("concept_id", F.struct(*_PROPERTIES).alias("old")),
        "concept_id",
        "left",
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in _PROPERTIES
    )
    return joined_states.where("old IS DISTINCT FROM new").selectExpr(
        "concept_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "old.concept_name AS old_name",
        "new.concept_name AS new_name",
    )


def _build_timeline(concepts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one `state` per concept and release, including the initial load, whose `released_at` is null."""
    return _get_latest_states(
        union_all([revisions, concepts.select(CONCEPT.names)]),
        ["concept_id", "released_at"],
    )


def concept_history(
    concepts: DataFrame, revisions: DataFrame, crowd: int = _MAX_UNSPLIT_TIMELINE_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each concept, with versions valid over [`published_from`, `published_to`).

    Concepts with more than `crowd` releases are split across several tasks to handle skew.
    """
    window_args = "concept_id", ["released_at"]
    states = bucket_skewed_keys(
        _build_timeline(concepts, revisions), "concept_id", "released_at", crowd
    )
    states = with_running_aggregate(
        states, *window_args, "previous", RUNNING_MAX, F.struct("released_at", "state")
    )
    changes = states.where("state IS DISTINCT FROM previous.state")
    changes = with_running_aggregate(
        changes, *window_args, "earlier", RUNNING_SUM, F.isnotnull("state").cast("int")
    )
    changes = with_running_aggregate(
        changes,
        *window_args,
        "published_to",
        RUNNING_MIN,
        F.col("released_at"),
        backwards=True,
    )
    return changes.where("state IS NOT NULL").selectExpr(
        "concept_id",
        "int(coalesce(earlier, 0) + 1) AS version_no",
        "released_at AS published_from",
        "published_to",
        "state.*",
    )


def resolve_lookups_as_of(
    lookups: DataFrame,
    concepts: DataFrame,
    revisions: DataFrame,
    crowd: int = _MAX_UNSPLIT_TIMELINE_ROWS,
) -> DataFrame:
    """As-of join each lookup by id to the concept version that was current at its `requested_at`.

    Requests and releases are unioned into one timeline per concept to avoid comparing every request with every
    release. Timelines with more than `crowd` events are split across several tasks to handle skew.
    """
    requests = lookups.where("concept_id IS NOT NULL").selectExpr(
        "lookup_id", "concept_id", "requested_at AS moment"
    )
    releases = _build_timeline(concepts, revisions).selectExpr(
        "concept_id",
        "released_at AS moment",
        "false AS is_request",
        """struct(released_at, IF(state IS NULL, 'deleted', 'found') AS status, revision_id,
                  state.concept_name AS name, state.standard_concept, state.invalid_reason) AS published""",
    )
    events = union_all(
        [
            releases,
            requests.selectExpr(
                "concept_id", "moment", "true AS is_request"
            ).distinct(),
        ]
    )
    events = bucket_skewed_keys(events, "concept_id", "moment", crowd)
    events = with_running_aggregate(
        events,
        "concept_id",
        ["moment", "is_request"],
        "latest",
        RUNNING_MAX,
        F.col("published"),
    )
    as_of_versions = (
        events.where("is_request")
        .select("concept_id", "moment", "latest.*")
        .drop("released_at")
    )
    resolved_lookups = skew_join(
        requests.distinct(), as_of_versions, ["concept_id", "moment"], "left"
    )
    return resolved_lookups.drop("moment").fillna({"status": "unknown"})
