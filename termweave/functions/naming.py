"""Graph labels and edge types derived from free-text domain and relationship names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termweave.schemas import STANDARD

# Regexes matching the separators within a name. The 'online' edge type style does not treat underscores as separators.
SEPARATORS = "[^A-Za-z0-9]+"
ONLINE_SEPARATORS = "[^A-Za-z0-9_]+"

STANDARD_LABEL = "Standard"
EDGE_TYPE_STYLES = ("bulk", "online")


def node_label(name: Column | str) -> Column:
    """UpperCamelCase that keeps inner capitals: 'unit OF measure' gives 'UnitOFMeasure', null gives ''."""
    parts = F.split(F.coalesce(name, F.lit("")), SEPARATORS)
    capitalised = F.transform(
        parts, lambda part: F.overlay(part, F.upper(F.substring(part, 1, 1)), 1)
    )
    return F.array_join(capitalised, "")


def edge_type(name: Column | str, style: str = "bulk") -> Column:
    """UPPER_SNAKE_CASE: 'Has shape (OSK)' gives 'HAS_SHAPE_OSK', null gives ''.

    The 'online' style neither merges underscores nor trims them, and gives 'HAS_SHAPE_OSK_'.
    """
    name = F.coalesce(name, F.lit(""))
    if style == "bulk":
        return F.upper(F.btrim(F.regexp_replace(name, SEPARATORS, "_"), F.lit("_")))
    if style == "online":
        return F.upper(F.regexp_replace(name, ONLINE_SEPARATORS, "_"))
    raise ValueError(f"style must be one of {EDGE_TYPE_STYLES}, not {style!r}")


def is_standard() -> Column:
    """Return a null-safe check of whether `standard_concept` marks the row as a standard concept."""
    return F.col("standard_concept").eqNullSafe(STANDARD)


def normalize_labels(labels: Column) -> Column:
    """Remove empty strings from an array of labels, then deduplicate and sort it."""
    return F.sort_array(F.array_distinct(F.array_remove(labels, "")))


def concept_labels() -> Column:
    """Return a concept's node labels: Concept, its domain label and, for standard concepts, Standard."""
    standard_label = F.when(is_standard(), STANDARD_LABEL).otherwise("")
    return normalize_labels(
        F.array(F.lit("Concept"), node_label("domain_id"), standard_label)
    )


def format_labels(labels: Column | str = "labels") -> Column:
    """Format a node's labels as a sorted, colon-delimited string, such as 'Concept:Remedy:Standard'."""
    return F.array_join(F.sort_array(labels), ":")
