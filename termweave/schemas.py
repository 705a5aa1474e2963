"""Input table schemas and constants for well-known column values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of standard_concept.
STANDARD = "S"
CLASSIFICATION = "C"

# Sentinel valid_end_date for rows that have not expired.
OPEN_END_DATE = "2099-12-31"

# The change_kind of a revision that deletes its row.
DELETE = "delete"

# Default names of the relationship types with special semantics; operators accept overrides as parameters.
RESOLVES_TO = "Resolves to"
SUPERSEDED_BY = "Superseded by"
KIND_OF = "Kind of"

# Separates a concept's synonyms within a single field of the staging and bulk files.
LIST_DELIMITER = "|"

_ID = LongType()
_LEVEL = IntegerType()
_TEXT = StringType()
_DAY = DateType()
_MOMENT = TimestampNTZType()


def _build_schema(*, optional: Iterable[str] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


CONCEPT = _build_schema(
    concept_id=_ID,
    concept_name=_TEXT,
    domain_id=_TEXT,
    vocabulary_id=_TEXT,
    concept_class_id=_TEXT,
    standard_concept=_TEXT,
    concept_code=_TEXT,
    valid_start_date=_DAY,
    valid_end_date=_DAY,
    invalid_reason=_TEXT,
    optional=["standard_concept", "invalid_reason"],
)
CONCEPT_RELATIONSHIP = _build_schema(
    concept_id_1=_ID,
    concept_id_2=_ID,
    relationship_id=_TEXT,
    valid_start_date=_DAY,
    valid_end_date=_DAY,
    invalid_reason=_TEXT,
    optional=["invalid_reason"],
)
_REVISION = _build_schema(revision_id=_ID, released_at=_MOMENT, change_kind=_TEXT)
_DRUG_STRENGTH = [
    "drug_concept_id",
    "ingredient_concept_id",
    "amount_value",
    "amount_unit_concept_id",
]

SCHEMAS: dict[str, StructType] = {
    "concept": CONCEPT,
    "concept_synonym": _build_schema(
        concept_id=_ID, concept_synonym_name=_TEXT, language_concept_id=_ID
    ),
    "concept_relationship": CONCEPT_RELATIONSHIP,
    "concept_ancestor": _build_schema(
        ancestor_concept_id=_ID,
        descendant_concept_id=_ID,
        min_levels_of_separation=_LEVEL,
        max_levels_of_separation=_LEVEL,
    ),
    "concept_domain": _build_schema(
        domain_id=_TEXT, domain_name=_TEXT, domain_concept_id=_ID
    ),
    "vocabulary": _build_schema(
        vocabulary_id=_TEXT,
        vocabulary_name=_TEXT,
        vocabulary_reference=_TEXT,
        vocabulary_version=_TEXT,
        vocabulary_concept_id=_ID,
        optional=["vocabulary_reference", "vocabulary_version"],
    ),
    "concept_class": _build_schema(
        concept_class_id=_TEXT, concept_class_name=_TEXT, concept_class_concept_id=_ID
    ),
    "relationship_type": _build_schema(
        relationship_id=_TEXT,
        relationship_name=_TEXT,
        is_hierarchical=_TEXT,
        defines_ancestry=_TEXT,
        reverse_relationship_id=_TEXT,
        relationship_concept_id=_ID,
    ),
    "drug_strength": _build_schema(
        **dict.fromkeys(_DRUG_STRENGTH, _TEXT), optional=_DRUG_STRENGTH
    ),
    "download_line": _build_schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "concept_revision": StructType(_REVISION.fields + CONCEPT.fields),
    "relationship_revision": StructType(_REVISION.fields + CONCEPT_RELATIONSHIP.fields),
    "concept_lookup": _build_schema(
        lookup_id=_ID,
        requested_at=_MOMENT,
        requester=_TEXT,
        concept_id=_ID,
        concept_name=_TEXT,
        vocabulary_id=_TEXT,
        concept_code=_TEXT,
        optional=[
            "requester",
            "concept_id",
            "concept_name",
            "vocabulary_id",
            "concept_code",
        ],
    ),
}

# The six source tables used to build a graph.
GRAPH_SOURCES = (
    "concept",
    "concept_synonym",
    "concept_domain",
    "vocabulary",
    "concept_relationship",
    "concept_ancestor",
)

# Composite key that identifies a link.
LINK_KEY = ("concept_id_1", "concept_id_2", "relationship_id")

STAGING_COLUMNS: dict[str, list[str]] = {
    "concepts_optimized": [*CONCEPT.names, "synonyms"],
    "domain": SCHEMAS["concept_domain"].names,
    "vocabulary": SCHEMAS["vocabulary"].names,
    "concept_relationship": CONCEPT_RELATIONSHIP.names,
    "concept_ancestor": [
        "descendant_concept_id",
        "ancestor_concept_id",
        "min_levels_of_separation",
        "max_levels_of_separation",
    ],
}


class InputError(ValueError):
    """Raised when a required table or column is missing."""


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `InputError` listing the required columns missing from `table`."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in actual_columns]
    if missing:
        raise InputError(f"{table} lacks the required column(s): {', '.join(missing)}")
    return df
