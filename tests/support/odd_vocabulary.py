"""Generate a small random vocabulary with many edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from termweave.operators.profiles import SAMPLE_CONCEPT_ID
from termweave.schemas import SCHEMAS
from termweave.sources.download import TABLE_FILES

BLANK_LIKE_STRINGS = ["", " ", "  padded  ", "NA", "None", "null", "\\N", "007"]
SPECIAL_CHAR_STRINGS = [
    'say "x", twice',
    '"',
    "back\\slash\\",
    "#1",
    "a|b",
    "|",
    "|edge|",
    "tab\there",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "two\rlines", "two\u2028lines"]
NON_ASCII = [
    "Ménière",
    "Me\u0301nière",
    "MÉNIÈRE",
    "\u212aelvin",
    "kelvin",
    "Ａ wide",
    "\U0001f9ea vial",
]
EDGE_CASE_TEXTS = BLANK_LIKE_STRINGS + SPECIAL_CHAR_STRINGS + LINE_BREAKS + NON_ASCII

_WORDS = [
    "mild",
    "Mild",
    "fever",
    "fevers",
    "rash",
    "of",
    "quorvitis",
    "zendrafen",
    "500",
    "MG",
    "tablet",
]
_LISTED_DOMAINS = [
    "Ailment",
    "Body Site",
    "body-site",
    "Standard",
    "??",
    "Shared",
    "Concept",
    "7",
    "",
]
_LISTED_VOCABULARIES = ["KDX9", "KDX10", "Shared", "NA", "None"]
_REVERSE_RELATIONSHIPS = {
    "Has kind": "Kind of",
    "Kind of": "Has kind",
    "Resolves to": "Resolved from",
    "Resolved from": "Resolves to",
    "Superseded by": "Supersedes",
    "Has site": "Has kind",
    "Akin to": "Akin to",
    "In module": "Module of",
    "Has shape (OSK)": "Has__unit",
}
_RELATIONSHIP_TYPES = [
    *_REVERSE_RELATIONSHIPS,
    *["Has kind", "Resolves to", "Superseded by"] * 3,
    "resolves to",
    "has-ancestor",
    "in domain",
    "--",
]
_DATES = [
    date(1970, 1, 1),
    date(2005, 3, 1),
    date(2020, 1, 1),
    date(2025, 12, 31),
    date(2099, 12, 31),
    date(2100, 1, 1),
]
_INVALID_FIELDS = [
    "",
    "x",
    "-1",
    "+1",
    " 1",
    "1.5",
    "1\u2028",
    "\u0661",
    "9" * 19,
    "20230229",
    "00000101",
    "2020-01-01",
]


def generate_edge_case_vocabulary(
    seed: int, concepts: int = 60
) -> dict[str, list[tuple]]:
    """Generate rows for every source table and feed, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    concept_ids = [0, -3, SAMPLE_CONCEPT_ID, 2**40, *range(1, concepts - 3)]
    id_pool = [
        *concept_ids,
        SAMPLE_CONCEPT_ID,
        SAMPLE_CONCEPT_ID,
        9001,
        9002,
        9003,
        9004,
    ]
    release_times = [datetime(2025, 1, 1) + timedelta(weeks=week) for week in range(5)]

    def make_text() -> str:
        return (
            choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.35
            else " ".join(rng.choices(_WORDS, k=rng.randint(1, 4)))
        )

    def make_code() -> str:
        return choice(["", "NA", "007", "7", "A1", "a1", "B2.0", "B20"])

    def make_validity() -> tuple:
        start_date, end_date = (
            (choice(_DATES), choice(_DATES))
            if rng.random() < 0.3
            else (_DATES[1], _DATES[4])
        )
        return start_date, end_date, choice([None] * 6 + ["D", "U", ""])

    def make_concept(concept_id: int) -> tuple:
        domain = choice(
            [
                *_LISTED_DOMAINS,
                "Ailment",
                "Ailment",
                "ailment",
                "unit OF measure",
                "Hygiène",
            ]
        )
        vocabulary = choice([*_LISTED_VOCABULARIES, "KDX9", "KDX10", "kdx9"])
        standard = choice(["S", "S", "S", "S", None, None, None, "C", "s", ""])
        return (
            concept_id,
            make_text(),
            domain,
            vocabulary,
            choice(["Disorder", "Act", "act "]),
            standard,
            make_code(),
            *make_validity(),
        )

    def make_link() -> tuple:
        src = choice(id_pool)
        return (
            src,
            src if rng.random() < 0.06 else choice(id_pool),
            choice(_RELATIONSHIP_TYPES),
            *make_validity(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_revisions(rows: list[tuple]) -> list[tuple]:
        operations = ["upsert", "upsert", "upsert", "delete", "DELETE"]
        return with_duplicates(
            [
                (revision_id, choice(release_times), choice(operations), *row)
                for revision_id, row in enumerate(rng.sample(rows, len(rows)))
            ]
        )

    def make_lookup(lookup_id: int) -> tuple:
        name = choice(concept_rows)[1]
        pos = rng.randint(0, len(name))
        name = choice(
            [
                name,
                name.upper(),
                name[:pos] + "é" + name[pos:],
                name[:pos] + name[pos + 2 :],
                make_text(),
            ]
        )
        values = [
            choice(id_pool),
            name,
            choice([*_LISTED_VOCABULARIES, ""]),
            make_code(),
        ]
        event_time = choice(release_times) + timedelta(hours=choice([-1, 0, 0, 30]))
        return (
            lookup_id,
            event_time,
            choice(["ward", "Ward", "lab", "", None]),
            *(choice([value, None]) for value in values),
        )

    concept_rows = [make_concept(concept_id) for concept_id in concept_ids]
    links = [make_link() for _ in range(9 * concepts)]
    links += [
        (dst, src, _REVERSE_RELATIONSHIPS.get(rel_type, rel_type), *make_validity())
        for src, dst, rel_type, *_ in links[:concepts]
    ]
    links += [
        (src, dst, choice([rel_type, rel_type.lower()]), *make_validity())
        for src, dst, rel_type, *_ in links[:20]
    ]
    tables = {
        "concept": with_duplicates(concept_rows),
        "concept_synonym": with_duplicates(
            [
                (choice(id_pool), make_text(), choice([1, 2, 9001]))
                for _ in range(concepts * 3 // 2)
            ]
        ),
        "concept_relationship": with_duplicates(links),
        "concept_ancestor": with_duplicates(
            [
                (choice(id_pool), choice(id_pool), rng.randint(0, 3), rng.randint(0, 5))
                for _ in range(3 * concepts)
            ]
        ),
        "concept_domain": [
            (domain, make_text(), choice(id_pool)) for domain in _LISTED_DOMAINS
        ],
        "vocabulary": [
            (
                name,
                make_text(),
                choice([None, make_text()]),
                choice([None, ""]),
                choice(id_pool),
            )
            for name in _LISTED_VOCABULARIES
        ],
        "concept_class": [("Disorder", "Disorder", 1), ("Act", "Act", 9002)],
        "relationship_type": [
            (
                rel_type,
                rel_type,
                "N",
                "Y" if rel_type == "Has kind" else "N",
                reverse_type,
                choice(id_pool),
            )
            for rel_type, reverse_type in _REVERSE_RELATIONSHIPS.items()
        ],
        "concept_revision": make_revisions(
            [make_concept(choice(id_pool)) for _ in range(concepts)]
            + concept_rows[:15] * 2
        ),
        "relationship_revision": make_revisions(
            [make_link() for _ in range(concepts)]
            + [(*row[:3], *make_validity()) for row in links[:25] * 2]
        ),
        "concept_lookup": with_duplicates(
            [make_lookup(lookup_id) for lookup_id in range(2 * concepts)]
        ),
    }
    return {
        **tables,
        "download_line": _generate_download_lines(
            rng, {**tables, "drug_strength": [("1", None, "0.5", '"')] * 2}
        ),
    }


def _generate_download_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(value: object) -> str:
        if isinstance(value, date):
            return value.strftime("%Y%m%d")
        if isinstance(value, int):
            return f"{value:0{rng.choice([1, 1, 4])}}"
        return (value or "").replace("\r", " ").replace("\n", " ")

    lines = [("notes.txt", "not a\ttable")]
    for file_name, table in TABLE_FILES.items():
        if table == "concept_class":
            continue
        header = "\t".join(SCHEMAS[table].names)
        non_string_indices = [
            i
            for i, column in enumerate(SCHEMAS[table])
            if column.dataType.simpleString() != "string"
        ]
        file_lines = [header]
        for row in tables[table]:
            fields = [format_field(value) for value in row]
            if non_string_indices and rng.random() < 0.1:
                fields[rng.choice(non_string_indices)] = rng.choice(_INVALID_FIELDS)
            file_lines.append(
                "\t".join(rng.choice([fields] * 18 + [fields[:-1], [*fields, ""]]))
            )
        lines += [(file_name, line) for line in [*file_lines, "", " ", header]]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
