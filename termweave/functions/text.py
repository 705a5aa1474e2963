"""Text normalisation. Only ASCII letters change case, so results are independent of locale and Unicode version."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from termweave.functions.naming import SEPARATORS
from termweave.schemas import LIST_DELIMITER


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def term(text: Column | str) -> Column:
    """Lowercase the text, collapse each run of spaces, tabs and line breaks into one space, and trim it."""
    return F.trim(F.regexp_replace(ascii_lower(text), "[ \t\n\r]+", " "))


def normalize_text(text: Column | str) -> Column:
    """Return the text's ASCII alphanumeric tokens, lowercased and joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, SEPARATORS, " ")))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words produced by `normalize_text` as a sorted array."""
    return F.sort_array(
        F.array_distinct(F.array_remove(F.split(normalize_text(text), " "), ""))
    )


def character_ngrams(text: Column | str, width: int) -> Column:
    """Return the distinct character n-grams of length `width`, without padding."""
    # The lookahead captures overlapping matches; the negative lookahead skips positions inside a surrogate pair.
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(rf"(?s)(?!\p{{Cs}})(?=(.{{{width}}}))"), 1)
    )


def split_list(delimited: Column | str) -> Column:
    """Split a delimited string into an array, keeping empty items. Null becomes an empty array."""
    return F.coalesce(F.split(delimited, re.escape(LIST_DELIMITER)), F.array())
