"""Texts as flat NumPy arrays, for work inside a task.

Many texts share one array, and `bounds` says where they lie in it: text `i` is `bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HashedWords(NamedTuple):
    """The words of some texts: a 64-bit hash of each, and where it starts and ends among the symbols."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """A pseudo-random unsigned 64-bit number for each integer."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges with the given starts and sizes, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list per run of `values`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def iter_batch_slices(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that exceed `most_bytes` by less than one text."""
    before = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 64)[:-1]
    starts = np.flatnonzero(np.diff(before // most_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


def build_byte_alphabet(separators: bytes) -> np.ndarray:
    """A symbol for each byte, with A-Z read as a-z. It is 0 if the pattern `separators` matches the byte."""
    every_byte = [bytes([value]).lower() for value in range(256)]
    return np.array(
        [0 if re.match(separators, byte) else byte[0] + 1 for byte in every_byte],
        np.uint16,
    )


def encode_bytes(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A symbol of `alphabet` for each byte and a 0 after each text, and their bounds."""
    data, bounds = to_utf8_bytes(_append_space(texts))
    return alphabet.take(data), bounds


def encode_code_points(
    texts: pa.Array, wanted: Callable = np.strings.isalnum
) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points, with 0 for each that is not `wanted` and after each text, and their bounds."""
    texts = _append_space(texts)
    points = np.frombuffer(
        str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    used = np.flatnonzero(np.bincount(points, minlength=1)).astype(np.uint32)
    alphabet = np.zeros(used[-1] + 1, np.uint32)
    alphabet[used] = np.strings.lower(used.view("U1")).view(np.uint32) * wanted(
        used.view("U1")
    )
    return alphabet.take(points), sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def collapse_separators(symbols: np.ndarray) -> np.ndarray:
    """The positions that remain when every run of zeros shrinks to the one zero that ends a word."""
    inside = symbols != 0
    inside[1:] |= symbols[:-1] != 0
    return np.flatnonzero(inside)


def split_words(
    symbols: np.ndarray, bounds: np.ndarray, stem: int | None = None
) -> HashedWords:
    """The runs of symbols other than 0. With `stem`, only that many symbols of each word enter its hash."""
    edges = np.flatnonzero(np.diff(symbols != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    factors = mix64(np.arange(sizes.max(initial=0)))
    if stem:
        factors[stem:] = 0
    terms = factors.take(concat_ranges(0, sizes)) * symbols[symbols != 0]
    hashes = mix64(np.add.reduceat(terms, sizes_to_offsets(sizes)[:-1]))
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, bounds))


def hash_word_ngrams(words: HashedWords, width: int) -> np.ndarray:
    """For each word, a hash of the `width` words from it on, or of those that are left in its text."""
    places = np.arange(len(words.hashes)) + segment_ids(np.diff(words.bounds)) * width
    padded = np.zeros(len(words.hashes) + len(words.bounds) * width, np.uint64)
    padded[places] = words.hashes
    grams = words.hashes
    for step in range(1, width):
        grams = grams * GOLDEN_GAMMA + padded[step:].take(places)
    return grams


def unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct values of each run, and their bounds. `values` is sorted in place."""
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values) + 1, bool)
    fresh[1:-1] = values[1:] != values[:-1]
    fresh[bounds] = True
    kept = np.flatnonzero(fresh[:-1])
    return values[kept], np.searchsorted(kept, bounds)
