"""Approximate matching of benchmark text in a corpus by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A passage starts at every character of a benchmark item. By the q-gram lemma, a passage of m characters that occurs
with at most e edits shares at least m - q + 1 - qe of its q-grams with the text, on e + 1 adjacent diagonals.
Adjacent passages are indexed together as one excerpt of the item. An excerpt's q-gram hits are counted in
overlapping bands of diagonals, and its passages are aligned only in bands that reach the threshold. An excerpt
contains all q-grams of its passages, so the filter has no false negatives.

The corpus is searched map-side, against one block of excerpts at a time. If the whole benchmark fits in one
block, each text is checked in a single pass and the corpus is neither shuffled nor materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    encode_code_points,
    segment_ids,
    concat_ranges,
    collapse_separators,
)
from termweave.llm.texts import (
    join_results,
    wrap_rows,
    fingerprint,
    map_texts,
    text_or_empty,
    unwrap_rows,
)
from termweave.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_counted,
    scan_together,
)

_MAX_Q = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HIT_BATCH_SIZE = 1 << 19
_BAND_BATCH_SIZE = 1 << 14
_LEAK_FIELDS = ["item_id", "start", "end", "passages", "edits"]


class LeakCriteria(NamedTuple):
    """Thresholds that define a benchmark leak.

    Texts are lowercased and each run of non-alphanumeric characters is replaced with one space. A passage is a
    window of `length` characters starting at any character of an item, or the whole item if it is shorter. A
    shorter line of an item is also a passage, since it may be all that remains of a quote after line deduplication.
    A passage has leaked if it occurs with at most `edit_rate` edits per character. Items and lines of fewer than
    `shortest` characters would match by chance, so they are not searched for on their own.
    """

    length: int = 60
    edit_rate: float = 0.08
    shortest: int = 30


def _hash_qgrams(symbols: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram along the last axis. Collisions only increase hit counts, so no match is missed."""
    num_qgrams = max(symbols.shape[-1] - q + 1, 0)
    qgrams = np.zeros((*symbols.shape[:-1], num_qgrams), np.uint32)
    for offset in range(q):
        qgrams += symbols[..., offset : offset + num_qgrams]
        qgrams *= _HASH_MULTIPLIER
    return qgrams


def _passages_per_excerpt(leak: LeakCriteria) -> int:
    """Return the number of adjacent passages indexed together. This affects search cost, not results."""
    return leak.length // 4


class _BandFilter:
    """A q-gram index over excerpts whose passages have the given `sizes` and `max_edits`."""

    def __init__(
        self, symbols: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray, step: int
    ):
        self.step = step
        self.reach = symbols.shape[1] + 2 * step
        # Choose q so that every passage needs more than q hits, which rarely happens by chance.
        self.q = int((sizes // (max_edits + 2)).min(initial=_MAX_Q))
        self.needed = sizes - self.q + 1 - self.q * max_edits
        qgrams = _hash_qgrams(symbols, self.q)
        rows, offsets = np.nonzero(symbols[:, self.q - 1 :])
        order = np.argsort(qgrams[rows, offsets])
        self.rows = rows[order].astype(np.int32)
        self.offsets = offsets[order].astype(np.int16)
        self.grams = qgrams[self.rows, self.offsets]
        self.shift = max(32 - (32 * len(self.grams) + 1).bit_length(), 7)
        self.occupied = np.zeros(1 << (32 - self.shift), bool)
        self.occupied[self.grams >> self.shift] = True

    def promising_bands(
        self, text: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the excerpt indices and first diagonals of bands with enough q-gram hits, in bounded batches."""
        qgrams = _hash_qgrams(text, self.q)
        positions = np.flatnonzero(self.occupied.take(qgrams >> self.shift))
        first_entries = np.searchsorted(self.grams, qgrams[positions])
        hit_counts = (
            np.searchsorted(self.grams, qgrams[positions], "right") - first_entries
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(hit_counts) // _HIT_BATCH_SIZE, prepend=-1)
        )
        # Extend each chunk so that it fully covers the bands that start in it.
        ends = np.searchsorted(positions, positions[starts[1:]] + self.reach)
        for chunk in map(slice, starts, [*ends, len(positions)]):
            entries = concat_ranges(first_entries[chunk], hit_counts[chunk])
            diagonals = (
                np.repeat(positions[chunk], hit_counts[chunk]) - self.offsets[entries]
            )
            keys = diagonals // self.step * len(self.needed) + self.rows[entries]
            keys, votes = np.unique(
                np.concatenate([keys, keys - len(self.needed)]), return_counts=True
            )
            keys = keys[votes >= self.needed[keys % len(self.needed)]]
            for batch_start in range(0, len(keys), batch_size):
                bands, rows = np.divmod(
                    keys[batch_start : batch_start + batch_size], len(self.needed)
                )
                yield rows, bands * self.step


class _PassageIndex:
    """A search index over the passages in one block of excerpts, which must be sorted by item."""

    def __init__(self, block: pa.Table, leak: LeakCriteria):
        excerpt_texts = block["wording"].to_pylist()
        shifts = block["shifts"].combine_chunks()
        self.length = leak.length
        max_length = leak.length + _passages_per_excerpt(leak) - 1
        self.symbols = (
            np.array(excerpt_texts, f"U{max_length}")
            .view(np.uint32)
            .reshape(-1, max_length)
        )
        sizes = np.minimum(np.count_nonzero(self.symbols, axis=1), leak.length)
        max_edits = (sizes * leak.edit_rate + 1e-9).astype(np.int64)
        # Bands start `step` apart and are twice as wide, so one of them covers all diagonals of an alignment.
        self.step = int(max_edits.max(initial=1))
        # Filter short passages separately: they need a small q, which would give the others many spurious hits.
        self.filters = [
            (
                group,
                _BandFilter(
                    self.symbols[group], sizes[group], max_edits[group], self.step
                ),
            )
            for group in map(
                np.flatnonzero, [sizes < leak.length, sizes == leak.length]
            )
            if len(group)
        ]
        self.counts = shifts.value_lengths().to_numpy()
        self.shifts = shifts.flatten().to_numpy()
        self.bounds, self.excerpts = sizes_to_offsets(self.counts), segment_ids(
            self.counts
        ).astype(np.int32)
        self.sizes, self.budgets = (
            sizes.astype(np.int16)[self.excerpts],
            max_edits.astype(np.int16)[self.excerpts],
        )
        items = (
            block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.item_ids, self.items = (
            items.dictionary,
            items.indices.to_numpy()[self.excerpts],
        )

    def _promising_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages of all excerpts that pass the filter, each with the first diagonal of its band."""
        batch_size = _BAND_BATCH_SIZE // self.counts.max(initial=1)
        for group, band_filter in self.filters:
            for group_indices, diagonals in band_filter.promising_bands(
                text, batch_size
            ):
                excerpt_ids = group[group_indices]
                passage_ids = concat_ranges(
                    self.bounds[excerpt_ids], self.counts[excerpt_ids]
                )
                yield passage_ids, np.repeat(
                    diagonals, self.counts[excerpt_ids]
                ) + self.shifts[passage_ids]

    def _aligned(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a banded alignment and return a (passage, start, end, edits) column per match within the edit limit."""
        width = 2 * self.step
        sizes = self.sizes[passage_ids]
        # Each DP cell packs two values: edits * width + the diagonal on which its alignment started.
        dp_row = np.tile(np.arange(width, dtype=np.int32)[:, None], len(passage_ids))
        region = text.take(
            diagonals + np.arange(self.length + width)[:, None], mode="clip"
        )
        passages = self.symbols[
            self.excerpts[passage_ids],
            self.shifts[passage_ids] + np.arange(self.length)[:, None],
        ]
        for position, symbols in enumerate(passages):
            next_row = dp_row + np.int32(width) * (
                region[position : position + width] != symbols
            )
            np.minimum(next_row[:-1], dp_row[1:] + width, out=next_row[:-1])
            # Any run of insertions is a sum of runs whose lengths are powers of two.
            for run in (1 << power for power in range((width - 1).bit_length())):
                np.minimum(
                    next_row[run:], next_row[:-run] + run * width, out=next_row[run:]
                )
            np.copyto(dp_row, next_row, where=position < sizes)
        edits, start_offsets = np.divmod(dp_row.min(axis=0), width)
        alignments = np.stack(
            [
                passage_ids,
                diagonals + start_offsets,
                diagonals + dp_row.argmin(axis=0) + sizes,
                edits,
            ]
        )
        return alignments[:, edits <= self.budgets[passage_ids]]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items in each text, in the format described by `find_leaks`."""
        symbols, bounds = encode_code_points(texts)
        kept_indices = collapse_separators(symbols)
        # Separate the texts with padding that matches nothing, so an alignment across it exceeds the edit limit.
        gap = 2 * self.step
        kept_bounds = np.searchsorted(kept_indices, bounds)
        text = np.insert(
            np.maximum(symbols[kept_indices], ord(" ")), np.repeat(kept_bounds, gap), 0
        )
        text_starts = kept_bounds + gap * np.arange(1, len(kept_bounds) + 1)
        text[(text_starts[1:] - gap - 1)] = 0
        matches = [
            np.zeros((4, 0), np.int64),
            *(self._aligned(text, *bands) for bands in self._promising_bands(text)),
        ]
        matches = np.concatenate(matches, axis=1)
        matches = np.vstack(
            [
                np.searchsorted(text_starts, (matches[1] + matches[2]) // 2, "right")
                - 1,
                matches,
            ]
        )
        text_ids, passage_ids, starts, ends, edits = matches[
            :, np.lexsort([matches[1], matches[0]])
        ]

        def to_original_offsets(positions: np.ndarray) -> np.ndarray:
            return (
                kept_indices[
                    (positions - gap * (text_ids + 1)).clip(
                        kept_bounds[text_ids], kept_bounds[text_ids + 1] - 2
                    )
                ]
                - bounds[text_ids]
            )

        def is_group_start(values: np.ndarray) -> np.ndarray:
            return np.diff(text_ids * len(self.sizes) + values, prepend=-1) != 0

        group_starts = np.flatnonzero(is_group_start(self.items[passage_ids]))
        leaks = [
            self.item_ids.take(self.items[passage_ids[group_starts]]),
            np.minimum.reduceat(to_original_offsets(starts), group_starts),
            np.maximum.reduceat(to_original_offsets(ends - 1) + 1, group_starts),
            np.add.reduceat(is_group_start(passage_ids), group_starts),
            np.minimum.reduceat(edits, group_starts),
        ]
        leak_bounds = np.searchsorted(text_ids[group_starts], range(len(bounds)))
        return to_list_array(
            pa.StructArray.from_arrays(leaks, _LEAK_FIELDS), leak_bounds
        )


def _build_excerpts(benchmark: DataFrame, leak: LeakCriteria) -> DataFrame:
    """Split items into numbered excerpts with an `item_id`, normalised `wording` and passage offsets (`shifts`).

    Passages are deduplicated per item id.
    """
    stride = _passages_per_excerpt(leak)

    def split_into_excerpts(items: pa.Array) -> pa.Array:
        symbols, bounds = encode_code_points(items)
        excerpts = []
        normalised = np.maximum(symbols, ord(" ")).tobytes().decode("utf-32-le")
        for text, text_start in zip(items.to_pylist(), bounds):
            line_bounds = text_start + sizes_to_offsets(
                [len(line) for line in text.splitlines(keepends=True)]
            )
            lines = [
                " ".join(normalised[start:end].split())
                for start, end in pairwise(line_bounds)
            ]
            item = " ".join(filter(None, lines))
            starts = (
                range(0, max(len(item) - leak.length, 0) + 1, stride)
                if len(item) >= leak.shortest
                else []
            )
            short_lines = [
                line for line in lines if leak.shortest <= len(line) < leak.length
            ]
            excerpts.append(
                [item[start : start + leak.length + stride - 1] for start in starts]
                + short_lines
            )
        return pa.array(excerpts, pa.list_(pa.string()))

    excerpt_text = F.explode(
        map_texts(benchmark.sparkSession, split_into_excerpts, "array<string>")
    )
    shift = F.explode(
        F.sequence(F.lit(0), F.greatest(F.length("wording") - leak.length, F.lit(0)))
    )
    passages = benchmark.select("item_id", excerpt_text.alias("wording")).withColumn(
        "shift", shift
    )
    passages = passages.groupBy(
        "item_id", F.substring("wording", F.col("shift") + 1, leak.length)
    )
    passages = passages.agg(F.min(F.struct("wording", "shift")).alias("first")).select(
        "item_id", "first.*"
    )
    excerpts = passages.groupBy("item_id", "wording").agg(
        F.collect_list("shift").alias("shifts")
    )
    return excerpts.withColumn("excerpt", F.monotonically_increasing_id())


def _iter_block_searches(
    excerpts: DataFrame, num_blocks: int, block_passages: int, leak: LeakCriteria
) -> Iterator[Column]:
    """Yield one column expression per block of `excerpts` that finds each text's leaks from that block."""
    field_types = [
        excerpts.schema["item_id"].dataType.simpleString(),
        "long",
        "long",
        "long",
        "long",
    ]
    leaks_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in zip(_LEAK_FIELDS, field_types))}>>"
    last_excerpt_id = -1
    for _ in range(num_blocks):
        block = (
            excerpts.where(F.col("excerpt") > last_excerpt_id)
            .orderBy("excerpt")
            .limit(block_passages)
        )
        block = block.orderBy("item_id").toArrow()
        last_excerpt_id = int(block["excerpt"].to_numpy().max(initial=last_excerpt_id))
        yield map_texts(
            excerpts.sparkSession, _PassageIndex(block, leak).search, leaks_type
        )


def _find_leaks_per_text(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Scan the corpus once per search and merge the resulting `leaks` by text `fingerprint`."""
    block_results = []
    for search in searches:
        scanned_df = docs.select(
            fingerprint(text_or_empty()).alias("fingerprint"), search.alias("leaks")
        )
        # A plain `inline` would add a filter for empty lists, which would run the search twice per text.
        block_results.append(
            materialize(
                scanned_df.select("fingerprint", F.inline_outer("leaks"))
                .where("end > 0")
                .distinct()
            )
        )
    item_leaks = scan_together(block_results).groupBy("fingerprint", "item_id")
    item_leaks = item_leaks.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("passages").alias("passages"),
        F.min("edits").alias("edits"),
    )
    leaks = F.sort_array(F.collect_list(F.struct(*_LEAK_FIELDS)))
    text_leaks = materialize(
        item_leaks.groupBy("fingerprint").agg(leaks.alias("leaks"))
    )
    drop_scratch_tables(*block_results)
    return text_leaks


def _attach_leaks(
    docs: DataFrame, benchmark: DataFrame, leak: LeakCriteria, block_passages: int
) -> DataFrame:
    """Return each document wrapped as `row`, with the `leaks` found in its text."""
    if not (
        4 <= leak.shortest <= leak.length <= 10_000 and 0 <= leak.edit_rate <= 0.25
    ):
        raise ValueError(
            "Passages need between 4 and 10,000 characters, and an edit rate between 0 and 0.25"
        )
    excerpts, num_excerpts = materialize_counted(_build_excerpts(benchmark, leak))
    num_blocks = max(-(-num_excerpts // block_passages), 1)
    searches = _iter_block_searches(excerpts, num_blocks, block_passages, leak)
    if num_blocks == 1:
        result_df = wrap_rows(docs, leaks=next(searches))
    else:
        keyed_df = wrap_rows(docs, fingerprint=fingerprint(text_or_empty()))
        result_df = join_results(
            keyed_df, _find_leaks_per_text(docs, searches), "fingerprint", "left"
        )
    drop_scratch_tables(excerpts)
    return result_df.withColumn("leaks", F.coalesce("leaks", F.array()))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: LeakCriteria = LeakCriteria(),
    block_passages: int = 100_000,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found anywhere in each text.

    Entries are sorted by `item_id` and hold the code point range [`start`, `end`) spanning the item's leaked
    passages, the number of those `passages`, and their minimum `edits`. At most `block_passages` excerpts, each
    less than 25% longer than a passage, are collected and sent to the executors at a time. A benchmark within that
    limit costs one corpus scan and no corpus shuffle. A larger one costs one scan per block, plus a join of the
    results back to the rows.

    All rows are returned, including duplicates. Null and empty texts have no leaks, and null and empty items match
    nothing. Items that share an id, including a null id, are reported as one.
    """
    return unwrap_rows(
        _attach_leaks(docs, benchmark, leak, block_passages), leaks=F.col("leaks")
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: LeakCriteria = LeakCriteria(),
    block_passages: int = 100_000,
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a leak and return the rest unchanged."""
    return unwrap_rows(
        _attach_leaks(docs, benchmark, leak, block_passages).where(F.size("leaks") == 0)
    )
