"""Pack tokenized documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The chunks are hash-partitioned into pools of
bounded size, which also shuffles the corpus, and each pool is packed in one task. Pools are large enough that
packing them independently wastes barely more space than packing globally would.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    iter_batch_slices,
    to_utf8_bytes,
)
from termweave.llm.crowds import salt_skewed_keys
from termweave.llm.texts import limit_arrow_batch_size, text_or_empty
from termweave.llm.tokens import Tokenizer
from termweave.runtime.session import get_shuffle_partitions

# Cost of a sequence in tokens: a fixed overhead, its length, and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1_024, 2_048, 4_096, 8_192)
}

_ENCODE_BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 256
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, "
    "pieces array<struct<doc_id: long, start: long, length: int>>, tokens array<int>"
)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return each bin's capacity and its item indices into `lengths`.

    `costs` maps each allowed capacity to its cost. Items are placed longest first, into the open bin with the
    tightest fit. If none fits, a new bin is opened with the lowest cost per token that the remaining items could
    fill. Finally, each bin is resized to the cheapest capacity that holds its items.
    """
    bins, open_bins, remaining_tokens = [], [], sum(lengths)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit)
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    bin_totals = (sum(lengths[item] for item in items) for items in bins)
    capacities = (
        min((cost, size) for size, cost in costs.items() if size >= total)[1]
        for total in bin_totals
    )
    return list(zip(capacities, bins))


def _tokenize_into_chunks(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    max_length: int,
    token_dtype: np.dtype,
) -> DataFrame:
    """Tokenize each document, append the end token, and split into binary chunks of at most `max_length` tokens."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"], _ENCODE_BATCH_BYTES)
        ):
            tokenizer = tokenizer or Tokenizer(vocabulary)
            tokens, offsets = tokenizer.encode(rows["text"])
            tokens = np.insert(
                tokens.astype(token_dtype), offsets[1:], tokenizer.end_token
            )
            offsets = offsets + np.arange(len(offsets))
            chunk_counts = -(-np.diff(offsets) // max_length)
            doc_idx, starts = segment_ids(chunk_counts), max_length * concat_ranges(
                0, chunk_counts
            )
            chunks = pa.array(
                [
                    chunk.tobytes()
                    for chunk in np.split(tokens, (offsets[doc_idx] + starts)[1:])
                ]
            )
            yield rows.drop_columns("text").take(doc_idx).append_column(
                "start", starts
            ).append_column("tokens", chunks)

    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select("doc_id", "lane", F.make_valid_utf8("text").alias("text"))
    return docs.mapInArrow(
        tokenize, "doc_id long, lane long, start long, tokens binary"
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per sequence with a unique `sequence_id`, `capacity`, `n_tokens`, `pieces` and unpadded `tokens`.

    `costs` maps each allowed capacity to its cost. Each entry of `pieces` is a chunk of `length` tokens from `doc_id`
    at token offset `start`, listed in the same order as `tokens`. A pool holds about `pool_bytes` of text.

    Every token of every row is packed exactly once, including duplicate rows and rows with null ids. Each text ends
    with the tokenizer's end token, so a null or empty text yields only that token. Ties in length are broken by id
    and content. Columns other than `doc_id` and `text` are ignored, and empty input produces no sequences.
    """
    if not costs or min(costs) < 1:
        raise ValueError("At least one capacity is needed, and each must be positive")
    costs, token_dtype = dict(costs), np.min_scalar_type(max(vocabulary.values()) + 1)
    docs = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.xxhash64("doc_id").alias("key"),
    )
    num_pools = (
        docs.agg(F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)).first()[0]
        or 0
    ) // pool_bytes + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "tokens")]
        )
        capacities, bins = zip(*pack_best_fit(pool["length"].to_pylist(), costs))
        packed = pool.take(np.concatenate(bins))
        bin_offsets = sizes_to_offsets([len(items) for items in bins])
        data, offsets = to_utf8_bytes(packed["tokens"].combine_chunks())
        offsets = offsets[bin_offsets] // token_dtype.itemsize
        pieces = (
            packed.select(["doc_id", "start", "length"])
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "sequence_id": np.arange(len(bins)) * num_pools
                + pool["pool"][0].as_py(),
                "capacity": pa.array(capacities, pa.int32()),
                "n_tokens": np.diff(offsets).astype(np.int32),
                "pieces": to_list_array(pieces, bin_offsets),
                "tokens": to_list_array(
                    data.view(token_dtype).astype(np.int32), offsets
                ),
            }
        )

    chunks = _tokenize_into_chunks(
        salt_skewed_keys(docs, "key", crowd=16), vocabulary, max(costs), token_dtype
    ).withColumns(
        {
            "length": (F.octet_length("tokens") / token_dtype.itemsize).cast("int"),
            "pool": F.pmod(
                F.xxhash64("doc_id", "lane", "start"), F.lit(num_pools)
            ).cast("int"),
        }
    )
    partitioned = chunks.repartitionById(
        min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(pack_pool, _SEQUENCE_SCHEMA)
