"""A blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key lie in one 64-byte cache line."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.arrays import to_list_array, sizes_to_offsets, mix64

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def _compute_block_masks(
    hashes: pa.Array, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and a single-bit mask for each word of that block."""
    hashes = hashes.to_numpy()
    shifts = 6 * np.arange(len(_WORD_COLUMNS), dtype=np.uint64)
    return hashes % num_blocks, (
        np.uint64(1) << ((mix64(hashes)[:, None] >> shifts) & 63)
    ).view(np.int64)


def build_bloom_filter(
    keys_df: DataFrame, bits_per_key: int = 16, most_bytes: int = 64 << 20
) -> np.ndarray:
    """Build a Bloom filter on the `key` column. Once it reaches `most_bytes`, more keys raise the false positive rate."""
    num_blocks = max(
        min(
            -(-keys_df.count() * bits_per_key // _BLOCK_BITS),
            8 * most_bytes // _BLOCK_BITS,
        ),
        1,
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in ["block", *_WORD_COLUMNS]))
    def compute_masks(hashes: pa.Array) -> pa.Array:
        block_ids, masks = _compute_block_masks(hashes, num_blocks)
        return pa.StructArray.from_arrays(
            [block_ids, *masks.T], ["block", *_WORD_COLUMNS]
        )

    masks_df = keys_df.select(compute_masks(F.xxhash64("key")).alias("marks")).select(
        "marks.*"
    )
    blocks = (
        masks_df.groupBy("block")
        .agg(*(F.bit_or(name).alias(name) for name in _WORD_COLUMNS))
        .toArrow()
    )
    bloom = np.zeros((num_blocks, len(_WORD_COLUMNS)), np.int64)
    bloom[blocks["block"].to_numpy()] = np.stack(
        [blocks[name].to_numpy() for name in _WORD_COLUMNS], axis=1
    )
    return bloom


def probe_bloom_filter(keys: Column, bloom: np.ndarray) -> Column:
    """Filter an array column to the keys that the Bloom filter might contain. There are no false negatives."""

    @F.arrow_udf("array<boolean>")
    def probe(hashes: pa.Array) -> pa.Array:
        block_ids, masks = _compute_block_masks(hashes.flatten(), len(bloom))
        return to_list_array(
            (bloom[block_ids] & masks).all(axis=1),
            sizes_to_offsets(hashes.value_lengths().to_numpy()),
        )

    might_contain = probe(F.transform(keys, lambda key: F.xxhash64(key)))
    return F.array_compact(
        F.zip_with(keys, might_contain, lambda key, is_hit: F.when(is_hit, key))
    )
