"""Tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from termweave.llm.arrays import sizes_to_offsets, concat_ranges, to_utf8_bytes

# Pre-tokenization regex that these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEADS = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ids from a `.tiktoken` rank file, by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.

    The file is only needed on the machine that submits the job.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """Batch BPE encoder. `end_token` is the first id after the vocabulary and can serve as an end-of-text token."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.end_token = max(vocabulary.values()) + 1
        self._encoding = tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
        )
        self._sizes = np.zeros(self.end_token, np.int64)
        self._sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets.

        The split pattern always breaks before a word's leading space, so each distinct word is encoded only once.
        """
        data, text_offsets = to_utf8_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEADS)]] = True
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        first_words = np.searchsorted(word_offsets, text_offsets)

        # Encode words in large chunks. A text's first word may have no leading space, so it starts a new chunk.
        dict_bytes, dict_offsets = to_utf8_bytes(words.dictionary)
        chunk_offsets = np.union1d(
            dict_offsets[word_ids[first_words[first_words < len(word_ids)]]],
            dict_offsets[-1:],
        )
        chunks = (
            str(dict_bytes[start:end].data, "utf-8")
            for start, end in pairwise(chunk_offsets)
        )
        tokens = np.fromiter(
            chain.from_iterable(map(self._encoding.encode_ordinary, chunks)), np.int32
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._sizes[tokens]), dict_offsets
        )
        token_counts = np.diff(token_offsets)[word_ids]
        return (
            tokens[concat_ranges(token_offsets[word_ids], token_counts)],
            sizes_to_offsets(token_counts)[first_words],
        )
