from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from termweave.llm.tokens import SPLIT_PATTERN, Tokenizer, read_vocabulary
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support.comparing import to_multiset

COSTS = {16: 22, 32: 38, 64: 80}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer(vocabulary)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0\u2003\u3000'sat1.é€😀", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_tiktoken(tokenizer, plain_encode, texts):
    tokens, offsets = tokenizer.encode(pa.array(texts))
    assert [
        tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_encode, texts))


def test_best_fit_picks_tightest_bin_opens_cheapest_size_and_downsizes():
    assert pack_best_fit([50, 30, 20, 13, 11, 10, 2], COSTS) == [
        (64, [0, 3]),
        (32, [1, 6]),
        (32, [2, 4]),
        (16, [5]),
    ]
    assert pack_best_fit([40, 40, 40], {48: 50, 64: 60}) == [
        (48, [0]),
        (48, [1]),
        (48, [2]),
    ]


@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_assigns_each_item_once_and_uses_smallest_sufficient_capacity(lengths):
    bins = pack_best_fit(lengths, COSTS)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(lengths))
    )
    for capacity, items in bins:
        assert capacity == min(
            size for size in COSTS if size >= sum(lengths[item] for item in items)
        )


def test_variable_length_packing_beats_fixed_length_and_is_near_lower_bound():
    rng = random.Random(11)
    lengths = [min(int(rng.lognormvariate(6.5, 1.1)) + 1, 8_192) for _ in range(3_000)]
    total_cost = sum(
        SEQUENCE_COSTS[capacity]
        for capacity, _ in pack_best_fit(lengths, SEQUENCE_COSTS)
    )
    lower_bound = sum(
        n * min(cost / size for size, cost in SEQUENCE_COSTS.items() if size >= n)
        for n in lengths
    )
    assert (
        lower_bound
        <= total_cost
        < 1.02 * lower_bound
        < sum(lengths) / 8_192 * SEQUENCE_COSTS[8_192]
    )


def test_packing_preserves_every_token_of_every_row(spark, vocabulary, plain_encode):
    rng = random.Random(9)
    rows = [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(300)]
    rows += [(300, random_text(rng, 100_000)), (301, ""), (302, None), (None, "no id")]
    rows += [(7, "<|endoftext|> é")] * 150
    docs = with_clashing_columns(documents(spark, rows), "tokens", "pool", "start")
    sequences = pack_sequences(docs, vocabulary, COSTS, pool_bytes=100_000).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    unpacked = Counter()
    for sequence in sequences:
        assert (
            sum(piece.length for piece in sequence.pieces)
            == len(sequence.tokens)
            == sequence.n_tokens
        )
        assert sequence.capacity == min(
            size for size in COSTS if size >= sequence.n_tokens
        )
        tokens = iter(sequence.tokens)
        unpacked.update(
            (p.doc_id, p.start, tuple(next(tokens) for _ in range(p.length)))
            for p in sequence.pieces
        )
    encoded = [
        (doc_id, [*plain_encode(text or ""), len(vocabulary)]) for doc_id, text in rows
    ]
    assert unpacked == to_multiset(
        [
            (doc_id, start, ids[start : start + 64])
            for doc_id, ids in encoded
            for start in range(0, len(ids), 64)
        ]
    )


def test_result_is_independent_of_input_partitioning(spark, vocabulary):
    docs = documents(spark, [random_text(random.Random(i), i % 9) for i in range(200)])
    single_partition_df, multi_partition_df = (
        pack_sequences(docs.repartition(num_partitions), vocabulary, COSTS, 20_000)
        for num_partitions in (1, 5)
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)
    assert pack_sequences(documents(spark, []), vocabulary).count() == 0
