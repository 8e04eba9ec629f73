"""Tests for the bin packing plan and for round-tripping documents through packed sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import BLANK_TEXTS, corpus, in_key_order, generate_prose
from tests.support import rows
from viewmart.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from viewmart.llm.packing_plan import plan_packing
from viewmart.llm.tokenizer import TokenizerFile


def count_bins(counts, capacity):
    plan = plan_packing(counts, capacity)
    packed_counts = Counter()
    for lengths, n_bins in plan:
        assert n_bins > 0 and 0 < sum(lengths) <= capacity
        for length in lengths:
            packed_counts[length] += n_bins
    assert packed_counts == counts
    return sum(n_bins for _, n_bins in plan)


@settings(max_examples=150, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)))
def test_each_item_is_packed_exactly_once(counts):
    total_length = sum(length * count for length, count in counts.items())
    assert count_bins(counts, 64) <= 2 * total_length // 64 + 1


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    # Classic worst case: best-fit decreasing uses 11/9 times the optimal number of bins.
    assert count_bins({510: 600, 270: 600, 260: 600, 230: 1_200}, 1_000) <= 910


@pytest.mark.parametrize("scale", [1, 10**7])
def test_typical_lengths_need_minimal_padding(scale):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.0, 20_000).astype(int) % 4_096 + 1
    )
    counts = {
        length: scale * count for length, count in Counter(lengths.tolist()).items()
    }
    assert count_bins(counts, 4_096) <= 1.002 * math.ceil(
        scale * int(lengths.sum()) / 4_096
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_documents_round_trip_through_packed_sequences(spark, rng, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    tokenizer_file = TokenizerFile.read("word_bpe_49k.json")
    capacity = 64
    texts = ["a " * n for n in (62, 63, 64, 127)] + [
        *BLANK_TEXTS,
        generate_prose(rng, 5_000),
    ]
    texts += ["the same length"] * 150 + [
        generate_prose(rng, rng.randrange(40)) for _ in range(100)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(spark, texts), tokenizer_file, capacity, end_id=1),
        capacity,
    )
    sequences = {
        sequence_id: np.frombuffer(token_ids, TOKEN_ID_DTYPE)
        for sequence_id, token_ids in rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }

    tokens_by_key = {}
    manifest = rows(
        packed_df, "key", "piece", "start", "length", "sequence_id", "offset"
    )
    for key, piece, start, length, sequence_id, offset in manifest:
        token_ids = tokens_by_key.setdefault(key, [])
        assert start == len(token_ids) == piece * capacity
        token_ids += sequences[sequence_id][offset : offset + length].tolist()
    encode = Tokenizer.from_buffer(tokenizer_file.content).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 1]
        for text in in_key_order(texts)
    ]
    assert list(tokens_by_key.values()) == expected

    sizes = [len(token_ids) for token_ids in sequences.values()]
    assert max(sizes) <= capacity and sum(sizes) == sum(map(len, expected))
    assert len(sizes) <= math.ceil(sum(sizes) / capacity) + 2
