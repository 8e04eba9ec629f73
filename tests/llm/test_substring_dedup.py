"""Tests comparing suffix arrays and substring deduplication with brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_key,
    corpus,
    replace_random_words,
    in_key_order,
    make_corpus,
    generate_prose,
)
from viewmart.llm.substring_dedup import remove_repeated_substrings
from viewmart.llm.suffix_array import build_suffix_array


def collect_dedup_results(df):
    return [
        (deduped_text, [(span["start"], span["end"]) for span in spans])
        for deduped_text, spans in collect_by_key(df, "kept", "spans")
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff"])).map(b"".join)
)
def test_suffix_array_is_in_lexicographic_order(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert suffix_array == sorted(range(len(data)), key=lambda start: data[start:])


def test_suffix_array_handles_long_run_of_identical_bytes():
    assert build_suffix_array(np.zeros(200_000, np.uint8)).tolist() == list(
        reversed(range(200_000))
    )


def test_substring_dedup_matches_brute_force(spark, rng):
    base_text = generate_prose(rng, 300)
    long_text = generate_prose(rng, 30_000)
    substring = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        base_text,
        replace_random_words(rng, base_text, 6),
        *BLANK_TEXTS,
        "a" * 2_000,
        "né😀 " * 300,
        long_text + long_text[:5_000],
    ]
    # Boundary cases: duplicates of exactly 100 and 99 bytes, and one split across two documents.
    texts += [
        f"<{substring}>",
        f"[{substring}]",
        f"({substring[:99]})",
        substring[:50],
        substring[50:],
        replace_random_words(rng, long_text, 50),
    ]
    deduped_df = remove_repeated_substrings(corpus(spark, texts))
    assert collect_dedup_results(deduped_df) == brute_force.without_repeats(
        in_key_order(texts), 100
    )


@pytest.mark.parametrize(("window", "alphabet"), [(12, "ab"), (3, "abcdefghij\0")])
def test_splitting_skewed_anchors_misses_no_duplicates(spark, rng, window, alphabet):
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(60)]
    deduped_df = remove_repeated_substrings(
        make_corpus(spark, texts), window, max_variants=2
    )
    assert collect_dedup_results(deduped_df) == brute_force.without_repeats(
        texts, window
    )
