"""Tests for encoding parity with the tokenizer libraries and for the token count cache."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_key,
    corpus,
    in_key_order,
    make_corpus,
    generate_prose,
)
from tests.support import make_df
from viewmart.llm.token_counts import TokenCountCache, count_tokens
from viewmart.llm.tokenizer import TokenizerFile

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\u2028\u3000\u0301\0Σİ😀.1,!ßÉÿ×",
    " ",
    " ",
    "the",
    "Word",
    "'s",
    "'",
    "<|endoftext|>",
]


def load_reference_encoder(tokenizer_file):
    if tokenizer_file.library == "sentencepiece":
        return SentencePieceProcessor(model_proto=tokenizer_file.content).encode
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_file = TokenizerFile.read(name)
    reference_encode = load_reference_encoder(tokenizer_file)
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
        "".join
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1))
    def assert_token_ids_match(texts):
        assert tokenizer_file.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_token_ids_match()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_encoder(spark, rng, tmp_path, name):
    tokenizer_file = TokenizerFile.read(name)
    texts = [
        "né 😀",
        "a b",
        " a\n\tb ",
        *BLANK_TEXTS,
        "a  <|endoftext|> b",
        generate_prose(rng, 20_000),
    ]
    counts_df = count_tokens(
        corpus(spark, texts),
        tokenizer_file,
        TokenCountCache(spark, str(tmp_path / "cache")),
    )
    reference_encode = load_reference_encoder(tokenizer_file)
    expected = [
        (len((text or "").encode()), len(reference_encode(text or "")))
        for text in in_key_order(texts)
    ]
    assert collect_by_key(counts_df, "n_bytes", "n_tokens") == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = str(tmp_path / "cache")
    cache, (tokenizer_file, other_tokenizer_file) = TokenCountCache(spark, path), map(
        TokenizerFile.read, TOKENIZER_FILES[:2]
    )
    # Seed the cache with a sentinel count no tokenizer would return, so cache hits are detectable.
    seed_rows = [(hashlib.sha256(b"known").digest(), 999)] * 2
    cache.append(
        tokenizer_file,
        make_df(spark, seed_rows, "content_digest BINARY, n_tokens BIGINT"),
    )
    docs = make_corpus(spark, ["known", "new", "new"])
    for _ in range(2):
        assert collect_by_key(
            count_tokens(docs, tokenizer_file, cache), "n_tokens"
        ) == [(999,), (1,), (1,)]
        assert spark.read.parquet(path).count() == 3
    assert collect_by_key(
        count_tokens(docs, other_tokenizer_file, cache), "n_tokens"
    ) == [(1,), (1,), (1,)]
