"""Encode text with a pretrained tokenizer file."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from viewmart.llm.word_encoder import LETTERS, PUNCTUATION, WordEncoder

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# Pre-tokenizer used by pretrained tokenizers that drop whitespace and add an end-of-word suffix.
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's bytes, serialized to executors, and the library that loads them."""

    library: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file from ``directory`` (default ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{filename} is neither a .json nor a .model tokenizer")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @cached_property
    def version(self) -> str:
        """SHA-256 digest of the library name, library version and file content."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}".encode() + self.content
        ).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Replace null with an empty string, and collapse whitespace if the tokenizer drops it."""
        text = coalesce(text, lit(""))
        if self.library == "tokenizers" and _drops_whitespace(json.loads(self.content)):
            return trim(regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
        return text

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token IDs, without special tokens, truncation or padding."""
        return _load_encoder(self)(texts)


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.ListArray]:
    if file.library == "sentencepiece":
        return partial(
            _encode_each, SentencePieceProcessor(model_proto=file.content).encode
        )
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(file.content)
    if _splits_at_spaces(config) or _drops_whitespace(config):
        return WordEncoder(tokenizer, config["model"]).encode
    return partial(
        _encode_each, lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _encode_each(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.ListArray:
    return pa.array([encode(text) for text in texts.to_pylist()], pa.list_(pa.uint32()))


def _splits_at_spaces(config: dict) -> bool:
    """Check for a plain byte-level tokenizer that splits between a word and a following space."""
    is_plain = _has_plain_merges(config) and not config["normalizer"]
    return is_plain and _is_byte_level(config["pre_tokenizer"] or {}, splits=True)


def _drops_whitespace(config: dict) -> bool:
    """Check whether the tokenizer encodes words independently and emits no whitespace tokens."""
    normalizer = config["normalizer"] or {}
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        _has_plain_merges(config)
        and pre_tokenizers[:-1] == [_WORD_SPLIT_PRE_TOKENIZER]
        and _is_byte_level(pre_tokenizers[-1], splits=False)
        and all(
            s in _WORDWISE_NORMALIZERS
            for s in normalizer.get("normalizers", [normalizer])
        )
    )


def _is_byte_level(pre_tokenizer: dict, splits: bool) -> bool:
    is_unprefixed = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_unprefixed and pre_tokenizer.get("use_regex", True) == splits


def _has_plain_merges(config: dict) -> bool:
    """Check for merge-only BPE whose added tokens don't affect whitespace or word boundaries."""
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsafe_token_pattern = re.compile(rf"[\s{PUNCTUATION}]|^[{LETTERS}]+$")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or unsafe_token_pattern.search(token["content"])
            for token in config["added_tokens"]
        )
    )
