"""Batch byte-pair encoding (BPE) that encodes each distinct word once.

The tokenizer library's runtime is dominated by overhead on every word occurrence. This module
splits texts at guaranteed token boundaries and deduplicates the segments. Plain words are encoded
with vectorized BPE using the tokenizer file's merges, and all other segments fall back to the
library. The resulting token IDs are identical to the library's.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewmart.llm.tasks import concat_bytes, offsets, concat_ranges, split_bytes

LETTERS = "".join(
    char for char in map(chr, [*range(128), *range(192, 256)]) if char.isalpha()
)
PUNCTUATION = ".,;:!?#$%&*"

_PLAIN_WORD_PATTERN = f"^ ?[{LETTERS}]{{1,24}}$"
# UTF-8 lead byte shared by all non-ASCII characters in LETTERS.
_UTF8_LEAD_BYTE = 0xC3
_NO_SYMBOL = -1


class WordEncoder:
    """Encoder for byte-level tokenizers that split at word ends and before trailing punctuation."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._tokenizer = tokenizer
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pa.array(
            [vocab[a] << 32 | vocab[b] for a, b in pairs], pa.int64()
        )
        self._merged = np.array([vocab[a + b] for a, b in pairs])
        # Initial token ID for each byte, in word-internal and word-final position.
        self._inner, self._final = np.full((2, 256), _NO_SYMBOL)
        for letter in LETTERS:
            for byte, symbol in zip(
                letter.encode(), self._spelling(letter), strict=True
            ):
                self._inner[byte] = vocab[symbol]
                self._final[byte] = vocab[symbol + word_suffix]
        self._inner[ord(" ")] = vocab.get(self._spelling(" a")[:-1], _NO_SYMBOL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.append(_find_safe_token_boundaries(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_bytes(data, boundaries).view(pa.string()).dictionary_encode()

        is_plain = pc.match_substring_regex(segments.dictionary, _PLAIN_WORD_PATTERN)
        fallback_ids = [
            self._tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in segments.dictionary.filter(pc.invert(is_plain)).to_pylist()
        ]
        plain_ids = self._encode_plain(segments.dictionary.filter(is_plain))
        inverse_order = np.argsort(
            np.argsort(is_plain.to_numpy(False), kind="stable"), kind="stable"
        )
        ids = pa.concat_arrays(
            [pa.array(fallback_ids, plain_ids.type), plain_ids]
        ).take(inverse_order[segments.indices])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _spelling(self, text: str) -> str:
        """Normalize and pre-tokenize a single word into the form the BPE model receives."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        [(pre_token, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return pre_token

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, merging each active word's leftmost best-ranked pair per pass."""
        data, word_offsets = concat_bytes(words)
        symbols = self._inner[data]
        symbols[word_offsets[1:] - 1] = self._final[data[word_offsets[1:] - 1]]
        lengths = np.diff(word_offsets) - (symbols[word_offsets[:-1]] == _NO_SYMBOL)
        symbols = symbols[symbols != _NO_SYMBOL]

        ids = np.empty(len(data), np.uint32)
        token_counts = np.zeros(len(words), np.int64)
        active_words = np.arange(len(words))
        no_merge_rank = len(self._merged)
        while len(active_words):
            symbol_offsets = offsets(lengths)
            pairs = symbols << 32
            pairs[:-1] |= symbols[1:]
            ranks = (
                pc.index_in(pairs, self._pairs)
                .fill_null(no_merge_rank)
                .to_numpy()
                .astype(np.int64)
            )
            ranks[symbol_offsets[1:] - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), symbol_offsets[:-1]
            )
            has_merge = best_pairs >> 32 < no_merge_rank
            keep_mask = np.repeat(has_merge, lengths)

            finished_words = active_words[~has_merge]
            token_counts[finished_words] = lengths[~has_merge]
            ids[
                concat_ranges(
                    word_offsets[finished_words], token_counts[finished_words]
                )
            ] = symbols[~keep_mask]

            merge_positions = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[has_merge] - 1
            active_words = active_words[has_merge]
        return pa.ListArray.from_arrays(
            offsets(token_counts), ids[concat_ranges(word_offsets[:-1], token_counts)]
        )


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a token, regardless of the rest of the text."""

    def is_one_of(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(raw_bytes.translate(lookup_table), bool)

    def shift_right(mask: np.ndarray) -> np.ndarray:
        return np.append(False, mask)[:-1]

    raw_bytes = data.tobytes()
    is_visible = (data > 0x20) & (data < 0x7F)
    after_lead_byte = shift_right(data == _UTF8_LEAD_BYTE)
    is_letter_end = is_one_of(LETTERS.encode()) & (is_visible | after_lead_byte)
    after_word = shift_right(is_visible | after_lead_byte)
    is_line_break = after_word & (data == ord("\n"))
    return (
        (after_word & (data == ord(" ")))
        | (shift_right(is_letter_end) & is_one_of(PUNCTUATION.encode()))
        | is_line_break
        | (shift_right(is_line_break) & (is_visible | (data == _UTF8_LEAD_BYTE)))
    )
