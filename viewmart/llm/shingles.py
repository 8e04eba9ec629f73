"""Word shingle hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viewmart.llm.tasks import mix_hashes, offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that shingles don't cross document boundaries.
    starts = offsets(n_words + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = hashes
    rolling_hashes = padded_hashes[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[offset : offset - width]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix_hashes(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
    bounds = offsets(n_shingles).tolist()
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    row_indices = np.repeat(np.arange(len(n_shingles)), n_shingles)
    is_distinct = np.ones(len(row_indices), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return row_indices[is_distinct], shingles[is_distinct]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings when splitting.
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    bounds = offsets(pc.list_value_length(word_lists).to_numpy())
    return hashes[word_ids[is_nonempty]], np.diff(offsets(is_nonempty)[bounds])
