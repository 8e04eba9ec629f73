"""An inverted index of the hashed tokens that occur more than once in a corpus.

Nearly all shingles in a corpus are unique, so shuffling one row per shingle would move many times
the size of the text. Postings are instead packed into one block per hash bucket and input slice.
The number of buckets scales with the corpus, which keeps the bucket size bounded.

A token's first few postings in a slice are enough to show that it is shared. The rest go into an
overflow list that is salted across buckets, so hot tokens don't cause task skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, inline

from viewmart.llm.corpus import materialize_with_shuffle_cleanup
from viewmart.llm.tasks import (
    Batches,
    concat_bytes,
    map_batches,
    map_groups,
    offsets,
    find_runs,
    slice_batches,
    split_bytes,
)

# Maps texts to each token's row index (in ascending order) and its 64-bit hash.
TokenizeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SLICE_BYTES = 4 << 20
_POSTINGS_PER_BUCKET = 1 << 20
_BUCKET_BITS = range(8, 24)
# A token is its bucket ID followed by this many more bytes of its hash: 48 to 63 bits in total.
_PACKED_BYTES = 5
_OVERFLOW_THRESHOLD = 16

_INT64_LIST_TYPE = pa.list_(pa.int64())
_POSTING_LIST_SCHEMA = pa.schema(
    {
        "token": pa.int64(),
        "spread": pa.int64(),
        "keys": _INT64_LIST_TYPE,
        "sizes": _INT64_LIST_TYPE,
    }
)
_BLOCK_SCHEMA = pa.schema(
    [
        *_POSTING_LIST_SCHEMA,
        ("bucket", pa.int32()),
        ("packed", pa.binary()),
        ("steps", pa.binary()),
    ]
)


@dataclass(frozen=True)
class SharedTokenIndex:
    """Document sizes and postings. ``sizes`` maps each ``key`` to its total token count, ``size``.

    ``postings`` has ``key``, ``token`` and ``spread`` for every occurrence of a shared token.
    ``spread`` is the token's posting count excluding overflow, and is used to order tokens by
    frequency. A token is the leading ``token_bits`` bits of its hash.
    """

    sizes: DataFrame
    postings: DataFrame
    token_bits: int


def build_shared_token_index(
    texts: DataFrame, tokenise: TokenizeFn, expected_tokens: int
) -> SharedTokenIndex:
    """Build the index from rows with a unique ``key`` and a non-null ``text``."""
    target_bits = math.ceil(math.log2(1 + expected_tokens / _POSTINGS_PER_BUCKET))
    bits = min(max(target_bits, _BUCKET_BITS[0]), _BUCKET_BITS[-1])
    # Sort so that a retried task produces the same slices.
    sorted_df = texts.select("key", "text").sortWithinPartitions("key")
    blocks_df = map_batches(
        sorted_df,
        partial(_partition_postings, tokenise=tokenise, bits=bits),
        _BLOCK_SCHEMA,
    )
    posting_lists_df = materialize_with_shuffle_cleanup(
        map_groups(blocks_df, "bucket", _merge_bucket_postings, _POSTING_LIST_SCHEMA)
    )

    overflow_df = posting_lists_df.where("token IS NOT NULL AND spread IS NULL").select(
        "token", "keys"
    )
    hot_tokens_df = posting_lists_df.where(col("spread") >= _OVERFLOW_THRESHOLD).select(
        "token", "spread"
    )
    combined_df = (
        posting_lists_df.where("spread IS NOT NULL")
        .drop("sizes")
        .unionByName(overflow_df.join(hot_tokens_df, "token"))
    )
    sizes_df = posting_lists_df.where("token IS NULL").select(
        inline(arrays_zip("keys", "sizes"))
    )
    return SharedTokenIndex(
        sizes_df.toDF("key", "size"),
        combined_df.select(explode("keys").alias("key"), "token", "spread"),
        bits + 8 * _PACKED_BYTES,
    )


def _partition_postings(batches: Batches, tokenise: TokenizeFn, bits: int) -> Batches:
    """Yield the document sizes, overflow lists and packed blocks for each input slice."""
    max_bucket = (1 << bits) - 1
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        keys = batch["key"].to_numpy()
        row_indices, hashes = tokenise(batch["text"])
        tokens = (hashes >> np.uint64(64 - bits - 8 * _PACKED_BYTES)).astype(np.int64)
        sizes = np.bincount(row_indices, minlength=len(keys))
        salt = hash((int(keys[0]),))
        yield _build_record_batch(
            _BLOCK_SCHEMA, bucket=[salt & max_bucket], keys=[keys], sizes=[sizes]
        )

        overflow_indices = _find_overflow_indices(tokens)
        starts, lengths = find_runs(tokens[overflow_indices])
        hot_tokens = tokens[overflow_indices[starts]]
        key_lists = pa.ListArray.from_arrays(
            offsets(lengths), keys[row_indices[overflow_indices]]
        )
        yield _build_record_batch(
            _BLOCK_SCHEMA,
            bucket=(hot_tokens ^ salt) & max_bucket,
            token=hot_tokens,
            keys=key_lists,
        )
        yield _pack_postings(
            np.delete(tokens, overflow_indices),
            keys[np.delete(row_indices, overflow_indices)],
            max_bucket,
        )


def _find_overflow_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the indices of occurrences beyond the per-token threshold, sorted by token."""

    def is_overflow(sorted_values: np.ndarray) -> np.ndarray:
        return (
            sorted_values[_OVERFLOW_THRESHOLD:] == sorted_values[:-_OVERFLOW_THRESHOLD]
        )

    # sort is far cheaper than argsort, so use it to prefilter the candidate indices.
    sorted_tokens = np.sort(tokens)
    hot_bitmap = np.zeros(1 << 16, bool)
    hot_bitmap[
        sorted_tokens[_OVERFLOW_THRESHOLD:][is_overflow(sorted_tokens)].astype(
            np.uint16
        )
    ] = True
    indices = np.flatnonzero(hot_bitmap[tokens.astype(np.uint16)])
    indices = indices[np.argsort(tokens[indices], kind="stable")]
    return indices[_OVERFLOW_THRESHOLD:][is_overflow(tokens[indices])]


def _pack_postings(
    tokens: np.ndarray, keys: np.ndarray, max_bucket: int
) -> pa.RecordBatch:
    """Pack postings into one block per bucket. Keys are delta-encoded so they compress well."""
    buckets = (tokens >> (8 * _PACKED_BYTES)).astype(np.min_scalar_type(max_bucket))
    order = np.argsort(buckets, kind="stable")
    tokens = tokens[order]
    keys = keys[order]
    buckets = buckets[order]
    starts, lengths = find_runs(buckets)
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    low_bytes = tokens.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_PACKED_BYTES]
    return _build_record_batch(
        _BLOCK_SCHEMA,
        bucket=buckets[starts],
        packed=split_bytes(low_bytes, offsets(lengths) * _PACKED_BYTES),
        steps=split_bytes(deltas.astype("<i8"), offsets(lengths) * 8),
    )


def _merge_bucket_postings(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's blocks into posting lists of shared tokens; pass other rows through."""
    passthrough = (
        bucket.filter(bucket["packed"].is_null())
        .select(_POSTING_LIST_SCHEMA.names)
        .cast(_POSTING_LIST_SCHEMA)
    )
    blocks = bucket.filter(bucket["packed"].is_valid())
    packed, bounds = concat_bytes(blocks["packed"])
    padded = np.zeros((len(packed) // _PACKED_BYTES, 8), np.uint8)
    padded[:, :_PACKED_BYTES] = packed.reshape(-1, _PACKED_BYTES)
    tokens = padded.view("<i8").ravel() | (
        bucket["bucket"][0].as_py() << (8 * _PACKED_BYTES)
    )
    prefix_sums = offsets(concat_bytes(blocks["steps"])[0].view("<i8"))
    bounds //= _PACKED_BYTES
    keys = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))

    order = np.argsort(tokens)
    starts, counts = find_runs(tokens[order])
    is_shared = counts > 1
    key_lists = pa.ListArray.from_arrays(
        offsets(counts[is_shared]), keys[order[np.repeat(is_shared, counts)]]
    )
    posting_lists = _build_record_batch(
        _POSTING_LIST_SCHEMA,
        token=tokens[order[starts[is_shared]]],
        spread=counts[is_shared],
        keys=key_lists,
    )
    return pa.concat_tables([passthrough, pa.Table.from_batches([posting_lists])])


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling missing schema fields with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
