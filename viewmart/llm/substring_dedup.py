"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide suffix array won't fit in one task, so it is sharded by content. Texts are split into
chunks such that equal windows have the same anchor (minimizer), and chunks are sharded by anchor.
Equal windows are adjacent in a shard's suffix array, and all but the first occurrence are removed.

Several lossless optimizations keep shards small. Chunks with a unique anchor and windows with a
unique hash can't be duplicates, so they are pruned. Only the first copy of identical chunks is
suffix-sorted, since later copies are removed entirely. If an anchor has too many distinct chunks,
they are split again using longer anchors, up to the window length.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
)

from viewmart.llm.corpus import (
    Corpus,
    join_by_key,
    coalesce_by_input_size,
    materialize_with_shuffle_cleanup,
    store,
)
from viewmart.llm.minimizers import split_by_minimizers, hash_substrings
from viewmart.llm.shared_tokens import build_shared_token_index
from viewmart.llm.suffix_array import build_suffix_array
from viewmart.llm.tasks import (
    Batches,
    concat_bytes,
    map_batches,
    map_groups,
    concat_ranges,
    find_runs,
    slice_batches,
)
from viewmart.operators.execution import get_shuffle_partitions, union_all
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

_SLICE_BYTES = 1 << 20
_CHUNKS_PER_SHARD = 1024
_CHUNK_SCHEMA = """key BIGINT, origin BIGINT, start BIGINT, end BIGINT,
    anchor BIGINT, digest BIGINT, periodic BOOLEAN"""
_CHUNK_BYTES_SCHEMA = (
    "key BIGINT, start BIGINT, anchor BIGINT, variants BIGINT, bytes BINARY"
)
_SPAN_SCHEMA = "key BIGINT, start BIGINT, end BIGINT"
_CLEANED_SCHEMA = pa.schema(
    {
        "key": "int64",
        "doc_id": "int64",
        "n_bytes": "int64",
        "kept": "binary",
        "spans": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
    }
)


def remove_repeated_substrings(
    corpus: Corpus, window: int = 100, max_variants: int = 4096
) -> DataFrame:
    """Return each document's ``n_bytes``, deduplicated bytes (``kept``) and removed ``spans``.

    A UTF-8 byte is removed if it lies in a ``window``-byte substring that also occurs earlier,
    either in a document with a smaller key or in the same document. Substrings are matched against
    the original input, may overlap, and never cross documents. ``spans`` are the maximal removed
    ranges, end exclusive; they may split a multibyte character. ``max_variants`` limits the
    distinct chunks per anchor in a shard and does not affect the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Long texts are
    never truncated, and the first copy of identical texts is kept. An empty corpus returns no
    rows. See ``Corpus`` for the handling of null ids, duplicate rows and extra columns.
    """
    if window < 1 or max_variants < 1:
        raise ValueError("the window and the number of variants must be positive")
    anchor_bytes = max(window * 8 // 25, 1)
    source_df = corpus.texts.selectExpr("key", "0L AS start", "binary(text) AS bytes")
    pending_df = join_by_key(
        source_df, _find_shared_anchors(corpus, window, anchor_bytes), "inner"
    )
    span_dfs = []
    while True:
        split_fn = partial(_split_into_chunks, window=window, anchor_bytes=anchor_bytes)
        chunks_df = _find_candidate_chunks(
            materialize_with_shuffle_cleanup(
                map_batches(pending_df, split_fn, _CHUNK_SCHEMA)
            )
        )
        span_dfs.append(
            chunks_df.where("variants IS NULL").select("key", "start", "end")
        )
        variants_df = _with_chunk_bytes(
            chunks_df.where("variants IS NOT NULL"), source_df
        )
        is_skewed = col("variants") > (
            max_variants if anchor_bytes < window else math.inf
        )
        n_to_sort, n_skewed = variants_df.agg(
            count_if(~is_skewed), count_if(is_skewed)
        ).first()
        if n_to_sort:
            span_dfs.append(
                _find_duplicate_spans(variants_df.where(~is_skewed), n_to_sort, window)
            )
        if not n_skewed:
            break
        pending_df = source_df = variants_df.where(is_skewed).select(
            "key", "start", "bytes"
        )
        anchor_bytes = min(window, anchor_bytes + math.ceil(window / 3))

    agg_exprs = (
        collect_list(col(bound).cast("int")).alias(f"{bound}s")
        for bound in ("start", "end")
    )
    removals_df = materialize_with_shuffle_cleanup(
        coalesce_by_input_size(
            union_all(span_dfs).repartition("key").groupBy("key").agg(*agg_exprs)
        )
    )
    return map_batches(
        join_by_key(corpus.texts, removals_df), _remove_spans, _CLEANED_SCHEMA
    )


def _find_shared_anchors(corpus: Corpus, window: int, anchor_bytes: int) -> DataFrame:
    """Return each ``key`` with the hash prefixes of its non-unique anchors in ``wanted``."""
    anchor_fn = partial(_extract_anchors, window=window, anchor_bytes=anchor_bytes)
    expected_anchors = 2 * corpus.n_bytes // (window - anchor_bytes + 2)
    index = build_shared_token_index(corpus.texts, anchor_fn, expected_anchors)
    unused_bits = 64 - index.token_bits
    shared_prefixes = collect_list(shiftleft("token", unused_bits)).alias("wanted")
    shared_anchors_df = materialize_with_shuffle_cleanup(
        coalesce_by_input_size(
            index.postings.repartition("key").groupBy("key").agg(shared_prefixes)
        )
    )
    return shared_anchors_df.withColumn("wanted_bits", lit(-1 << unused_bits))


def _extract_anchors(
    texts: pa.Array, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    chunks = split_by_minimizers(*concat_bytes(texts), window, anchor_bytes)
    occurrences = 1 + chunks.periodic
    return np.repeat(chunks.rows, occurrences), np.repeat(chunks.anchors, occurrences)


def _split_into_chunks(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    """Split each row's ``bytes`` into chunks, filtering to the ``wanted`` anchors if present."""
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, bounds = concat_bytes(batch["bytes"])
        chunks = split_by_minimizers(data, bounds, window, anchor_bytes)
        anchors = chunks.anchors.view(np.int64)
        selection = slice(None)
        if "wanted" in batch.schema.names:
            shared_prefixes = np.sort(batch["wanted"].flatten().to_numpy())
            prefixes = anchors & batch["wanted_bits"][0].as_py()
            selection = (
                shared_prefixes.take(
                    np.searchsorted(shared_prefixes, prefixes), mode="clip"
                )
                == prefixes
            )
        row_indices = chunks.rows[selection]
        starts = chunks.starts[selection]
        ends = starts + chunks.lengths[selection]
        source_offsets = batch["start"].to_numpy()[row_indices]
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _extract_byte_ranges(data, starts, ends)),
            np.uint64,
        )
        yield pa.record_batch(
            {
                "key": batch["key"].to_numpy()[row_indices],
                "origin": source_offsets,
                "start": source_offsets + starts - bounds[row_indices],
                "end": source_offsets + ends - bounds[row_indices],
                "anchor": anchors[selection],
                "digest": digests.view(np.int64),
                "periodic": chunks.periodic[selection],
            }
        )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _find_candidate_chunks(pieces: DataFrame) -> DataFrame:
    """Return the chunks that may contain duplicate windows.

    ``variants`` is null for later copies of a chunk. For the first copy it is the anchor's distinct
    chunk count. A first copy is excluded if it is the anchor's only variant and isn't periodic.
    """
    position = struct("key", "start")
    first_occurrences_df = store(
        pieces.groupBy("anchor", "digest").agg(F.min(position).alias("first"))
    )
    variant_counts_df = first_occurrences_df.groupBy("anchor").agg(
        count("*").alias("variants")
    )
    first_occurrences_df = materialize_with_shuffle_cleanup(
        coalesce_by_input_size(
            lookup_join(first_occurrences_df, variant_counts_df, ["anchor"], "inner")
        )
    )
    is_first = position == col("first")
    first_only_cols = (
        when(is_first, col(name)).alias(name) for name in ("anchor", "variants")
    )
    candidates_df = (
        lookup_join(pieces, first_occurrences_df, ["anchor", "digest"], "inner")
        .where(~is_first | (col("variants") > 1) | col("periodic"))
        .select("key", "origin", "start", "end", *first_only_cols)
    )
    return materialize_with_shuffle_cleanup(coalesce_by_input_size(candidates_df))


def _with_chunk_bytes(pieces: DataFrame, source_df: DataFrame) -> DataFrame:
    """Fetch each chunk's ``bytes`` from its source row. Deferred because few chunks need them."""
    chunk_list = collect_list(struct("start", "end", "anchor", "variants")).alias(
        "pieces"
    )
    chunks_by_source_df = store(pieces.groupBy("key", "origin").agg(chunk_list)).toDF(
        "key", "start", "pieces"
    )
    joined_df = source_df.join(
        chunks_by_source_df.hint("shuffle_hash"), ["key", "start"]
    )
    return materialize_with_shuffle_cleanup(
        map_batches(joined_df, _extract_chunk_bytes, _CHUNK_BYTES_SCHEMA)
    )


def _extract_chunk_bytes(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, bounds = concat_bytes(batch["bytes"])
        row_indices = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
        starts, ends, anchors, variants = batch["pieces"].flatten().flatten()
        shifts = (bounds[:-1] - batch["start"].to_numpy())[row_indices]
        chunk_bytes = _extract_byte_ranges(
            data, starts.to_numpy() + shifts, ends.to_numpy() + shifts
        )
        columns = [
            batch["key"].take(row_indices),
            starts,
            anchors,
            variants,
            pa.array(chunk_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", "start", "anchor", "variants", "bytes"])


def _find_duplicate_spans(pieces: DataFrame, n_chunks: int, window: int) -> DataFrame:
    shard_id = pmod("anchor", lit(math.ceil(n_chunks / _CHUNKS_PER_SHARD))).alias(
        "shard"
    )
    # An explicit partition count stops AQE from coalescing small partitions that are slow to sort.
    sharded_df = pieces.select(shard_id, "key", "start", "bytes").repartition(
        get_shuffle_partitions(pieces), "shard"
    )
    return materialize(
        map_groups(
            sharded_df,
            "shard",
            partial(_find_duplicate_spans_in_shard, window=window),
            _SPAN_SCHEMA,
        )
    )


def _find_duplicate_spans_in_shard(pieces: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in the shard."""
    # Sort so that window order within the shard matches corpus order.
    pieces = pieces.sort_by([("key", "ascending"), ("start", "ascending")])
    data, bounds = concat_bytes(pieces["bytes"])
    window_starts = _find_candidate_windows(data, bounds, window)
    starts, ends = _merged(window_starts, window_starts + window)
    byte_indices = concat_ranges(starts, ends - starts)
    candidate_bytes = data[byte_indices]

    is_window_start = np.zeros(len(data), bool)
    is_window_start[window_starts] = True
    suffix_starts = byte_indices[build_suffix_array(candidate_bytes)]
    suffix_starts = suffix_starts[is_window_start[suffix_starts]]
    run_starts, run_lengths = find_runs(
        sliding_window_view(data, window)[suffix_starts].view(f"S{window}").ravel()
    )
    duplicate_starts = np.sort(
        suffix_starts[
            suffix_starts
            != np.repeat(np.minimum.reduceat(suffix_starts, run_starts), run_lengths)
        ]
    )

    # Merge consecutive windows within a chunk into a single span.
    row_indices = np.searchsorted(bounds, duplicate_starts, side="right") - 1
    run_starts, run_lengths = find_runs(
        duplicate_starts - np.arange(len(duplicate_starts)) + row_indices
    )
    row_indices = row_indices[run_starts]
    starts = (
        pieces["start"].to_numpy()[row_indices]
        + duplicate_starts[run_starts]
        - bounds[row_indices]
    )
    return pa.table(
        {
            "key": pieces["key"].to_numpy()[row_indices],
            "start": starts,
            "end": starts + run_lengths + window - 1,
        }
    )


def _find_candidate_windows(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets of windows with a repeated hash. Only these need suffix sorting."""
    window_starts = concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)
    hashes = hash_substrings(data, window)[window_starts]
    order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[order])
    return np.sort(window_starts[order[np.repeat(run_lengths > 1, run_lengths)]])


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. ``starts`` and ``ends`` must each be sorted."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        cleaned_texts = list(texts)
        spans = [[] for _ in texts]
        for row in np.flatnonzero(batch["starts"].is_valid()).tolist():
            bounds = (
                np.sort(batch[name][row].values.to_numpy())
                for name in ("starts", "ends")
            )
            starts, ends = (merged.tolist() for merged in _merged(*bounds))
            spans[row] = list(zip(starts, ends))
            cleaned_texts[row] = b"".join(
                texts[row][end:start] for end, start in zip([0, *ends], [*starts, None])
            )
        columns = [
            batch["key"],
            batch["doc_id"],
            list(map(len, texts)),
            cleaned_texts,
            spans,
        ]
        yield pa.record_batch(columns, schema=_CLEANED_SCHEMA)
