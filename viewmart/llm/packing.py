"""Pack documents into fixed-capacity training sequences with few splits and little padding.

Only a length histogram is collected to the driver, and only a per-length packing plan is sent back.
The plan has a numbered slot for every piece of each length, and pieces are assigned to slots by
their rank within that length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from viewmart.llm.corpus import Corpus, store
from viewmart.llm.packing_plan import BinGroup, plan_packing
from viewmart.llm.tasks import (
    Batches,
    map_batches,
    offsets,
    concat_ranges,
    slice_batches,
    split_bytes,
)
from viewmart.llm.tokenizer import TokenizerFile
from viewmart.operators.joins import lookup_join
from viewmart.operators.skew import HotKeys
from viewmart.storage.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "key": "int64",
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(["length", "_from", "_to", "_each", "_sequence", "_offset"], "int64")
)


def tokenize_into_pieces(
    corpus: Corpus, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, and every piece but the last is full. Each
    row has a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces only ``end_id``. Texts are never truncated or deduplicated. An
    empty corpus returns no rows. See ``Corpus`` for the handling of null ids, duplicate rows and
    extra columns.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    return map_batches(
        corpus.texts,
        partial(_tokenize_and_split_batches, tokenizer, capacity, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``key``, ``piece`` and ``length`` from ``tokenize_into_pieces``. Sequences
    have no gaps. Pieces of equal length are assigned deterministically based on key and piece.
    """
    pieces = materialize(pieces)
    plan = plan_packing(
        dict(pieces.groupBy("length").count().take(capacity + 1)), capacity
    )
    placements = pa.Table.from_struct_array(
        pa.array(list(_iter_placements(plan)), pa.struct(_PLACEMENT_SCHEMA))
    )
    placements = pieces.sparkSession.createDataFrame(placements)
    joined = lookup_join(
        store(_rank_within_length(pieces)), store(placements), ["length"], "inner"
    )
    return joined.where("_rank >= _from AND _rank < _to").select(
        *pieces.drop("sequence_id", "offset").columns,
        expr("_sequence + (_rank - _from) DIV _each").alias("sequence_id"),
        expr("_offset + (_rank - _from) % _each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    tokenizer: TokenizerFile, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        encoded = tokenizer.encode(batch["text"])
        ids = np.insert(encoded.values.to_numpy(), encoded.offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE
        )
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        n_pieces = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = concat_ranges(0 * n_pieces, n_pieces)
        lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
        piece_bytes = split_bytes(ids, offsets(lengths) * TOKEN_ID_DTYPE.itemsize)
        doc_cols = batch.select(["key", "doc_id"]).take(row_idx).columns
        yield pa.record_batch(
            [*doc_cols, piece_idx, piece_idx * capacity, lengths, piece_bytes],
            schema=_PIECE_SCHEMA,
        )


def _iter_placements(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield (length, start rank, end rank, pieces per sequence, first sequence id, offset)."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, n_bins in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_bin = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``_rank`` within each length, salting frequent lengths to avoid skew."""
    salted = pieces.withColumn(
        "_lane", HotKeys(pieces, ["length"]).lane_by("key", "piece")
    )
    salt_window = Window.partitionBy("length").orderBy("_lane")
    preceding_count = F.sum("count").over(salt_window) - col("count")
    rank_offsets = (
        salted.groupBy("length", "_lane")
        .count()
        .select("length", "_lane", preceding_count.alias("_before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "_lane").orderBy("key", "piece")
    )
    ranked = salted.join(rank_offsets, ["length", "_lane"]).withColumn(
        "_rank", col("_before") + local_rank - 1
    )
    return ranked.drop("_lane", "_before")
