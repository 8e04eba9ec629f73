"""Split texts into overlapping pieces so that identical byte windows get the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings, which depends
only on the window's contents. Adjacent windows usually share an anchor, and a piece is a run of
consecutive windows that do.
See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from dataclasses import dataclass

import numpy as np

from viewmart.llm.tasks import mix_hashes, concat_ranges

# Number of windows hashed per chunk, chosen to keep the hashes in the CPU cache.
_STRIDE = 1 << 15
# Periodic text has the same anchor throughout, so cap the number of windows per piece.
MAX_PIECE_WINDOWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Parallel arrays holding each piece's source row, start byte offset, length and anchor.

    A piece is ``periodic`` if its anchor recurs in it. Only periodic pieces can contain duplicate
    windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``length`` bytes, ordered by start offset."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    covered = max(size for size in (1, 2, 4, 8) if size <= length)
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=(1,)
    ).astype(np.uint64)
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined *= _HASH_MULTIPLIER
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    hashes *= _HASH_MULTIPLIER
    return hashes


def split_by_minimizers(
    data: np.ndarray, text_offsets: np.ndarray, window: int, anchor_bytes: int
) -> Pieces:
    """Split concatenated texts so that each window of each text belongs to exactly one piece."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _STRIDE):
        hashes = hash_substrings(
            data[chunk_start : chunk_start + _STRIDE + window - 1], anchor_bytes
        )
        minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_run_start = np.ones(len(minimizers), bool)
        is_run_start[1:] = minimizers[1:] != minimizers[:-1]
        is_run_start[0] = chunk_start == 0 or minimizers[0] != anchors[-1][-1]
        in_chunk = slice(
            *np.searchsorted(text_offsets, [chunk_start, chunk_start + len(minimizers)])
        )
        is_run_start[text_offsets[in_chunk] - chunk_start] = True
        recurrences.append(
            chunk_start
            + np.flatnonzero((hashes[-len(minimizers) :] == minimizers) & ~is_run_start)
        )
        if len(run_starts := np.flatnonzero(is_run_start)):
            starts.append(chunk_start + run_starts)
            anchors.append(minimizers[run_starts])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), text_offsets[rows + 1] - window + 1
    )
    piece_counts = np.maximum(-((starts - ends) // MAX_PIECE_WINDOWS), 0)
    run_ids = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = starts[run_ids] + MAX_PIECE_WINDOWS * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    lengths = np.minimum(ends[run_ids] - starts, MAX_PIECE_WINDOWS) + window - 1
    recurrence_lo, recurrence_hi = np.searchsorted(
        np.concatenate(recurrences), [starts, starts + lengths - window + 1]
    )
    return Pieces(
        rows[run_ids],
        starts,
        lengths,
        mix_hashes(anchors[run_ids]),
        recurrence_hi > recurrence_lo,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
