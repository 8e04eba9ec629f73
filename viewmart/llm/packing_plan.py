"""Compute a bin packing plan from a histogram of item lengths.

Uses the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved
within 1 + epsilon in linear time" (1981):

1. Split large items by length into groups of equal count, and round up to each group's maximum.
2. Pack the few rounded sizes with a linear programme.
3. Replace the rounded items with actual items.
4. Pack small items, and the few large ones left by rounding down to whole bins, with best-fit
   decreasing.

Bins with identical contents are processed together, so the running time depends on the capacity
and is almost independent of the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from viewmart.llm.configurations import solve_configuration_lp


class BinGroup(NamedTuple):
    """A group of ``copies`` identical bins, each holding items of the given ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = 64,
    small_fraction: float = 1 / 8,
) -> list[BinGroup]:
    """Pack all items into bins. Items that fill at most ``small_fraction`` of a bin are small."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    full_bins = [BinGroup((capacity,), counts[capacity])] if capacity in counts else []
    small_counts = {
        length: n for length, n in counts.items() if length <= small_fraction * capacity
    }
    large_items = _UnpackedItems(
        {
            length: n
            for length, n in counts.items()
            if small_fraction * capacity < length < capacity
        }
    )
    rounded_bins = (
        _pack_rounded(*_apply_linear_grouping(large_items.counts, n_groups), capacity)
        if large_items.counts
        else []
    )
    open_bins = [
        bins
        for slots in rounded_bins
        for bins in _fill_slots(slots, large_items, capacity)
    ]
    return full_bins + _pack_best_fit_decreasing(
        open_bins, large_items.counts | small_counts, capacity
    )


class _UnpackedItems:
    """Per-length counts of the items not yet assigned to a bin."""

    def __init__(self, counts: dict[int, int]):
        self.counts = counts
        self._lengths = sorted(counts)

    def longest_within(self, max_length: int, reserved: list[int]) -> int | None:
        """Return the largest length up to ``max_length`` that has an unreserved item, or None."""
        for idx in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[idx]
            if self.counts[length] > reserved.count(length):
                return length
        return None

    def take(self, lengths: list[int], max_bins: int) -> int:
        """Remove items to fill up to ``max_bins`` bins with ``lengths``; return the bin count."""
        n_bins = min(
            [
                max_bins,
                *(self.counts[length] // lengths.count(length) for length in lengths),
            ]
        )
        for length in lengths:
            self.counts[length] -= n_bins
            if not self.counts[length]:
                del (
                    self.counts[length],
                    self._lengths[bisect_left(self._lengths, length)],
                )
        return n_bins


def _apply_linear_grouping(
    counts: Mapping[int, int], n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded-up sizes and the item count for each."""
    lengths = np.array(sorted(counts))
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    group_ends = np.unique(
        -(-cumulative_counts[-1] * np.arange(1, n_groups + 1) // n_groups)
    )
    max_lengths = lengths[np.searchsorted(cumulative_counts, group_ends)]
    sizes, first_indices = np.unique(max_lengths, return_index=True)
    return sizes, np.add.reduceat(np.diff(group_ends, prepend=0), first_indices)


def _pack_rounded(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[BinGroup]:
    """Round the optimal fractional packing down to whole bins, ordered by longest items first."""
    configurations, bin_counts = solve_configuration_lp(sizes, counts, capacity)
    packed = (
        BinGroup(tuple(np.repeat(sizes, configuration)[::-1].tolist()), int(n_bins))
        for configuration, n_bins in zip(configurations, bin_counts, strict=True)
    )
    return sorted((bins for bins in packed if bins.copies > 0), reverse=True)


def _fill_slots(
    slots: BinGroup, unpacked: _UnpackedItems, capacity: int
) -> Iterator[BinGroup]:
    """Fill each slot with the longest item that fits, carrying unused space over to the next."""
    remaining = slots.copies
    while remaining:
        free_space = capacity - sum(slots.lengths)
        selected = []
        for slot_size in slots.lengths:
            free_space += slot_size
            if length := unpacked.longest_within(free_space, selected):
                selected.append(length)
                free_space -= length
        if not selected:
            return
        n_bins = unpacked.take(selected, remaining)
        remaining -= n_bins
        yield BinGroup(tuple(selected), n_bins)


def _pack_best_fit_decreasing(
    open_bins: Iterable[BinGroup], counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Pack each item, longest first, into the fullest bin it fits in, opening a bin if needed."""
    bins_by_free_space: dict[int, list[BinGroup]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(bins: BinGroup) -> None:
        if bins.copies and bins.lengths:
            free_space = capacity - sum(bins.lengths)
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(bins)

    for bins in open_bins:
        add_bins(bins)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, bins = capacity, BinGroup((), remaining)
            if (idx := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space, bins = (
                    free_spaces[idx],
                    bins_by_free_space[free_spaces[idx]].pop(),
                )
                if not bins_by_free_space[free_space]:
                    del free_spaces[idx]
            per_bin = min(free_space // length, remaining)
            n_bins = min(bins.copies, remaining // per_bin)
            add_bins(BinGroup(bins.lengths + (length,) * per_bin, n_bins))
            add_bins(BinGroup(bins.lengths, bins.copies - n_bins))
            remaining -= per_bin * n_bins
    return [
        bins for free_space in free_spaces for bins in bins_by_free_space[free_space]
    ]
