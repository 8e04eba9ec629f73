"""Non-recursive, linear-time suffix array construction.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016). Suffixes are first grouped by their longest Lyndon prefix, and the order within each group
is then induced from suffixes that are already sorted.

A group's ID is its start index in the suffix array, so comparing two IDs gives the order of their
groups.
"""

from collections import defaultdict

import numpy as np

from viewmart.llm.tasks import offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    # Append a sentinel smaller than every other symbol, so its suffix is known to sort first.
    symbols = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    return np.array(_induced_sort(*_build_lyndon_groups(symbols))[1:], np.int64)


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and its nearest preceding suffix in a smaller group, or -1.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    A group's prefix is appended to the prefixes of its *parents* (its members' previous smaller
    suffixes), which then sort after the rest of their own groups.
    """
    length = len(symbols)
    counts = np.bincount(symbols)
    starts = offsets(counts)
    by_symbol = np.argsort(symbols, kind="stable")
    # The trailing entry is a sentinel group for index -1, which terminates the parent search.
    group_ids = [*starts[symbols].tolist(), -1]
    prev_smaller, sizes = [-1] * length, [0] * length
    members: list[list[int] | None] = [None] * length
    for start, count in zip(starts.tolist(), counts.tolist()):
        if count:
            members[start], sizes[start] = (
                by_symbol[start : start + count].tolist(),
                count,
            )

    def split_parent_groups(parents: list[int]) -> None:
        parents_by_group = defaultdict(list)
        for parent in parents:
            parents_by_group[group_ids[parent]].append(parent)
        for old_group, moved_parents in parents_by_group.items():
            sizes[old_group] -= len(moved_parents)
            new_group = old_group + sizes[old_group]
            members[new_group], sizes[new_group] = moved_parents, len(moved_parents)
            for parent in moved_parents:
                group_ids[parent] = new_group

    for group in range(length - 1, -1, -1):
        group_members = members[group]
        if group_members is None:
            continue
        members[group] = None
        child_counts: dict[int, int] = {}
        for suffix in group_members:
            if group_ids[suffix] != group:
                continue
            parent = suffix - 1
            while group_ids[parent] >= group:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)
        # Parents followed by more repeats of the prefix sort higher, so split them off first.
        parents_by_count = defaultdict(list)
        for parent, n_children in child_counts.items():
            parents_by_count[n_children].append(parent)
        for n_children in sorted(parents_by_count, reverse=True):
            split_parent_groups(parents_by_count[n_children])
    return group_ids, prev_smaller


def _induced_sort(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort the suffixes within each group by the suffix that follows their common prefix."""
    length = len(prev_smaller)
    suffix_array = [length - 1] * length
    next_slot = list(range(length))
    for sorted_suffix in suffix_array:
        suffix = sorted_suffix - 1
        while (group := group_ids[suffix]) >= 0:
            suffix_array[next_slot[group]] = suffix
            next_slot[group] += 1
            group_ids[suffix] = -1
            suffix = prev_smaller[suffix]
    return suffix_array
