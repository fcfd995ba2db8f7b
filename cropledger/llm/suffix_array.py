"""Suffix sorting by Lyndon grouping, after Baier, "Linear-time Suffix Sorting" (CPM 2016).

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending
order. Each member points to the nearest preceding suffix in a lower group, and the target suffixes
are split into new groups directly above their old ones. Afterwards, all suffixes in a group share
the same longest Lyndon prefix. Phase 2 processes the groups in ascending order and sorts each one
by the suffixes that follow that prefix, which are smaller and therefore already sorted. The
algorithm needs no renaming or recursion. Adjacent independent groups share one vectorized step.
"""

from __future__ import annotations

import numpy as np

from cropledger.llm.arrays import run_start_mask, run_starts_and_lengths

_MIN_SEARCH_DISTANCE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic suffix order."""
    suffix_groups = _SuffixGroups(data)
    suffix_groups.refine()
    return suffix_groups.emit()[1:]


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. A group's id is its first index in ``order``.

    The empty suffix is the lowest group. It is also the sentinel of the circular doubly linked
    list (``before`` and ``after``) of unprocessed suffixes. In that list, the predecessor of a
    member of the highest group is either its previous smaller suffix or another member with the
    same previous smaller suffix.
    """

    def __init__(self, data: np.ndarray):
        count = len(data) + 1
        self.order = np.concatenate(([len(data)], np.argsort(data, kind="stable")))
        self.slot = np.empty(count, np.int32)
        self.slot[self.order] = np.arange(count, dtype=np.int32)
        sizes = np.bincount(data, minlength=256)
        ends = np.cumsum(sizes) + 1
        self.group = np.append((ends - sizes).astype(np.int32)[data], np.int32(0))
        self.end = np.ones(count, np.int32)
        self.end[(ends - sizes)[sizes > 0]] = ends[sizes > 0]
        self.before = np.roll(np.arange(count, dtype=np.int32), 1)
        self.after = np.roll(np.arange(count, dtype=np.int32), -1)
        self.repeats = np.zeros(count, np.int32)

    def refine(self) -> None:
        """Run phase 1: refine all groups in descending order.

        Afterwards each suffix consists of its Lyndon prefix, ``repeats`` further copies of that
        prefix, and the suffix at ``after``.
        """
        high = len(self.order)
        search_distance = _MIN_SEARCH_DISTANCE
        while high > 1:
            low, members = self._highest_independent_groups(high, search_distance)
            predecessors = self.before[members]
            heads, pointer_counts = run_starts_and_lengths(
                np.append(True, predecessors[1:] != members[:-1])
            )
            prev_smaller = predecessors[heads].astype(np.intp)
            tails = heads + pointer_counts - 1
            successors = self.after[members[tails]]
            self.after[prev_smaller], self.before[successors] = successors, prev_smaller
            if len(heads) < len(members):
                self.after[members] = successors.repeat(pointer_counts)
                self.repeats[members] = tails.repeat(pointer_counts) - np.arange(
                    len(members)
                )
            # More pointers from one group rank a suffix higher, but a higher group takes priority.
            self._split_off(prev_smaller, self.group[members[heads]] + pointer_counts)
            high, search_distance = low, max(
                _MIN_SEARCH_DISTANCE,
                min(2 * search_distance, search_distance // 2 + high - low),
            )

    def emit(self) -> np.ndarray:
        """Run phase 2: sort each group, lowest first, and return all suffixes in order."""
        order, rank = self.order, self.slot
        groups = self.group[order]
        successors = self.after[order]
        # The highest group that each slot, or any slot below it, depends on.
        max_dependency = np.maximum.accumulate(
            np.where(groups > 0, self.group[successors], 0)
        )
        prefix_keys = (groups + self.repeats[order]).astype(np.int64) << 32
        low = np.int32(1)
        while low < len(order):
            first_blocked = max_dependency.searchsorted(low)
            high = groups[first_blocked] if first_blocked < len(order) else len(order)
            keys = prefix_keys[low:high] | rank[successors[low:high]]
            order[low:high] = order[low:high][keys.argsort()]
            rank[order[low:high]] = np.arange(low, high)
            low = high
        return order

    def _highest_independent_groups(
        self, high: int, search_distance: int
    ) -> tuple[int, np.ndarray]:
        """Return the first slot and the members, in text order, of the highest independent groups.

        Groups are independent if their members are not adjacent to each other in the linked list.
        """
        low = int(self.group[self.order[max(1, high - search_distance)]])
        if low < high - search_distance and self.end[low] < high:
            low = int(self.end[low])
        members = np.sort(self.order[low:high])
        groups = self.group[members]
        conflicts = (self.before[members[1:]] == members[:-1]) & (
            groups[1:] != groups[:-1]
        )
        if conflicts.any():
            low = int(self.end[np.minimum(groups[1:], groups[:-1])[conflicts].max()])
            members = members[groups >= low]
        return low, members

    def _split_off(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Move suffixes to the end of their groups and split them into one group per priority."""
        keys = self.group[suffixes].astype(np.int64) << 32 | priorities
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        old_groups = keys >> 32
        run_starts, move_counts = run_starts_and_lengths(run_start_mask(old_groups))
        new_ends = self.end[old_groups[run_starts]] - move_counts
        targets = (new_ends - run_starts).repeat(move_counts) + np.arange(len(suffixes))

        slots = self.slot[suffixes]
        free_slots = slots[slots < new_ends.repeat(move_counts)]
        self.slot[suffixes] = -1
        displaced = self.order[targets]
        displaced = displaced[self.slot[displaced] >= 0]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[targets], self.slot[suffixes] = suffixes, targets

        self.end[old_groups[run_starts]] = new_ends
        run_starts, sizes = run_starts_and_lengths(run_start_mask(keys))
        new_groups = targets[run_starts]
        self.group[suffixes], self.end[new_groups] = (
            new_groups.repeat(sizes),
            new_groups + sizes,
        )
