"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Phase one groups suffixes by their longest Lyndon prefix. It visits the groups in descending order and appends each
group's prefix to the prefixes of its members' previous smaller suffixes, moving those into new, higher groups. Phase
two visits the groups in ascending order and sorts each by the already known rank of the suffix following its prefix
(Bertram, Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting", 2021).

Both phases are sequential within a text. To vectorise them with NumPy, many short texts are processed in lockstep, one
group per text per step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelmill.llm.arrays import (
    run_start_mask,
    parent_indices,
    concat_ranges,
    find_runs,
)


class _SuffixGroups:
    """Ordered suffix groups. Each occupies a contiguous range of suffix array slots, and its id is its first slot."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols)
        self._group, self._size, self._ending_at, self._list_start, self._list_size = (
            np.zeros((5, count), np.int64)
        )
        # Initial members of each group, in text order. Each suffix promotes at most one other, so 2 * count is enough.
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0
        sorted_symbols, suffixes = np.divmod(
            np.sort(symbols * count + np.arange(count)), count
        )
        starts, sizes = find_runs(run_start_mask(sorted_symbols))
        self._found(starts, suffixes, starts, sizes)

    def _found(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._group[suffixes] = np.repeat(groups, sizes)
        self._size[groups] = self._list_size[groups] = sizes
        self._ending_at[groups + sizes - 1] = groups
        self._list_start[groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)

    def ending_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end at the given slots, and their members in text order."""
        groups = self._ending_at[slots]
        sizes = self._list_size[groups]
        initial_members = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return (
            groups,
            initial_members[self._group[initial_members] == np.repeat(groups, sizes)],
        )

    def lift(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Promote suffixes to new groups just above their current ones, ordered by number of prefix extensions."""
        old_groups = self._group[suffixes]
        sort_keys = old_groups * len(self._group) + repeat_counts
        order = np.argsort(sort_keys, kind="stable")
        old_groups = old_groups[order]
        starts, n_moved = find_runs(run_start_mask(old_groups))
        source_groups = old_groups[starts]
        n_remaining = self._size[source_groups] = self._size[source_groups] - n_moved
        self._ending_at[source_groups + np.maximum(n_remaining - 1, 0)] = source_groups
        starts, sizes = find_runs(run_start_mask(sort_keys[order]))
        self._found(
            concat_ranges(source_groups + n_remaining, n_moved)[starts],
            suffixes[order],
            starts,
            sizes,
        )


class _Step(NamedTuple):
    """One completed group per text. Each member is ``repeats`` copies of its group's prefix followed by its tail."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    tails: np.ndarray


def _lyndon_groups(symbols: np.ndarray, is_sentinel: np.ndarray) -> Iterator[_Step]:
    state = _SuffixGroups(symbols)
    # Suffixes in unprocessed groups form a doubly linked list. None is in a higher group than the current one, so a
    # member's left neighbour is either its previous smaller suffix or another member that shares that suffix.
    left = np.arange(len(symbols)) - 1
    right = np.arange(len(symbols)) + 1
    slots = np.flatnonzero(is_sentinel)[1:] - 1
    while len(slots := slots[~is_sentinel[slots]]):
        groups, members = state.ending_at(slots)
        neighbours = left[members]
        run_starts, run_lengths = find_runs(
            np.append(True, neighbours[1:] != members[:-1])
        )
        run_ends = run_starts + run_lengths
        previous_smaller = neighbours[run_starts]
        tails = right[members[run_ends - 1]]
        right[previous_smaller], left[tails] = tails, previous_smaller
        repeat_counts = np.repeat(run_ends, run_lengths) - np.arange(len(members))
        yield _Step(
            groups,
            slots - groups + 1,
            members,
            repeat_counts,
            np.repeat(tails, run_lengths),
        )

        is_extended = ~is_sentinel[previous_smaller]
        state.lift(previous_smaller[is_extended], run_lengths[is_extended])
        slots = groups - 1


def suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings delimited by ``bounds``, as offsets into ``data``."""
    text_indices = np.arange(len(bounds))
    # Give each text a disjoint symbol range and a sentinel on both sides.
    symbols = np.insert(
        257 * parent_indices(np.diff(bounds)) + data + 1, bounds, 257 * text_indices
    )
    is_sentinel = np.zeros(len(symbols), bool)
    is_sentinel[bounds + text_indices] = True

    ranks = np.zeros(len(symbols), np.int64)
    for step in reversed(list(_lyndon_groups(symbols, is_sentinel))):
        sort_keys = (np.repeat(step.groups, step.sizes) + step.repeats) * len(
            symbols
        ) + ranks[step.tails]
        ranks[step.members[np.argsort(sort_keys, kind="stable")]] = concat_ranges(
            step.groups, step.sizes
        )

    suffixes = np.empty(len(symbols), np.int64)
    suffixes[ranks[~is_sentinel]] = np.arange(len(data))
    return suffixes[~is_sentinel]
