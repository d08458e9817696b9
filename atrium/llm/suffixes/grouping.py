"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes (GSACA; Baier, 2016).

Phase one processes the groups in descending order. Each suffix in a group points to its previous smaller suffix,
which extends that suffix's Lyndon prefix and moves it to a new group directly above its old one. Phase two scans
the suffixes in ascending order and, at each one, assigns every suffix whose Lyndon prefix ends there to the next
free slot in its group.

Both phases are sequential within a text, so the implementation vectorizes across texts: each loop iteration
advances every unfinished text by one step.
"""

from __future__ import annotations

import numpy as np

from atrium.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
)

_NO_POSITION = -2
# 256 byte values plus the terminator.
_ALPHABET_SIZE = 257


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    boundaries = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=boundaries[1:-1])
    boundaries = boundaries.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


class _SuffixGroups:
    """Suffix groups for a batch of texts, each ending in a terminator that sorts before all other symbols.

    ``order`` lists the suffixes by group and ``slot`` is its inverse permutation. A group's id is its first slot.
    ``previous`` and ``following`` form a doubly linked list of the suffixes in unprocessed groups, so when a group
    is processed they point to the nearest smaller suffix on either side. ``following`` keeps that value, which
    marks the end of the Lyndon prefix.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        size = len(symbols)
        self.bounds = lengths_to_offsets(lengths)
        self.is_terminator = symbols == 0
        sorted_keys = np.sort(
            (lengths_to_parent_indices(lengths) * _ALPHABET_SIZE + symbols)
            << size.bit_length()
            | np.arange(size)
        )
        group_starts, group_sizes = _run_length_encode(sorted_keys >> size.bit_length())
        self.order = sorted_keys & (2 ** size.bit_length() - 1)
        self.slot, self.group, self.size = (np.zeros(size, np.intp) for _ in range(3))
        self.slot[self.order], self.group[self.order] = np.arange(size), np.repeat(
            group_starts, group_sizes
        )
        self.size[group_starts] = group_sizes
        # Each text's first suffix points to the previous text's terminator; the first text wraps around to the last.
        self.previous = np.arange(-1, size - 1)
        self.following = np.arange(1, size + 1)

    def refine(self) -> None:
        """Split the groups until all suffixes in a group share the same longest Lyndon prefix."""
        lower_bounds = self.bounds[:-1] + 1
        upper_bounds = self.bounds[1:]
        while (unfinished := upper_bounds > lower_bounds).any():
            lower_bounds = lower_bounds[unfinished]
            upper_bounds = upper_bounds[unfinished]
            group_starts = self.group[self.order[upper_bounds - 1]]
            self._promote(
                *self._unlink(
                    np.sort(
                        self.order[ranges(group_starts, upper_bounds - group_starts)]
                    )
                )
            )
            upper_bounds = group_starts

    def _unlink(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove a group from the linked list and return its parent suffixes and how many members point to each."""
        predecessors = self.previous.take(members)
        # Members that are consecutive in the list share a parent: the predecessor of the first one.
        boundaries = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=boundaries[1:-1])
        boundaries = boundaries.nonzero()[0]
        parents = predecessors.take(boundaries[:-1])
        successors = self.following.take(members.take(boundaries[1:] - 1))
        self.previous[successors], self.following[parents] = parents, successors
        valid_indices = (~self.is_terminator.take(parents)).nonzero()[0]
        return parents.take(valid_indices), (boundaries[1:] - boundaries[:-1]).take(
            valid_indices
        )

    def _promote(self, parents: np.ndarray, counts: np.ndarray) -> None:
        """Move ``parents`` into new groups at the top of their old ones, ordered by ascending pointer count."""
        keys = self.group.take(parents) << 32 | counts
        sort_order = keys.argsort(kind="stable")
        parents = parents.take(sort_order)
        keys = keys.take(sort_order)
        groups = keys >> 32
        run_starts, moved_counts = _run_length_encode(groups)
        old_groups = groups[run_starts]
        self.size[old_groups] -= moved_counts
        target_starts = old_groups + self.size[old_groups]
        sources = self.slot[parents]
        targets = ranges(target_starts, moved_counts)

        run_starts, group_sizes = _run_length_encode(keys)
        self.slot[parents] = _NO_POSITION
        target_suffixes = self.order[targets]
        displaced = target_suffixes.compress(self.slot[target_suffixes] != _NO_POSITION)
        freed_slots = sources.compress(sources < target_starts.repeat(moved_counts))
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[targets], self.slot[parents] = parents, targets
        self.group[parents], self.size[targets[run_starts]] = (
            np.repeat(targets[run_starts], group_sizes),
            group_sizes,
        )

    def emit(self) -> np.ndarray:
        """Sort each group by the suffixes that follow its common Lyndon prefix, and return the final order."""
        # Index the suffixes by where their Lyndon prefix ends. Those with the same end are all in different groups.
        size = len(self.order)
        bits = len(self.order).bit_length()
        members = np.flatnonzero(~self.is_terminator)
        suffixes_by_end = (
            np.sort(self.following[members] << bits | members) & 2**bits - 1
        )
        counts = np.bincount(self.following[members], minlength=size)
        offsets = lengths_to_offsets(counts)
        groups_by_end = self.group[suffixes_by_end]
        next_free_slot = np.arange(size)
        slots, ends = self.bounds[:-1], self.bounds[1:]
        while (unfinished := slots < ends).any():
            slots, ends = slots[unfinished], ends[unfinished]
            current_suffixes = self.order.take(slots)
            ready_indices = ranges(
                offsets.take(current_suffixes), counts.take(current_suffixes)
            )
            groups = groups_by_end.take(ready_indices)
            targets = next_free_slot.take(groups)
            self.order[targets], next_free_slot[groups] = (
                suffixes_by_end.take(ready_indices),
                targets + 1,
            )
            slots += 1
        return self.order


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each text concatenated in ``data``, and return them concatenated as offsets into it."""
    if not len(data):
        return np.zeros(0, np.int64)
    groups = _SuffixGroups(
        np.insert(data.astype(np.int16) + 1, np.cumsum(lengths), 0), lengths + 1
    )
    groups.refine()
    return np.delete(groups.emit(), groups.bounds[:-1]) - lengths_to_parent_indices(
        lengths
    )
