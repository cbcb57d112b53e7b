"""Find the maximal repeats in one shard with a bottom-up traversal of its enhanced suffix array.

Suffixes with a common prefix form an LCP interval, and these intervals nest as a tree (Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). An interval's prefix is right-maximal.
It is a maximal repeat if it is also left-diverse, meaning its suffixes are not all preceded by the same byte.
"""

from typing import NamedTuple

import numpy as np

from loadloom.llm.kernels.hashing import SpanHasher
from loadloom.llm.kernels.ragged import Ragged, concat_ranges, run_start_mask
from loadloom.llm.kernels.suffix_array import ABSENT, SuffixArray


class Leaves(NamedTuple):
    """Suffixes that start with a maximal repeat, with the ``length`` of the longest such repeat.

    ``tree`` identifies the suffix's LCP interval tree, and ``leaf`` is its index within that tree.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    tree: np.ndarray
    leaf: np.ndarray


class Repeats(NamedTuple):
    """Maximal repeats. Each occurs at the :class:`Leaves` from index ``first`` to ``last``, inclusive."""

    repeat_id: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_maximal_repeats(
    texts: Ragged, has_duplicates: np.ndarray, min_length: int
) -> tuple[Leaves, Repeats]:
    """Find all maximal repeats of at least ``min_length`` bytes. A text with duplicates also repeats in full."""
    suffix_array = SuffixArray(texts, keep_ranks=True)
    order = suffix_array.order
    lcp = suffix_array.common_prefixes(min_length)
    symbols = suffix_array.texts
    # A duplicate would sort right after its original, so it only needs one placeholder entry for the whole text.
    originals = np.flatnonzero(
        np.isin(order, symbols.bounds[:-1][has_duplicates], kind="table")
    )
    lcp = np.insert(lcp, originals + 1, texts.lengths[symbols.row_of(order[originals])])
    prev_symbols = np.insert(symbols.values[order - 1], originals + 1, ABSENT)
    order = np.insert(order, originals + 1, order[originals])

    # Skip trees whose suffixes are all preceded by the same byte, since they contain no maximal repeats.
    prev_run_ids = np.cumsum(run_start_mask(prev_symbols))
    tree_starts = np.flatnonzero(lcp == 0)
    tree_sizes = np.diff(tree_starts, append=len(order))
    is_left_diverse = (
        prev_run_ids[tree_starts] != prev_run_ids[tree_starts + tree_sizes - 1]
    )
    slots = concat_ranges(tree_starts[is_left_diverse], tree_sizes[is_left_diverse])
    max_lengths, (length, first, last) = _scan_lcp_intervals(
        lcp[slots].tolist(), prev_run_ids[slots].tolist()
    )

    is_leaf = prev_symbols[slots] != ABSENT
    slot_to_leaf = np.cumsum(is_leaf) - 1
    positions = order[slots[is_leaf]]
    first = slot_to_leaf[first]
    last = slot_to_leaf[last]
    row = symbols.row_of(positions)
    indices = np.arange(len(positions))
    hasher = SpanHasher()
    tree = hasher.spans(symbols.values, positions, positions + min_length).view(
        np.int64
    )
    leaf = indices - np.maximum.accumulate(indices * (lcp[slots[is_leaf]] == 0))
    repeat_id = hasher.spans(
        symbols.values, positions[first], positions[first] + length
    ).view(np.int64)
    leaves = Leaves(
        row, positions - symbols.bounds[row], max_lengths[is_leaf], tree, leaf
    )
    return leaves, Repeats(repeat_id, length, first, last)


def _scan_lcp_intervals(
    lcp: list[int], prev_run_ids: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest maximal repeat length per slot, and (length, first, last) per left-diverse interval."""
    max_lengths = np.zeros(len(lcp), np.int64)
    intervals = []
    stack, pending_slots = [(0, 0)], []
    for slot, next_lcp in enumerate([*lcp[1:], 0]):
        pending_slots.append(slot)
        first = slot
        while next_lcp < stack[-1][0]:
            length, first = stack.pop()
            if prev_run_ids[first] != prev_run_ids[slot]:
                intervals.append((length, first, slot))
                while pending_slots and pending_slots[-1] >= first:
                    max_lengths[pending_slots.pop()] = length
        if next_lcp > stack[-1][0]:
            stack.append((next_lcp, first))
    return max_lengths, np.array(intervals, np.int64).reshape(-1, 3).T
