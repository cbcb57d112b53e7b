"""Suffix array construction and binary search over the texts of one shard."""

from collections.abc import Iterator

import numpy as np

from loadloom.llm.kernels.ragged import (
    Ragged,
    batch_slices,
    concat_ranges,
    sort_with_indices,
)

ABSENT = -1
_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """A generalized suffix array over texts of non-negative symbols, built by prefix doubling.

    ``texts`` has a unique separator after each text, so matches never cross a text boundary.
    ``order`` lists its positions in ascending suffix order. Each doubling step sorts only the suffixes
    that are still tied, as in Larsson and Sadakane, "Faster suffix sorting" (2007).
    """

    def __init__(self, texts: Ragged, keep_ranks: bool = False):
        num_texts = len(texts.lengths)
        self._largest_symbol = int(texts.values.max(initial=0))
        separators = self._largest_symbol + 1 + np.arange(num_texts)
        symbols = np.insert(texts.values.astype(np.int32), texts.bounds[1:], separators)
        self.texts = Ragged(symbols, texts.bounds + np.arange(num_texts + 1))
        self.order = np.arange(len(symbols))
        self._ranks = []

        rank = np.append(symbols, np.int32(0))
        tied_indices = self.order.copy()
        prefix_length = 1
        radix = np.int64(max(len(symbols), rank.max() + 1))
        while len(tied_indices):
            if keep_ranks:
                self._ranks.append(rank.copy())
            tied_suffixes = self.order[tied_indices]
            keys, sort_order = sort_with_indices(
                rank[tied_suffixes] * radix + rank[tied_suffixes + prefix_length]
            )
            self.order[tied_indices] = tied_suffixes = tied_suffixes[sort_order]
            is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[tied_suffixes] = np.maximum.accumulate(
                tied_indices * is_group_start[:-1]
            )
            tied_indices = tied_indices[~(is_group_start[:-1] & is_group_start[1:])]
            prefix_length = 2 * prefix_length

    def common_prefixes(self, min_length: int) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

        Lengths below ``min_length`` are reported as 0. Requires ``keep_ranks=True``.
        """
        lengths = np.zeros(len(self.order), np.int64)
        min_level = min_length.bit_length() - 1
        if min_level < len(self._ranks):
            indices = (
                np.flatnonzero(np.diff(self._ranks[min_level][self.order]) == 0) + 1
            )
            previous = self.order[indices - 1]
            current = self.order[indices]
            lcp = np.zeros(len(indices), np.int64)
            for level, rank in reversed(list(enumerate(self._ranks))):
                lcp += (rank[previous + lcp] == rank[current + lcp]) * (1 << level)
            lengths[indices] = lcp * (lcp >= min_length)
        return lengths

    def matches(self, queries: Ragged, min_lengths: np.ndarray) -> np.ndarray:
        """Find all maximal exact matches of at least ``min_lengths[query]`` symbols.

        The result has five rows: query index, query offset, text index, text offset and match length. All query
        suffixes are searched together: each step narrows their suffix array intervals by one more symbol, and
        entries that leave an interval match exactly up to that depth. ``ABSENT`` in a query matches nothing.
        """
        query_symbols = np.insert(queries.values, queries.bounds[1:], ABSENT)
        query_symbols[query_symbols > self._largest_symbol] = ABSENT
        queries = Ragged(query_symbols, queries.bounds + np.arange(len(queries.bounds)))
        required_lengths = np.repeat(np.maximum(min_lengths, 1), queries.lengths)
        suffixes = np.flatnonzero(query_symbols != ABSENT)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        match_batches = [np.zeros((3, 0), np.int64)]
        depth = 0
        while len(suffixes):
            targets = query_symbols[suffixes + depth]
            new_low = self._first_at_least(targets, depth, low, high)
            new_high = self._first_at_least(targets + 1, depth, new_low, high)
            for start, stop in ((low, new_low), (new_high, high)):
                is_match = (required_lengths[suffixes] <= depth) & (start < stop)
                match_batches.extend(
                    self._left_maximal(
                        query_symbols,
                        suffixes[is_match],
                        start[is_match],
                        stop[is_match],
                        depth,
                    )
                )
            active = new_low < new_high
            suffixes = suffixes[active]
            low = new_low[active]
            high = new_high[active]
            depth = depth + 1

        suffix, position, length = np.concatenate(match_batches, axis=1)
        query = queries.row_of(suffix)
        text = self.texts.row_of(position)
        return np.stack(
            [
                query,
                suffix - queries.bounds[query],
                text,
                position - self.texts.bounds[text],
                length,
            ]
        )

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each interval for the first suffix whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.texts.values[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    def _left_maximal(
        self,
        query_symbols: np.ndarray,
        suffixes: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        """Yield batches of the occurrences in the given intervals that cannot be extended to the left."""
        counts = stop - start
        for batch in batch_slices(counts, _OCCURRENCE_BATCH_SIZE):
            suffix = np.repeat(suffixes[batch], counts[batch])
            position = self.order[concat_ranges(start[batch], counts[batch])]
            is_left_maximal = (
                query_symbols[suffix - 1] != self.texts.values[position - 1]
            )
            yield np.stack(
                [
                    suffix[is_left_maximal],
                    position[is_left_maximal],
                    np.full(is_left_maximal.sum(), length),
                ]
            )
