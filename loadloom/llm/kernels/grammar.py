"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from typing import NamedTuple

import numpy as np

from loadloom.llm.kernels.hashing import splitmix64_mix
from loadloom.llm.kernels.ragged import lengths_to_offsets

# Storing a rule costs as much as four symbols, so it breaks even at four uses.
_MIN_PAIR_COUNT = 4
_MIN_GAIN = 0.02
_TABLE_BITS = 18


class Grammar(NamedTuple):
    """A compressed symbol sequence and the rules needed to decode it.

    If ``s < len(alphabet)``, symbol ``s`` is a terminal for the token id ``alphabet[s]``. Otherwise it is the pair
    of earlier symbols ``rules[s - len(alphabet)]``, which expands to ``expansions[s - len(alphabet)]`` ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray
    sequence: np.ndarray

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, expansions: bytes, sequence: bytes
    ) -> "Grammar":
        """Deserialize a grammar from the little-endian bytes of its fields."""
        ids = np.frombuffer(alphabet, "<u4")
        dtype = _symbol_dtype(len(ids))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            ids, pairs, np.frombuffer(expansions, "<u4"), np.frombuffer(sequence, dtype)
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using expansion lengths to skip symbols outside the range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.expansions])
        left, right = np.concatenate(
            [np.zeros((num_terminals, 2), np.int64), self.rules]
        ).T.copy()
        bounds = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = bounds[-1] if stop is None else min(stop, bounds[-1])
        symbol_range = slice(
            np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, stop)
        )
        symbols = self.sequence[symbol_range].astype(np.int64)
        offsets = bounds[:-1][symbol_range] - start

        ids = np.empty(max(stop - start, 0), "<u4")
        while len(symbols) and len(ids):
            is_terminal = symbols < num_terminals
            done = np.flatnonzero(is_terminal)
            pending = np.flatnonzero(~is_terminal)
            ids[offsets[done]] = self.alphabet[symbols[done]]
            symbols = symbols[pending]
            offsets = offsets[pending]
            left_symbols = left[symbols]
            right_offsets = offsets + lengths[left_symbols]
            needs_left = right_offsets > 0
            needs_right = right_offsets < len(ids)
            symbols = np.concatenate(
                [left_symbols[needs_left], right[symbols[needs_right]]]
            )
            offsets = np.concatenate([offsets[needs_left], right_offsets[needs_right]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until a pass barely shortens the sequence.

    Each pass replaces many pairs at once. When two overlap, the more frequent one takes priority, as it would
    with sequential replacement. Symbol ids are assigned per shard, so they usually fit in 16 bits.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    dtype = _symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
    rules = [np.zeros((0, 2), dtype)]
    lengths = np.ones(len(alphabet), "<u4")
    while len(sequence) > _MIN_PAIR_COUNT:
        # Reserve half of the unused symbols for longer phrases in later passes.
        positions, pair_ids, pairs = _choose_pairs(
            sequence, (np.iinfo(dtype).max - len(lengths)) // 2
        )
        sequence[positions] = len(lengths) + pair_ids
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = np.compress(keep_mask, sequence)
        rules.append(pairs)
        lengths = np.append(lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
        if len(positions) < _MIN_GAIN * len(keep_mask):
            break
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _symbol_dtype(num_terminals: int) -> np.dtype:
    return np.dtype("<u2" if num_terminals <= 3 << 14 else "<u4")


def _choose_pairs(
    sequence: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select up to ``max_pairs`` pairs; return their non-overlapping positions, the pair id at each, and the pairs."""
    bits = 8 * sequence.itemsize
    codes = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    codes <<= bits
    codes |= sequence[1:]
    unique_codes, counts = np.unique(codes, return_counts=True)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    # Break ties by hash: in code order, a phrase of increasing symbols would shrink by only one pair per pass.
    ranked_codes = unique_codes[
        frequent[
            np.lexsort((splitmix64_mix(unique_codes[frequent]), -counts[frequent]))[
                :max_pairs
            ][::-1]
        ]
    ]

    # All pairs tie within a run of one symbol, so give every other position a higher priority.
    priority = np.zeros(len(codes) + 2, np.int32)
    np.left_shift(_lookup_ranks(codes, ranked_codes), 1, out=priority[1:-1])
    priority[1:-1:2] |= 1
    positions = np.flatnonzero(
        priority[1:-1] > np.maximum(np.maximum(priority[:-2], priority[2:]), 1)
    )
    ranks = (priority[positions + 1] >> 1) - np.int64(1)

    meets_min_count = np.bincount(ranks, minlength=len(ranked_codes)) >= _MIN_PAIR_COUNT
    pairs = np.stack(
        [ranked_codes[meets_min_count] >> bits, ranked_codes[meets_min_count]], axis=1
    ).astype(sequence.dtype)
    selected = np.flatnonzero(meets_min_count[ranks])
    return positions[selected], (np.cumsum(meets_min_count) - 1)[ranks[selected]], pairs


def _lookup_ranks(codes: np.ndarray, ranked_codes: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each code in ``ranked_codes`` (ordered by ascending frequency), or 0 if absent.

    On a hash collision, the less frequent code also gets 0, which defers it to a later pass.
    """
    bits = 8 * codes.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * codes.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
            bits - _TABLE_BITS
        )

    table = np.zeros(1 << _TABLE_BITS, np.int32)
    np.maximum.at(
        table,
        hash_to_slots(ranked_codes),
        np.arange(1, len(ranked_codes) + 1, dtype=np.int32),
    )
    ranks = table.take(hash_to_slots(codes))
    ranks *= np.insert(ranked_codes, 0, 0).take(ranks) == codes
    return ranks
