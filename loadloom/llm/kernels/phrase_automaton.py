"""Verify recurring passages within one shard and locate their occurrences with an Aho-Corasick automaton."""

import ahocorasick
import numpy as np

from loadloom.llm.kernels.hashing import SpanHasher, splitmix64_mix
from loadloom.llm.kernels.ragged import Ragged, concat_ranges

# Each word id is encoded as one character for the automaton, using the roughly one million code points from here up.
_FIRST_CODE_POINT = 0x10000


def find_recurring_passages(
    texts: Ragged, first_doc: np.ndarray, last_doc: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets in ``texts.values`` of one occurrence of each recurring passage.

    A window is recurring if it appears in documents with different ids. Adjacent windows are merged into a passage
    only if they always occur together, so a passage always matches in full or not at all.
    """
    window_counts = np.maximum(texts.lengths - window + 1, 0)
    starts = concat_ranges(texts.bounds[:-1], window_counts)
    hashes = SpanHasher().windows(splitmix64_mix(texts.values), window)[starts]
    _, first_index, window_id, frequency = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    min_doc = min_per_group(window_id, first_doc.repeat(window_counts))
    max_doc = ~min_per_group(window_id, ~last_doc.repeat(window_counts))

    next_id = np.where(np.roll(starts, -1) == starts + 1, np.roll(window_id, -1), -1)
    next_mismatches = np.bincount(window_id, next_id != next_id[first_index][window_id])
    merges_with_next = (
        (next_id >= 0)
        & (next_mismatches[window_id] == 0)
        & (frequency[window_id] == frequency[next_id])
    )
    first_windows = np.flatnonzero(~np.roll(merges_with_next, 1))
    last_windows = np.flatnonzero(~merges_with_next)
    keep_mask = (first_index[window_id[first_windows]] == first_windows) & (
        min_doc < max_doc
    )[window_id[first_windows]]
    return starts[first_windows[keep_mask]], starts[last_windows[keep_mask]] + window


def find_occurrences(passages: Ragged, texts: Ragged) -> np.ndarray:
    """Find all passage occurrences, including overlaps, as three rows: text index, start offset and passage index."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    matches = []
    for passage_id in range(len(passages.lengths)):
        automaton.add_word(_encode_as_string(passages.row(passage_id)), passage_id)
    if len(automaton):
        automaton.make_automaton()
        for row in range(len(texts.lengths)):
            matches.extend(
                (row, end_index, passage_id)
                for end_index, passage_id in automaton.iter(
                    _encode_as_string(texts.row(row))
                )
            )
    row, end_index, passage_id = np.array(matches, np.int64).reshape(-1, 3).T
    return np.stack([row, end_index + 1 - passages.lengths[passage_id], passage_id])


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, given zero-based group ids."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _encode_as_string(word_ids: np.ndarray) -> str:
    return (word_ids + _FIRST_CODE_POINT).astype("<u4").tobytes().decode("utf-32-le")
