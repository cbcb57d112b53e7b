"""Test shingle sequences for similarity using banded alignment.

Similarity is the fraction of columns that match in the optimal alignment using only insertions and deletions.
Without reordering, this equals the Jaccard similarity of the two shingle multisets; reordering lowers it.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from loadloom.llm.kernels.ragged import Ragged

_STRIP_WIDTH = 1024


def min_required_matches(
    left_length: int, right_length: int | np.ndarray, threshold: float
) -> np.ndarray:
    """Return the minimum number of matches for sequences of these lengths to reach ``threshold`` similarity."""
    return np.ceil(
        threshold * (left_length + right_length) / (1 + threshold) - 1e-9
    ).astype(np.int64)


def are_similar(left: Sequence[int], right: Sequence[int], threshold: float) -> bool:
    """Return whether the similarity of two sequences is at least ``threshold``.

    The result is exact, since an alignment that leaves the band has too many gaps to reach the threshold.
    """
    min_matches = int(min_required_matches(len(left), len(right), threshold))
    if min(len(left), len(right)) < min_matches:
        return False
    return (
        count_banded_matches(left, right, max(len(left), len(right)) - min_matches)
        >= min_matches
    )


def count_banded_matches(
    left: Sequence[int],
    right: Sequence[int],
    band: int,
    strip_width: int = _STRIP_WIDTH,
) -> int:
    """Count the matches in the optimal alignment, provided it stays within ``band`` of the diagonal.

    The dynamic programming table is filled in column strips. Each row of a strip is a bit vector in one integer,
    and carries propagate between strips (Crochemore et al., "A fast and practical bit-vector algorithm", 2001).
    """
    carries, matches = [0] * len(right), 0
    for strip_start in range(0, len(left), strip_width):
        symbol_masks = {}
        width = min(strip_width, len(left) - strip_start)
        for bit, symbol in enumerate(left[strip_start : strip_start + width]):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << bit
        unmatched = full_mask = (1 << width) - 1
        for row in range(
            max(strip_start - band, 0), min(strip_start + width + band, len(right))
        ):
            hits = unmatched & symbol_masks.get(right[row], 0)
            total = unmatched + hits + carries[row]
            carries[row], unmatched = (
                total >> width,
                (total | (unmatched - hits)) & full_mask,
            )
        matches += width - unmatched.bit_count()
    return matches


def find_spanning_edges(
    shingles: Ragged,
    sketches: np.ndarray,
    groups: np.ndarray,
    is_query: np.ndarray,
    is_target: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar rows that form a spanning forest over ``groups``.

    A candidate pair is a query row and a target row that share a sketch value. The number of shared shingles is an
    upper bound on matches, which prunes most pairs before alignment. Pairs in already connected groups are skipped.
    """
    unique_shingles, shingle_ids = np.unique(shingles.values, return_inverse=True)
    texts = Ragged(shingle_ids, shingles.bounds)
    lengths = shingles.lengths
    groups = groups.copy()
    is_target = is_target.copy()
    for query in np.flatnonzero(is_query):
        is_target[query] = False
        is_candidate = (
            is_target
            & (groups != groups[query])
            & (sketches == sketches[query]).any(axis=1)
        )
        if not is_candidate.any():
            continue
        in_query = np.zeros(len(unique_shingles), np.int32)
        in_query[texts.row(query)] = 1
        shared_counts = np.minimum(
            np.add.reduceat(
                in_query.take(shingle_ids), texts.bounds[:-1], dtype=np.int32
            ),
            lengths[query],
        )
        for candidate in np.flatnonzero(
            is_candidate
            & (
                shared_counts
                >= min_required_matches(lengths[query], lengths, threshold)
            )
        ):
            if groups[candidate] == groups[query]:
                continue
            if are_similar(
                texts.row(query).tolist(), texts.row(candidate).tolist(), threshold
            ):
                groups[groups == groups[candidate]] = groups[query]
                yield query, candidate
