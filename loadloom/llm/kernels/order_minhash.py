"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019) over word shingles."""

import numpy as np

from loadloom.llm.kernels.hashing import SpanHasher, splitmix64_mix
from loadloom.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from loadloom.llm.kernels.words import split_on_whitespace

_POSITION_MASK = np.uint64((1 << 32) - 1)


def shingle_hashes(texts: Ragged, shingle_size: int, hasher: SpanHasher) -> Ragged:
    """Hash every ``shingle_size`` consecutive words, ignoring ASCII case. A shorter text with words is one shingle."""
    words = split_on_whitespace(
        Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds)
    )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = starts + np.minimum(word_counts, shingle_size).repeat(shingle_counts)
    return Ragged(
        hasher.spans(hasher.spans(words.data, words.starts, words.ends), starts, ends),
        lengths_to_offsets(shingle_counts),
    )


def order_minhash_sketches(
    shingles: Ragged, num_permutations: int, num_samples: int
) -> Ragged:
    """Compute one hash per random permutation of the occurrence-labeled shingles, for each text that has any.

    Each hash combines the first ``num_samples`` shingles under the permutation, taken in text order. Two texts
    share a hash only if they select the same shingles and contain them in the same order.
    """
    labeled_hashes = _hash_with_occurrence(shingles)
    has_shingles = shingles.lengths > 0
    starts = shingles.bounds[:-1][has_shingles]
    positions = np.arange(len(labeled_hashes), dtype=np.uint64)
    sketches = np.empty((len(starts), num_permutations), np.uint64)
    for permutation, multiplier in enumerate(
        splitmix64_mix(np.arange(num_permutations)) | np.uint64(1)
    ):
        sort_keys = labeled_hashes * multiplier & ~_POSITION_MASK | positions
        samples = []
        for _ in range(num_samples):
            samples.append(np.minimum.reduceat(sort_keys, starts) & _POSITION_MASK)
            sort_keys[samples[-1]] |= ~_POSITION_MASK
        sketch = np.full(len(starts), multiplier)
        for sample in np.sort(samples, axis=0):
            sketch = splitmix64_mix(sketch ^ labeled_hashes[sample])
        sketches[:, permutation] = sketch
    return Ragged(sketches.ravel(), lengths_to_offsets(has_shingles * num_permutations))


def _hash_with_occurrence(shingles: Ragged) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences in the same text."""
    salted_hashes = shingles.values + splitmix64_mix(
        np.arange(len(shingles.lengths))
    ).repeat(shingles.lengths)
    order = np.argsort(salted_hashes, kind="stable")
    indices = np.arange(len(salted_hashes))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = indices - np.maximum.accumulate(
        indices * run_start_mask(salted_hashes[order])
    )
    return splitmix64_mix(shingles.values + occurrence)
