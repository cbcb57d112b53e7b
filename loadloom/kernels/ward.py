"""Ward's hierarchical clustering (Ward, 1963) of a bounded number of weighted centroids."""

from collections.abc import Sequence

import numpy as np


def _compute_merges(
    centroids: np.ndarray, sizes: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return all merges as (cost, target, source) in ascending cost, using the nearest-neighbour chain algorithm."""
    centroids = centroids.astype(float)
    sizes = sizes.astype(float)
    active = np.ones(len(sizes), dtype=bool)
    merges, chain = [], []
    while len(merges) < len(sizes) - 1:
        chain = chain or [int(np.argmax(active))]
        current = chain[-1]
        costs = np.square(centroids - centroids[current]).sum(axis=1) * (
            sizes * sizes[current] / (sizes + sizes[current])
        )
        costs[~active] = costs[current] = np.inf
        nearest = int(np.argmin(costs))
        if len(chain) == 1 or costs[nearest] < costs[chain[-2]]:
            chain.append(nearest)
            continue
        source, target = chain.pop(), chain.pop()
        merges.append((costs[target], target, source))
        centroids[target] = np.average(
            centroids[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        active[source] = False
    return sorted(merges, key=lambda merge: merge[0])


def ward_cuts(
    centroids: np.ndarray, sizes: np.ndarray, cluster_counts: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return a label per centroid for each cluster count. Clusterings are nested; labels are arbitrary integers."""
    labels = np.arange(len(sizes))
    cuts = {count: labels for count in cluster_counts}
    for num_merges, (_, target, source) in enumerate(
        _compute_merges(centroids, sizes), start=1
    ):
        labels = np.where(labels == labels[source], labels[target], labels)
        if len(sizes) - num_merges in cuts:
            cuts[len(sizes) - num_merges] = labels
    return cuts
