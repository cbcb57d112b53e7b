"""Naive reference implementations of published algorithms, used to validate the optimized versions."""

from itertools import combinations

import numpy as np

from loadloom.kernels.wavelet import LOW_PASS


def loess_at(values: np.ndarray, position: int, span: int) -> float:
    """Return the LOESS estimate at ``position``: a tricube-weighted linear fit to the ``span`` nearest values."""
    width = min(span, len(values))
    neighbors = np.arange(width) + np.clip(position - span // 2, 0, len(values) - width)
    radius = np.abs(neighbors - position).max() + (span - width) // 2
    weights = (1 - (np.abs(neighbors - position) / radius) ** 3) ** 3
    return np.polyfit(neighbors - position, values[neighbors], 1, w=np.sqrt(weights))[1]


def stl(
    values: np.ndarray, period: int, trend_span: int, low_pass_span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the STL seasonal and trend components, using five inner iterations and a seasonal span of 7."""
    positions = range(len(values))
    trend = np.zeros(len(values))
    for _ in range(5):
        cycles = np.empty(len(values) + 2 * period)
        for phase in range(period):
            subseries = (values - trend)[phase::period]
            cycles[phase::period] = [
                loess_at(subseries, i, 7) for i in range(-1, len(subseries) + 1)
            ]
        moving_avg = cycles
        for width in (period, period, 3):
            moving_avg = np.convolve(moving_avg, np.ones(width) / width, "valid")
        seasonal = cycles[period:-period] - [
            loess_at(moving_avg, i, low_pass_span) for i in positions
        ]
        trend = np.array(
            [loess_at(values - seasonal, i, trend_span) for i in positions]
        )
    return seasonal, trend


def wavelet_level(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return single-level DWT approximation and detail coefficients, each summed directly with symmetric padding."""
    indices = (2 * np.arange((len(values) + 7) // 2)[:, None] + 1 - np.arange(8)) % (
        2 * len(values)
    )
    windows = values[np.minimum(indices, 2 * len(values) - 1 - indices)]
    return windows @ LOW_PASS, windows @ [
        (-1) ** (tap + 1) * LOW_PASS[7 - tap] for tap in range(8)
    ]


def within_cluster_sum_of_squares(points: np.ndarray) -> float:
    return np.square(points - points.mean(axis=0)).sum()


def ward_partitions(points: np.ndarray) -> dict[int, set[frozenset]]:
    """Map each cluster count to its clusters of row indices, greedily merging the pair with the lowest Ward cost."""

    def merge_cost(pair: tuple[frozenset, frozenset]) -> float:
        return within_cluster_sum_of_squares(points[list(pair[0] | pair[1])]) - sum(
            within_cluster_sum_of_squares(points[list(cluster)]) for cluster in pair
        )

    clusters = {frozenset([row_index]) for row_index in range(len(points))}
    partitions = {len(clusters): clusters}
    while len(clusters) > 1:
        left, right = min(combinations(clusters, 2), key=merge_cost)
        clusters = partitions[len(clusters)] = clusters - {left, right} | {left | right}
    return partitions


def labels_to_partition(labels: np.ndarray) -> set[frozenset]:
    return {frozenset(np.flatnonzero(labels == label)) for label in np.unique(labels)}
