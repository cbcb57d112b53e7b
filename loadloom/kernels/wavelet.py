"""The Daubechies-4 filter bank (Daubechies, 1988)."""

import numpy as np

# Published coefficients of the low-pass decomposition filter.
LOW_PASS = (
    -0.010597401785069032,
    0.0328830116668852,
    0.030841381835560764,
    -0.18703481171909309,
    -0.027983769416859854,
    0.6308807679298589,
    0.7148465705529157,
    0.2303778133088965,
)
HIGH_PASS = tuple(
    (-1) ** (index + 1) * tap for index, tap in enumerate(reversed(LOW_PASS))
)
OVERLAP = len(LOW_PASS) - 1


def dwt_step(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply one DWT level with symmetric padding, and return the approximation and detail coefficients."""
    padded = np.pad(values, OVERLAP, mode="symmetric")
    return (
        np.convolve(padded, LOW_PASS, "valid")[1::2],
        np.convolve(padded, HIGH_PASS, "valid")[1::2],
    )


def causal_swt_step(values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply one undecimated transform level using only current and past values; NaN where history is too short."""
    stride, length = 2 ** (level - 1), len(values)
    padded = np.r_[np.full(OVERLAP * stride, np.nan), values]
    lagged = np.stack(
        [padded[(OVERLAP - lag) * stride :][:length] for lag in range(OVERLAP + 1)]
    )
    return np.dot(LOW_PASS, lagged), np.dot(HIGH_PASS, lagged)
