"""Vectorised statistics over many short return series."""

import numpy as np

# Maximum number of elements in a temporary matrix.
WORKING_SET_SIZE = 1 << 20


def summed_covariance(
    baskets: np.ndarray, others: np.ndarray | None = None
) -> np.ndarray:
    """Sum the sample covariances of each basket's series with ``others``, or with themselves by default.

    Both arrays are indexed by basket, series and month, with NaN for missing values. Each covariance uses
    pairwise-complete months. The sum is NaN if any pair has fewer than two months in common.
    """
    left_mask, left_values = _mask_and_fill_nan(baskets)
    right_mask, right_values = (
        (left_mask, left_values) if others is None else _mask_and_fill_nan(others)
    )
    chunk_size = max(1, WORKING_SET_SIZE // (len(right_values) * right_values.shape[1]))
    total = np.zeros(len(right_values))
    for start in range(0, baskets.shape[1], chunk_size):
        chunk = left_values[:, start : start + chunk_size]
        chunk_mask = left_mask[:, start : start + chunk_size]
        n_common = chunk_mask @ right_mask.mT
        n_common[n_common < 2] = np.nan
        comoments = (
            chunk @ right_values.mT
            - (chunk @ right_mask.mT) * (chunk_mask @ right_values.mT) / n_common
        )
        total += (comoments / (n_common - 1)).sum(axis=(1, 2))
    return total


def bootstrap_sharpe_ratios(
    series: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Compute the mean over the sample standard deviation for ``n_resamples`` bootstrap resamples of each row.

    A constant resample gives NaN. Resampling depends only on the seed and the series length,
    so results do not depend on how the series are batched.
    """
    n = series.shape[1]
    rng = np.random.default_rng([seed, n])
    median = np.median(series, axis=1, keepdims=True)
    centred = series - median
    chunk_size = max(1, WORKING_SET_SIZE // n)
    ratios = []
    for start in range(0, n_resamples, chunk_size):
        count = min(chunk_size, n_resamples - start)
        indices = rng.integers(n, size=(count, n)) + n * np.arange(count)[:, None]
        weights = (
            np.bincount(indices.ravel(), minlength=count * n).reshape(count, n).T / n
        )
        mean = centred @ weights
        mean_square = centred**2 @ weights
        variance = mean_square - mean**2
        variance[variance <= 1e-13 * mean_square] = np.nan
        ratios.append((mean + median) / np.sqrt(variance * n / (n - 1)))
    return np.hstack(ratios)


def row_quantiles(values: np.ndarray, levels: list[float]) -> np.ndarray:
    """Return each row's nearest-rank quantiles at the given levels, ignoring NaN."""
    counts = (~np.isnan(values)).sum(axis=1, keepdims=True)
    indices = np.maximum(np.ceil(counts * np.array(levels)).astype(int) - 1, 0)
    return np.take_along_axis(np.sort(values, axis=1), indices, axis=1)


def _mask_and_fill_nan(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    present = ~np.isnan(series)
    return present.astype(float), np.where(present, series, 0.0)
