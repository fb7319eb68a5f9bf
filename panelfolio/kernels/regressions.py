"""Batched fitting of many small linear regressions."""

import numpy as np

# Features with a smaller standard deviation or correlation determinant count as constant or collinear.
MIN_SPREAD = 1e-9
MIN_SUM_OF_SQUARES = 1e-18


def fit_ols_batch(samples: np.ndarray) -> np.ndarray:
    """Return the intercept, slopes and R squared for each ``[features, target]`` matrix; NaN if undefined.

    Uses QR decomposition of the centred matrices, since using covariances would square the condition number.
    """
    shifted = samples - samples[:, :1]
    r_factors = np.linalg.qr(shifted - shifted.mean(axis=1, keepdims=True), mode="r")
    total_ss = (r_factors**2).sum(axis=1)
    residual_ss = r_factors.diagonal(axis1=1, axis2=2) ** 2
    with np.errstate(all="ignore"):
        unexplained = residual_ss / total_ss
    has_variance = (total_ss[:, :-1] / (samples.shape[1] - 1) >= MIN_SPREAD**2).all(
        axis=1
    )
    is_valid = has_variance & (unexplained[:, :-1].prod(axis=1) >= MIN_SPREAD)

    means = samples[is_valid].mean(axis=1)
    fits = np.full((len(samples), samples.shape[2] + 1), np.nan)
    slopes = np.linalg.solve(
        r_factors[is_valid, :-1, :-1], r_factors[is_valid, :-1, -1:]
    )[..., 0]
    r_squared = np.where(
        total_ss[is_valid, -1] >= MIN_SUM_OF_SQUARES,
        1 - unexplained[is_valid, -1],
        np.nan,
    )
    fits[is_valid] = np.column_stack(
        [means[:, -1] - (slopes * means[:, :-1]).sum(axis=1), slopes, r_squared]
    )
    return fits
