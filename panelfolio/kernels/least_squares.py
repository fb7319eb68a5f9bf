"""Least squares via QR decomposition, which unlike the normal equations doesn't square the condition number."""

import numpy as np

# With columns scaled to unit norm, singular values this small are rounding noise.
NOISE_TOLERANCE = 1e-13


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the QR factor R, which has the same Gram matrix as ``matrix`` and no more rows than columns."""
    return np.linalg.qr(matrix, mode="r")


def solve_least_squares(r_factor: np.ndarray) -> tuple[float, np.ndarray]:
    """Solve for the intercept and weights, given the :func:`triangular_factor` of ``[1, features, target]``.

    If features are collinear, the minimum-norm weights are returned.
    """
    n_cols = r_factor.shape[1]
    r_factor = np.vstack([r_factor, np.zeros((n_cols - len(r_factor), n_cols))])
    # Normalise the columns before testing for collinearity, so no feature is dropped because of its scale.
    norms = np.hypot.reduce(r_factor[:, 1:-1], axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(r_factor[1:-1, 1:-1] / norms)
    directions = vt.T / norms[:, None]
    is_nonzero = singular_values > NOISE_TOLERANCE
    weights = directions[:, is_nonzero] @ (
        u[:, is_nonzero].T @ r_factor[1:-1, -1] / singular_values[is_nonzero]
    )
    null_space = directions[:, ~is_nonzero]
    weights -= null_space @ np.linalg.lstsq(null_space, weights, rcond=0)[0]
    return (
        float((r_factor[0, -1] - r_factor[0, 1:-1] @ weights) / r_factor[0, 0]),
        weights,
    )
