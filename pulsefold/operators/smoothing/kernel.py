"""Numerical routines for local quadratic regression with tricube weights (LOESS).

See Cleveland (1979), "Robust locally weighted regression and smoothing scatterplots", and
Cleveland and Grosse (1991), "Computational methods for local regression".

Input points are pre-aggregated into readings: ascending positions `x`, each with the `mass` (sum
of weights) and `load` (weighted sum of values) of the points at that position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Stops floating-point error from truncating a product such as 190 * 0.1 to the integer below.
SPAN_TOLERANCE = 1e-5

# Robust fits: the number of refits, the residual at which a point's weight reaches zero (as a
# multiple of the median residual), and the median residual below which refitting stops.
ROBUST_REFITS = 3
ROBUST_CUTOFF = 6
ROBUST_MIN_SCALE = 0.001

# Interpolated fits: the cell size as a fraction of the neighbourhood size, and the margin around
# the data as a fraction of its range.
CELL_FRACTION = 0.2
CELL_MARGIN = 0.005

# A tricube weight has degree 9 and a quadratic fit adds 4, so 14 nodes represent it exactly.
_CHEBYSHEV_NODES = -np.cos(np.linspace(0, np.pi, 14))

_WEIGHTS_PER_BATCH = 1 << 14


def knn_bandwidth(x: np.ndarray, x_eval: np.ndarray, span: float) -> np.ndarray:
    """Return the radius around each of `x_eval` that covers the fraction `span` of points `x`."""
    k = min(len(x), int(len(x) * span + SPAN_TOLERANCE))
    if k == 0:
        return np.zeros(len(x_eval))
    start = np.searchsorted((x[:-k] + x[k:]) / 2, x_eval)
    return np.maximum(x_eval - x[start], x[start + k - 1] - x_eval)


def fit_local_quadratic(
    x: np.ndarray,
    mass: np.ndarray,
    load: np.ndarray,
    x_eval: np.ndarray,
    bandwidth: np.ndarray,
    *,
    support: np.ndarray | None = None,
    leave_out: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a weighted quadratic around each of `x_eval`, and return its value and slope there.

    Both are NaN where fewer than three distinct positions have nonzero weight; `support` is the
    number of such positions that a compressed reading represents. `leave_out` excludes the
    reading at the evaluation point itself.
    """
    cum_support = np.concatenate(
        [[0], np.cumsum(mass > 0 if support is None else support)]
    )
    start = np.searchsorted(x, x_eval - bandwidth, "right")
    end = np.searchsorted(x, x_eval + bandwidth)
    num_distinct = cum_support[end] - cum_support[start]
    if leave_out:
        num_distinct -= (
            cum_support[np.searchsorted(x, x_eval, "right")]
            - cum_support[np.searchsorted(x, x_eval)]
        )
    value, slope = np.full((2, len(x_eval)), np.nan)
    solvable = np.flatnonzero(num_distinct >= 3)
    if len(solvable) == 0:
        return value, slope

    window_size = int((end - start)[solvable].max())
    windows = sliding_window_view(np.stack([x, mass, load]), window_size, axis=1)
    batch_size = max(1, _WEIGHTS_PER_BATCH // window_size)
    for offset in range(0, len(solvable), batch_size):
        indices = solvable[offset : offset + batch_size]
        window_x, window_mass, window_load = windows[
            :, np.minimum(start[indices], len(x) - window_size)
        ]
        u = (window_x - x_eval[indices, None]) / bandwidth[indices, None]
        tricube_base = np.maximum(1 - np.abs(u * u * u), 0)
        tricube = tricube_base * tricube_base * tricube_base
        if leave_out:
            tricube[u == 0] = 0
        value[indices], scaled_slope = _solve_quadratic_at_zero(
            u, tricube * window_mass, tricube * window_load
        )
        slope[indices] = scaled_slope / bandwidth[indices]
    return value, slope


def _solve_quadratic_at_zero(
    u: np.ndarray, mass: np.ndarray, load: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve one least-squares problem per row, using polynomials orthogonal under weights `mass`.

    The normal equations are ill-conditioned when the readings cluster next to a recording gap.
    """

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)

    total_weight = mass.sum(axis=1)
    mean_u = dot(mass, u) / total_weight
    mean_y = load.sum(axis=1) / total_weight
    linear_basis = u - mean_u[:, None]
    weighted_linear = mass * linear_basis
    linear_sq = linear_basis * linear_basis
    linear_norm_sq = dot(mass, linear_sq)
    skew = dot(weighted_linear, linear_sq) / linear_norm_sq
    variance = linear_norm_sq / total_weight
    quad_basis = linear_sq - skew[:, None] * linear_basis - variance[:, None]

    residuals = load - mean_y[:, None] * mass
    linear_coef = dot(residuals, linear_basis) / linear_norm_sq
    quad_coef = dot(
        residuals - linear_coef[:, None] * weighted_linear, quad_basis
    ) / dot(mass * quad_basis, quad_basis)
    value = (
        mean_y
        - linear_coef * mean_u
        + quad_coef * (mean_u * (mean_u + skew) - variance)
    )
    return value, linear_coef - quad_coef * (2 * mean_u + skew)


def compress_readings(
    x: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compress consecutive readings to at most 14 that give the same fit outside their range.

    Each reading's `weights` (one column each for mass and load) are distributed over Chebyshev
    nodes by interpolation, which preserves every polynomial moment that a fit uses.
    """
    if len(x) <= len(_CHEBYSHEV_NODES):
        return x, weights
    centre = (x[0] + x[-1]) / 2
    radius = (x[-1] - x[0]) / 2
    nodes = centre + radius * _CHEBYSHEV_NODES
    node_basis, reading_basis = (
        np.polynomial.chebyshev.chebvander(
            (positions - centre) / radius, len(_CHEBYSHEV_NODES) - 1
        ).T
        for positions in (nodes, x)
    )
    return nodes, np.linalg.solve(node_basis, reading_basis @ weights)


def cell_split_ranks(num_points: int, span: float) -> list[int]:
    """Recursively bisect sorted points into small cells; return the rank left of each split."""
    max_cell_size = max(1, int(num_points * span * CELL_FRACTION))
    ranks, cells = [], [(1, num_points)]
    while cells:
        first, last = cells.pop()
        if last - first + 1 > max_cell_size:
            middle = (first + last) // 2
            ranks.append(middle)
            cells += [(first, middle), (middle + 1, last)]
    return sorted(ranks)


def hermite_interpolate(x_eval, left, right):
    """Interpolate between two cell vertices, each (position, value, slope) as arrays or columns."""
    (x0, value0, slope0), (x1, value1, slope1) = left, right
    t = (x_eval - x0) / (x1 - x0)
    one_minus_t = 1 - t
    left_term = (
        one_minus_t * one_minus_t * (value0 * (1 + 2 * t) + slope0 * (x_eval - x0))
    )
    right_term = t * t * (value1 * (1 + 2 * one_minus_t) + slope1 * (x_eval - x1))
    return left_term + right_term
