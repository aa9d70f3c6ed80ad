"""Compare in-task and tiled smoothing against pointwise reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsefold.operators.smoothing import MAX_SERIES_ROWS_CONF, in_task
from pulsefold.plans.rides.smoothing import (
    smooth_power_robust,
    smoothed_power,
    cross_validate_spans,
)
from tests.builders import ride, rows, table


def fit_local_quadratic(x, y, x0, span_pct=10, trust=1.0, leave_out=False):
    """Return the value and slope at `x0` of a tricube-weighted local quadratic fit."""
    distance = np.abs(x - x0)
    num_neighbors = len(x) * span_pct // 100
    bandwidth = np.sort(distance)[num_neighbors - 1] if num_neighbors else 0
    weight = (
        np.where(distance < bandwidth, (1 - (distance / (bandwidth or 1)) ** 3) ** 3, 0)
        * trust
    )
    mask = (weight > 0) & ~(leave_out & (distance == 0))
    if len(set(x[mask])) < 3:
        return math.nan, math.nan
    _, slope, value = np.polyfit(
        (x[mask] - x0) / bandwidth, y[mask], 2, w=np.sqrt(weight[mask])
    )
    return value, slope / bandwidth


def direct(x, y, **options):
    return np.array([fit_local_quadratic(x, y, x0, **options)[0] for x0 in x])


def robust(x, y):
    fit = direct(x, y)
    for _ in range(3):
        residual = y - fit
        if np.isnan(fit).all() or (scale := np.nanmedian(np.abs(residual))) < 0.001:
            break
        robustness_weights = np.where(
            np.abs(residual) < 6 * scale, (1 - (residual / (6 * scale)) ** 2) ** 2, 0
        )
        refit = direct(x, y, trust=np.where(np.isnan(fit), 1, robustness_weights))
        fit = np.where(np.isnan(refit), fit, refit)
    return fit


def interpolated(x, y):
    def find_split_points(cell):
        if len(cell) <= max(1, len(x) // 50):
            return []
        left, right = np.split(cell, [(len(cell) + 1) // 2])
        return [
            *find_split_points(left),
            (left[-1] + right[0]) / 2,
            *find_split_points(right),
        ]

    margin = max(np.ptp(x) * 0.005, 1)
    knots = sorted({x.min() - margin, *find_split_points(np.sort(x)), x.max() + margin})
    fits = [fit_local_quadratic(x, y, knot) for knot in knots]
    result = np.full(len(x), np.nan)
    for left, right, (value0, slope0), (value1, slope1) in zip(
        knots, knots[1:], fits, fits[1:]
    ):
        hermite_constraints = [[0, 0, 0, 1], [1, 1, 1, 1], [0, 0, 1, 0], [3, 2, 1, 0]]
        width = right - left
        in_interval = (left <= x) & (x < right)
        coefficients = np.linalg.inv(hermite_constraints) @ [
            value0,
            value1,
            slope0 * width,
            slope1 * width,
        ]
        result[in_interval] = np.polyval(coefficients, (x[in_interval] - left) / width)
    return result


@pytest.fixture(scope="module")
def series():
    """Return unsorted (microseconds, watts) edge-case series; None and NaN mark missing values."""
    rng = np.random.default_rng(4)

    def make_noisy_series(size):
        steps = rng.choice(
            [0, 250_000, 10**6, 10**8], size, p=[0.05, 0.1, 0.845, 0.005]
        )
        micros = rng.permutation(np.cumsum(steps))
        watts = 250 + 60 * np.sin(micros / 4e7) + rng.normal(0, 9, size)
        watts[rng.random(size) < 0.02] = 1500
        watts[rng.random(size) < 0.02] = math.nan
        return [None, *micros.tolist()], [100.0, *watts.tolist()]

    return {
        "long": make_noisy_series(2600),
        "usual": make_noisy_series(190),
        "short": make_noisy_series(45),
        "stuck clock": ([0] * 80, [200.0] * 80),
        "no power": ([i * 10**6 for i in range(60)], [None] * 60),
        "single": ([0], [math.inf]),
    }


@pytest.fixture(params=["in task", "tiled"])
def points(request, spark, configure, series):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    if request.param == "tiled":
        configure({MAX_SERIES_ROWS_CONF: 50})
    trackpoints = [
        point
        for name, (micros, watts) in series.items()
        for point in ride(
            name, [None if m is None else m / 1e6 for m in micros], watts=watts
        )
    ]
    return table(spark, "trackpoints", trackpoints)


def to_arrays_with_mask(micros, watts):
    x = np.array(micros, dtype=float)
    y = np.array(watts, dtype=float)
    return x, y, np.isfinite(x) & np.isfinite(y)


def assert_fits(result_df, column, series, reference_fn):
    actual_rows = rows(result_df, "file_name", "point_seq", column)
    for name, samples in series.items():
        x, y, mask = to_arrays_with_mask(*samples)
        expected = np.full(len(x), np.nan)
        if mask.any():
            expected[mask] = reference_fn(x[mask], y[mask])
        actual = np.array(
            [fit for file_name, _, fit in actual_rows if file_name == name], dtype=float
        )
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-6, err_msg=name)


def test_direct_fit(points, series):
    assert_fits(smoothed_power(points), "smoothed_watts", series, direct)


def test_robust_fit(points, series):
    assert_fits(smooth_power_robust(points), "robust_watts", series, robust)


def test_interpolated_fit(points, series):
    assert_fits(
        smoothed_power(points, method="interpolated"),
        "smoothed_watts",
        series,
        interpolated,
    )


def test_span_cross_validation(points, series):
    expected, spans = [], (10, 20, 30)
    for name, samples in sorted(series.items()):
        x, y, mask = to_arrays_with_mask(*samples)
        errors = np.abs(
            [
                y[mask] - direct(x[mask], y[mask], span_pct=s, leave_out=True)
                for s in spans
            ]
        )
        valid_errors = errors[:, ~np.isnan(errors).any(axis=0)]
        if valid_errors.size:
            expected += [
                (
                    1,
                    name,
                    span,
                    len(span_errors),
                    pytest.approx(np.median(span_errors), abs=1e-6),
                )
                for span, span_errors in zip(spans, valid_errors)
            ]
    assert rows(cross_validate_spans(points)) == expected


@settings(deadline=None, database=None)
@given(
    st.sampled_from([in_task.direct, in_task.robust, in_task.interpolated]),
    st.lists(st.integers(1, 5000), min_size=60, max_size=200),
    st.tuples(*[st.floats(-3, 3)] * 3),
)
def test_fit_reproduces_quadratic(fit, steps, coefficients):
    x = np.cumsum([0.0, *steps]) * 1000
    y = np.polyval(coefficients, x / 1e7)
    np.testing.assert_allclose(fit(x, y, 0.1), y, atol=1e-6)


def test_outlier_affects_direct_fit_but_not_robust_fit():
    x = np.arange(200) * 1e6
    y = 200 + np.random.default_rng(5).normal(0, 3, 200)
    y[100] = 600
    assert in_task.direct(x, y, 0.1)[100] > 250
    assert in_task.robust(x, y, 0.1)[100] == pytest.approx(200, abs=5)


def test_span_must_be_a_fraction(spark):
    with pytest.raises(ValueError, match="span"):
        smoothed_power(table(spark, "trackpoints"), span=10)
