"""Smooth series that fit in a task: Spark partitions and sorts them, and NumPy fits them."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsefold.operators.smoothing import kernel

_WORKING_COLUMNS = ["_starts", "_micros", "_value"]

FitFn = Callable[[np.ndarray, np.ndarray, float], np.ndarray]


def direct(
    x: np.ndarray, y: np.ndarray, span: float, trust=None, leave_out=False
) -> np.ndarray:
    """Fit at every point. `trust` holds optional per-point robustness weights."""
    times, inverse_index, mass, load = _merge_tied_points(x, y, trust)
    bandwidth = kernel.knn_bandwidth(x, times, span)
    return kernel.fit_local_quadratic(
        times, mass, load, times, bandwidth, leave_out=leave_out
    )[0][inverse_index]


def robust(x: np.ndarray, y: np.ndarray, span: float) -> np.ndarray:
    """Fit at every point, then refit with bisquare weights to downweight large residuals."""
    fit = direct(x, y, span)
    has_fit = ~np.isnan(fit)
    for _ in range(kernel.ROBUST_REFITS if has_fit.any() else 0):
        residuals = np.where(has_fit, np.abs(y - fit), 0)
        scale = np.median(residuals[has_fit])
        if scale < kernel.ROBUST_MIN_SCALE:
            break
        robustness_weights = (
            np.maximum(1 - (residuals / (kernel.ROBUST_CUTOFF * scale)) ** 2, 0) ** 2
        )
        refit = direct(x, y, span, robustness_weights)
        fit = np.where(np.isnan(refit), fit, refit)
    return fit


def interpolated(x: np.ndarray, y: np.ndarray, span: float) -> np.ndarray:
    """Fit only at cell vertices and use cubic Hermite interpolation between them."""
    ranks = np.array(kernel.cell_split_ranks(len(x), span), dtype=int)
    margin = max(kernel.CELL_MARGIN * x[-1], 1)
    vertices = np.unique([-margin, *(x[ranks - 1] + x[ranks]) / 2, x[-1] + margin])
    times, _, mass, load = _merge_tied_points(x, y)
    bandwidth = kernel.knn_bandwidth(x, vertices, span)
    fits = np.stack(
        [vertices, *kernel.fit_local_quadratic(times, mass, load, vertices, bandwidth)]
    )
    cell_index = np.searchsorted(vertices, x, "right")
    return kernel.hermite_interpolate(x, fits[:, cell_index - 1], fits[:, cell_index])


def smooth(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    fit_fn: FitFn,
    span: float,
) -> DataFrame:
    """Fit `value_col` on `time_col` per series with `fit_fn` and add the result as `output_col`."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            fitted = np.full(len(table), np.nan)
            for indices, x, y in _iter_valid_points(table):
                fitted[indices] = fit_fn(x, y, span)
            column = pa.array(fitted, mask=~np.isfinite(fitted))
            yield from table.drop_columns(_WORKING_COLUMNS).append_column(
                output_col, column
            ).to_batches()

    schema = StructType([*points.schema]).add(output_col, "double")
    return _sort_and_mark_series(points, keys, time_col, value_col).mapInArrow(
        smooth_batches, schema
    )


def span_errors(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Sequence[float],
) -> DataFrame:
    """Return the median leave-one-out error for each series and span."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            scores = []
            for indices, x, y in _iter_valid_points(table):
                errors = np.abs(
                    [y - direct(x, y, span, leave_out=True) for span in spans]
                )
                errors = errors[:, np.isfinite(errors).all(axis=0)]
                if errors.size:
                    medians = zip(spans, np.median(errors, axis=1))
                    scores += [
                        (indices[0], span, errors.shape[1], error)
                        for span, error in medians
                    ]
            if scores:
                first_indices, *columns = map(pa.array, zip(*scores))
                series_keys = table.select(keys).take(first_indices)
                yield from pa.table(
                    [*series_keys.columns, *columns], names=schema.names
                ).to_batches()

    score_schema = StructType.fromDDL("span double, points bigint, median_error double")
    schema = StructType([*points.select(*keys).schema, *score_schema])
    sorted_df = _sort_and_mark_series(points, keys, time_col, value_col)
    return sorted_df.select(*keys, *_WORKING_COLUMNS).mapInArrow(score_batches, schema)


def _sort_and_mark_series(
    points: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Sort each partition by series and time, and flag the first row of each series.

    Unlike a `repartition`, the window reuses an existing shuffle on the keys.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(time_col, value_col)
    )
    return (
        points.withColumn("_starts", row_number == 1)
        .sortWithinPartitions(*keys, time_col, value_col)
        .withColumns(
            {
                "_micros": F.unix_micros(time_col),
                "_value": F.col(value_col).cast("double"),
            }
        )
    )


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables that contain only complete series."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["_starts"].to_numpy(zero_copy_only=False))
        if len(starts) == 0:
            pending.append(batch)
            continue
        if pending or starts[-1] > 0:
            yield pa.Table.from_batches(
                [*pending, batch.slice(0, starts[-1])]
            ).combine_chunks()
        pending = [batch.slice(starts[-1])]
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _iter_valid_points(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, zero-based times and values of each series' valid points."""
    micros = table["_micros"].fill_null(0).to_numpy()
    values = table["_value"].to_numpy()
    valid_indices = np.flatnonzero(
        table["_micros"].is_valid().to_numpy() & np.isfinite(values)
    )
    starts = np.flatnonzero(table["_starts"].to_numpy())
    for indices in np.split(valid_indices, np.searchsorted(valid_indices, starts)):
        if len(indices):
            yield indices, (micros[indices] - micros[indices[0]]).astype(float), values[
                indices
            ]


def _merge_tied_points(
    x: np.ndarray, y: np.ndarray, trust=None
) -> tuple[np.ndarray, ...]:
    """Aggregate by time. Returns unique times, inverse index, weight sums and weighted y sums."""
    trust = np.ones(len(x)) if trust is None else trust
    is_new_time = np.concatenate([[True], x[1:] > x[:-1]])
    inverse_index = np.cumsum(is_new_time) - 1
    return (
        x[is_new_time],
        inverse_index,
        np.bincount(inverse_index, trust),
        np.bincount(inverse_index, trust * y),
    )
