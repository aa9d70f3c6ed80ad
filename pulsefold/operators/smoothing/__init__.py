"""Local quadratic regression (LOESS) over many time series at once.

Short series are each fitted within one task after a single shuffle. Series too long for one task
use a distributed implementation that produces the same values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.numbers import finite
from pulsefold.operators.groups import GroupPartitioner, Sizes, compute_group_sizes
from pulsefold.operators.joins import null_safe_join
from pulsefold.operators.smoothing import in_task, tiled
from pulsefold.operators.tuning import broadcast_if_few_rows, repartition_if_needed
from pulsefold.workspace import materialize

# Session config key and default for the maximum series length fitted in a single task. The work
# per task is quadratic in the series length.
MAX_SERIES_ROWS_CONF = "spark.pulsefold.maxSeriesRows"
_DEFAULT_MAX_SERIES_ROWS = 30_000

_METHOD_IMPLEMENTATIONS = {
    "direct": (in_task.direct, tiled.direct),
    "robust": (in_task.robust, tiled.robust),
    "interpolated": (in_task.interpolated, tiled.interpolated),
}
METHODS = tuple(_METHOD_IMPLEMENTATIONS)


@dataclass(frozen=True)
class LoessSmoother:
    """Regresses the numeric column `value` on the timestamp column `time`, grouped by `keys`.

    A point is valid if it has a non-null time and a finite value. Its neighbourhood is the
    fraction `span` of valid points that are nearest in time.
    """

    keys: Sequence[str]
    time: str
    value: str

    def smooth(
        self,
        points: DataFrame,
        output_col: str,
        span: float,
        method: str = "direct",
        sizes: Sizes | None = None,
        prepare: Callable[[GroupPartitioner, DataFrame], DataFrame] = lambda _, df: df,
    ) -> DataFrame:
        """Add the fitted value as `output_col`.

        It is null for invalid points, and where fewer than three distinct times have nonzero
        weight. `method` is `direct` (a fit at every point), `robust` (refits that downweight
        outliers) or `interpolated` (cubic interpolation between fits at cell vertices). Passing
        the series `sizes` avoids a counting pass. `prepare` may add columns within each series;
        for short series it shares the smoother's shuffle.
        """
        _validate_spans([span])
        fit_short, fit_long = _METHOD_IMPLEMENTATIONS[method]
        short_df, long_df = self._by_length(points, sizes)
        short_df = prepare(GroupPartitioner(self.keys, split=False), short_df)
        smoothed_df = in_task.smooth(
            short_df, self.keys, self.time, self.value, output_col, fit_short, span
        )
        if long_df is None:
            return smoothed_df
        fits_df = fit_long(self._for_tiling(long_df), span).select(
            F.col("series").alias("_series"),
            F.col("time").alias(self.time),
            F.col("fit").alias(output_col),
        )
        long_df = prepare(GroupPartitioner(self.keys, split=True), long_df)
        fitted_df = long_df.join(materialize(fits_df), ["_series", self.time], "left")
        masked_fit = F.when(finite(self.value).isNotNull(), F.col(output_col))
        return smoothed_df.unionByName(
            fitted_df.select(*short_df.columns, masked_fit.alias(output_col))
        )

    def span_errors(self, points: DataFrame, spans: Sequence[float]) -> DataFrame:
        """Cross-validate spans, predicting each point with all points at its timestamp held out.

        Returns the keys, `span`, the number of `points` that every span can predict, and their
        `median_error`. Series with no such points are omitted.
        """
        _validate_spans(spans)
        spans = [float(span) for span in spans]
        short_df, long_df = self._by_length(points, None)
        short_errors_df = in_task.span_errors(
            short_df, self.keys, self.time, self.value, spans
        )
        if long_df is None:
            return short_errors_df
        series_keys_df = long_df.select(
            F.col("_series").alias("series"), *self.keys
        ).distinct()
        long_errors_df = tiled.span_errors(self._for_tiling(long_df), spans).join(
            series_keys_df, "series"
        )
        return short_errors_df.unionByName(long_errors_df.drop("series"))

    def _by_length(
        self, points: DataFrame, sizes: Sizes | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the points into short and long series, adding a `_series` ID to the long ones.

        Short series are repartitioned as needed. Only long series are materialized.
        """
        max_rows = int(
            points.sparkSession.conf.get(
                MAX_SERIES_ROWS_CONF, str(_DEFAULT_MAX_SERIES_ROWS)
            )
        )
        sizes = sizes or compute_group_sizes(points, self.keys)
        if sizes.largest <= max_rows:
            return repartition_if_needed(points, sizes.tasks, *self.keys), None
        is_long = sizes.larger_than(max_rows)
        long_keys_df = sizes.counts.filter(is_long).select(*self.keys)
        series_ids_df = materialize(
            long_keys_df.withColumn("_series", F.monotonically_increasing_id())
        )
        long_df = null_safe_join(
            points.filter(is_long),
            broadcast_if_few_rows(series_ids_df),
            self.keys,
            "inner",
        )
        return repartition_if_needed(
            points.filter(~is_long), sizes.tasks, *self.keys
        ), materialize(long_df)

    def _for_tiling(self, long_df: DataFrame) -> DataFrame:
        return long_df.select(
            F.col("_series").alias("series"),
            F.col(self.time).alias("time"),
            finite(self.value).alias("value"),
        ).dropna()


def _validate_spans(spans: Sequence[float]) -> None:
    if not spans or not all(0 < span <= 1 for span in spans):
        raise ValueError(f"A span is a share above 0 and up to 1, not {list(spans)}")
