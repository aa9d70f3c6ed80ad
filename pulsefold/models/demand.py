"""Forecast weekly session counts per site and service for staff planning."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import utc_day
from pulsefold.models.linear import fit_linear
from pulsefold.plans.appointments.calendar import SESSION_KEYS, filter_valid_time_slots
from pulsefold.workspace import materialize

FIRST_FORECAST_WEEK = dt.date(2024, 7, 1)

_SERIES_KEYS = ["site_id", "feed"]
_BASELINE_WEEKS = 12
_RIDGE_PENALTY = 0.01

# Shrink the correction as if there were this many extra training examples with zero residual.
_PRIOR_EXAMPLES = 50


def forecast_demand(
    slots: DataFrame, first_week: dt.date = FIRST_FORECAST_WEEK, weeks: int = 4
) -> DataFrame:
    """Forecast `weeks` weeks from `first_week` (a Monday), alongside the `actual` session counts.

    The baseline is each series' twelve-week moving average. One regression, shared by all series
    and trained on backtests over all earlier weeks, corrects it using the series' recent history
    and the global demand trend. The correction shrinks towards zero when training data is scarce.
    No data from `first_week` onwards is used for training or features.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    week_no = F.floor(F.datediff(utc_day("starts_at"), F.lit(first_week)) / 7).cast(
        "int"
    )
    sessions = filter_valid_time_slots(slots).select(*SESSION_KEYS).distinct()
    weekly_counts = materialize(
        sessions.groupBy(*_SERIES_KEYS, week_no.alias("week_no")).count()
    )
    features_df = materialize(_build_horizon_features(weekly_counts, weeks))

    horizon = F.col("ahead")
    baseline = F.col("baseline")
    deviations = [
        F.col(name) - baseline
        for name in ("recent", "usual", "trend_now", "trend_before")
    ]
    train_df = features_df.filter(
        (F.col("week_no") + horizon < 0) & (F.col("age") >= _BASELINE_WEEKS)
    )
    correction = F.lit(0)
    if num_examples := train_df.count():
        features = [*deviations, *[deviation * horizon for deviation in deviations]]
        predicted_residual = fit_linear(
            train_df, F.col("actual") - baseline, features, ridge=_RIDGE_PENALTY
        )
        correction = predicted_residual * (
            num_examples / (num_examples + _PRIOR_EXAMPLES)
        )
    return features_df.filter(F.col("week_no") == -1).select(
        *_SERIES_KEYS,
        F.date_add(F.lit(first_week), (horizon - 1) * 7).alias("week_start"),
        "actual",
        F.greatest(baseline + correction, F.lit(0)).alias("forecast"),
    )


def _build_horizon_features(weekly_counts: DataFrame, weeks: int) -> DataFrame:
    """Build features per series and past week, with the `actual` count at each horizon `ahead`."""
    series_starts = (
        weekly_counts.groupBy(*_SERIES_KEYS)
        .agg(F.min("week_no").alias("first"))
        .filter("first < 0")
    )
    all_weeks = F.sequence("first", F.lit(weeks - 1))
    counts_in_range = weekly_counts.filter(F.col("week_no") < weeks)
    # One row per week, so this table is small enough to broadcast.
    global_counts = counts_in_range.groupBy("week_no").agg(
        F.sum("count").alias("everywhere")
    )
    grid = (
        series_starts.select(*_SERIES_KEYS, F.explode(all_weeks).alias("week_no"))
        .join(counts_in_range, [*_SERIES_KEYS, "week_no"], "left")
        .join(F.broadcast(global_counts), "week_no", "left")
        .fillna(0, ["count", "everywhere"])
    )
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("week_no")

    def rolling_mean(
        column: str, start: int = Window.unboundedPreceding, end: int = 0
    ) -> Column:
        return F.avg(column).over(series_window.rowsBetween(start, end))

    def scale_by_global_trend(start: int, end: int) -> Column:
        """Scale the series' historical mean by relative global demand in the given window frame."""
        demand_ratio = F.try_divide(
            rolling_mean("everywhere", start, end), rolling_mean("everywhere")
        )
        return rolling_mean("count") * F.coalesce(demand_ratio, F.lit(1))

    features_df = grid.select(
        *_SERIES_KEYS,
        "week_no",
        F.row_number().over(series_window).alias("age"),
        rolling_mean("count", 1 - _BASELINE_WEEKS).alias("baseline"),
        rolling_mean("count", -3).alias("recent"),
        rolling_mean("count").alias("usual"),
        scale_by_global_trend(-2, 0).alias("trend_now"),
        scale_by_global_trend(-8, -5).alias("trend_before"),
        F.array(
            *[F.lead("count", n + 1).over(series_window) for n in range(weeks)]
        ).alias("coming"),
    )
    return (
        features_df.filter(F.col("week_no") < 0)
        .select("*", F.posexplode("coming").alias("position", "actual"))
        .withColumn("ahead", F.col("position") + 1)
        .drop("coming", "position")
    )
