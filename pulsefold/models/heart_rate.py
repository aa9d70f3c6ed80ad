"""Impute heart rate from effort and elapsed time for rides recorded without a heart rate monitor."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import seconds_between
from pulsefold.models.linear import clip, fit_linear
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    TEST_DURATION_SECS,
    rider_key,
    filter_timed_points,
)
from pulsefold.workspace import materialize

TRAINING_CUTOFF = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)
HEART_RATE_BOUNDS = (30, 230)

# Heart rate approaches its plateau exponentially; a mix of these time constants fits the rise.
_RISE_SECS = (15, 45, 135)

# A ride much longer than the test is a steady training ride, not an all-out effort.
_STEADY_RIDE_SECS = 4 * TEST_DURATION_SECS

# Per-rider offsets are shrunk towards zero, by half for a rider with this many training points.
_RIDER_PRIOR_WEIGHT = 60

_DEFAULT_CADENCE = 90
_BAND_SECS = 10


def impute_heart_rate(
    points: DataFrame, trained_before: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict heart rate for every non-training point that has a timestamp and a power reading.

    The model is trained on measured heart rates from rides that start before `trained_before`. It
    is a regression on elapsed time and effort, plus each rider's mean residual. Predictions are
    null only if the training set is empty.
    """
    timed_points = filter_timed_points(points)
    rides = materialize(
        timed_points.groupBy(*RIDE_KEYS)
        .agg(
            F.min("point_time").alias("started_at"),
            F.max("point_time").alias("ended_at"),
            F.avg("watts").alias("ride_watts"),
        )
        .withColumn("about", rider_key())
    )
    valid_points = timed_points.dropna(subset=["watts"])
    heart_rate = F.col("heart_rate")
    is_training = heart_rate.isNotNull() & (F.col("started_at") < trained_before)
    features = _build_features()
    avg_cols = ["label", *[name for name in features if name != "steady"]]
    # The model is linear, so it can be trained on binned means, which need far fewer rows.
    train_df = materialize(
        valid_points.join(rides, RIDE_KEYS)
        .filter(is_training)
        .withColumns({"label": clip(heart_rate, *HEART_RATE_BOUNDS), **features})
        .groupBy(
            "about",
            "steady",
            F.floor(_elapsed_secs() / _BAND_SECS),
            F.rint("relative_power"),
        )
        .agg(
            F.count("*").alias("points"),
            *[F.avg(name).alias(name) for name in avg_cols],
        )
        .select("about", "points", "label", *features)
    )
    if train_df.isEmpty():
        return valid_points.select(
            *POINT_KEYS, "heart_rate", F.lit(None).cast("double").alias("predicted_hr")
        )

    base_prediction = fit_linear(
        train_df, F.col("label"), list(map(F.col, features)), weight="points"
    )
    residual_sum = F.sum((F.col("label") - base_prediction) * F.col("points"))
    offset = residual_sum / (F.sum("points") + _RIDER_PRIOR_WEIGHT)
    rider_offsets = train_df.groupBy("about").agg(
        F.round(offset, 4).alias("rider_offset")
    )
    rides_with_offsets = materialize(
        rides.join(rider_offsets, "about", "left").fillna(0, ["rider_offset"])
    )
    prediction = clip(base_prediction + F.col("rider_offset"), *HEART_RATE_BOUNDS)
    return (
        valid_points.join(rides_with_offsets, RIDE_KEYS)
        .filter(~is_training)
        .withColumns(features)
        .select(*POINT_KEYS, "heart_rate", prediction.alias("predicted_hr"))
    )


def _build_features() -> dict[str, Column]:
    """Build per-point features. Readings are clipped to limit the leverage of sensor spikes."""
    is_steady = (seconds_between("started_at", "ended_at") > _STEADY_RIDE_SECS).cast(
        "int"
    )
    relative_power = F.coalesce(F.try_divide("watts", "ride_watts"), F.lit(1))
    rise_terms = {f"rise_{secs}": F.exp(-_elapsed_secs() / secs) for secs in _RISE_SECS}
    return {
        **rise_terms,
        **{f"steady_{name}": is_steady * term for name, term in rise_terms.items()},
        "steady": is_steady,
        "power": clip(F.col("watts"), 0, 800),
        "relative_power": clip(relative_power, 0, 3),
        "pedalling": clip(F.coalesce("cadence", F.lit(_DEFAULT_CADENCE)), 40, 160),
    }


def _elapsed_secs() -> Column:
    return seconds_between("started_at", "point_time")
