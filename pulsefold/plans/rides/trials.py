"""The two published views of a time trial: enriched samples and a daily summary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import format_dmy, seconds_between, utc_day
from pulsefold.functions.text import name_key, rider_name
from pulsefold.operators.groups import GroupPartitioner, Sizes
from pulsefold.operators.tuning import spread
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    TEST_DURATION_SECS,
    clean_points,
    join_latest_weights,
    build_ride_catalog,
)
from pulsefold.plans.rides.smoothing import POWER_SMOOTHER, DEFAULT_SPAN
from pulsefold.sources.tcx import MEASURES
from pulsefold.workspace import materialize

_EXERCISE = "Bike"


@dataclass(frozen=True)
class TrialProtocol:
    """Test duration, season and power smoothing settings for a set of trials."""

    duration_secs: int = TEST_DURATION_SECS
    season: str = "2023-24"
    span: float = DEFAULT_SPAN
    smoothing: str = "direct"


def trial_samples(
    points: DataFrame, weights: DataFrame, protocol: TrialProtocol = TrialProtocol()
) -> DataFrame:
    """Enrich every point with elapsed time, smoothed power, the rider and power per kilogram.

    `weights` holds the latest weights. Unmatched rides are dropped, and a ride is repeated for each
    person with the rider's name. Weights are joined per ride rather than per point, so the points
    are shuffled only once and never by rider, where the guest account would be a hot key.
    """
    return build_trial_samples(
        points, join_latest_weights(build_ride_catalog(points), weights), protocol
    )


def with_derived_metrics(
    samples: DataFrame, duration_secs: int = TEST_DURATION_SECS
) -> DataFrame:
    """Add `time_secs`, `watts_kg` and `test_pct`, the elapsed fraction of the test."""
    time_secs = seconds_between("started_at", "point_time")
    return samples.withColumns(
        {
            "time_secs": time_secs,
            "watts_kg": F.try_divide("watts", "weight"),
            "test_pct": F.try_divide(time_secs, F.lit(duration_secs)),
        }
    )


def build_trial_samples(
    points: DataFrame,
    matched_rides: DataFrame,
    protocol: TrialProtocol,
    also: Sequence[str] = (),
    point_count: int | None = None,
) -> DataFrame:
    """Build the samples for `matched_rides`: `build_ride_catalog` rows plus `user_id` and `weight`.

    Each ride is smoothed once, however many people it matches. `also` lists extra ride columns to
    keep. Passing `point_count`, the row count of all `points` (matched or not), avoids a scan.
    """
    person_cols = ["user_id", "weight"]
    rides = matched_rides.groupBy(*matched_rides.drop(*person_cols).columns)
    rides = materialize(
        rides.agg(F.collect_list(F.struct(*person_cols)).alias("people"))
    )
    max_ride_points = rides.agg(F.max("points")).first()[0] or 0
    # Count all points, because the join also sorts those of the unmatched rides that it drops.
    total_points = points.count() if point_count is None else point_count
    sizes = Sizes(
        rides.withColumnRenamed("points", "count"),
        RIDE_KEYS,
        max_ride_points,
        total_points,
    )

    def join_ride_metadata(_: GroupPartitioner, df: DataFrame) -> DataFrame:
        enriched = df.join(rides.drop("points", "duration_secs"), RIDE_KEYS)
        return (
            enriched if sizes.tasks else spread(enriched, *RIDE_KEYS, sized_like=points)
        )

    smoothed = POWER_SMOOTHER.smooth(
        clean_points(points),
        "smoothed_watts",
        protocol.span,
        protocol.smoothing,
        sizes,
        join_ride_metadata,
    )
    return with_derived_metrics(
        smoothed.select("*", F.inline("people")), protocol.duration_secs
    ).select(
        *POINT_KEYS,
        "user_id",
        F.col("point_time").alias("date_time"),
        *MEASURES,
        "time_secs",
        "rider",
        F.lit(protocol.season).alias("profiling"),
        format_dmy(utc_day("point_time")).alias("ride_date"),
        "smoothed_watts",
        "mean_watts",
        "about",
        "firstname",
        "surname",
        "weight",
        "watts_kg",
        F.lit(protocol.duration_secs).alias("test_time"),
        F.lit(f"TT {protocol.duration_secs} s").alias("test_type"),
        "test_pct",
        *also,
    )


def trial_daily_summary(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Summarise distance, time, heart rate, average power and latest weight per rider and day.

    Rides on the same day are combined, and a ride that crosses UTC midnight is split across days.
    """
    return aggregate_ride_days(ride_days(points), weights)


def summarise_samples(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the `trial_daily_summary` from published samples, also grouping by `group_cols`."""
    return samples.groupBy(*group_cols, "rider", "ride_date", "user_id").agg(
        F.lit(_EXERCISE).alias("exercise"),
        F.max("weight").alias("weight_kg"),
        F.max("distance_meters").alias("distance_m"),
        F.max("time_secs").alias("time_s"),
        F.max("heart_rate").alias("max_hr"),
        F.avg("heart_rate").alias("avg_hr"),
        F.avg("watts").alias("avg_power_w"),
    )


def ride_days(points: DataFrame) -> DataFrame:
    """Pre-aggregate the points into one row of maxima, sums and counts per ride and `ride_date`."""
    days = (
        clean_points(points)
        .groupBy(*RIDE_KEYS, utc_day("point_time").alias("day"))
        .agg(
            F.min("point_time").alias("first_time"),
            F.max("point_time").alias("last_time"),
            F.max("distance_meters").alias("distance_m"),
            F.max("heart_rate").alias("max_hr"),
            F.sum("heart_rate").alias("hr_total"),
            F.count("heart_rate").alias("hr_points"),
            F.sum("watts").alias("watts_total"),
            F.count("watts").alias("watts_points"),
        )
    )
    started_at = F.min("first_time").over(Window.partitionBy(*RIDE_KEYS))
    derived_cols = {
        "rider": rider_name("file_name"),
        "ride_date": format_dmy("day"),
        "time_s": seconds_between(started_at, "last_time"),
    }
    return days.withColumns(derived_cols).drop("day", "first_time", "last_time")


def aggregate_ride_days(
    days: DataFrame, weights: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate the `ride_days` output into one row per rider, day and matched person."""
    aggregates = {
        "distance_m": F.max("distance_m"),
        "time_s": F.max("time_s"),
        "max_hr": F.max("max_hr"),
        "avg_hr": F.try_divide(F.sum("hr_total"), F.sum("hr_points")),
        "avg_power_w": F.try_divide(F.sum("watts_total"), F.sum("watts_points")),
        **extra_aggregates,
    }
    totals = days.groupBy("rider", "ride_date").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return join_latest_weights(
        totals.withColumn("about", name_key("rider")), weights
    ).select(
        "rider",
        "ride_date",
        "user_id",
        F.lit(_EXERCISE).alias("exercise"),
        F.col("weight").alias("weight_kg"),
        *aggregates,
    )
