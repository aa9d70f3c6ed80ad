"""Transformations shared by the ride plans: data cleaning, elapsed time and rider matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import MICROS_PER_SECOND, micros_between, seconds_between
from pulsefold.functions.numbers import finite
from pulsefold.functions.text import name_key, rider_name, split_name
from pulsefold.operators.groups import GroupPartitioner, group_aggregate
from pulsefold.sources.tcx import MEASURES

RIDE_KEYS = ["upload_id", "file_name"]
POINT_KEYS = [*RIDE_KEYS, "point_seq"]

TEST_DURATION_SECS = 180


def clean_points(points: DataFrame) -> DataFrame:
    """Select each point's keys, timestamp and measures, replacing NaN and infinities with null."""
    return points.select(
        *POINT_KEYS, "point_time", *[finite(name).alias(name) for name in MEASURES]
    )


def filter_timed_points(points: DataFrame) -> DataFrame:
    """Return the `clean_points` rows with a non-null timestamp."""
    return clean_points(points).filter(F.col("point_time").isNotNull())


def rider_key() -> Column:
    """Return the lower-cased rider name, which is the join key to a weight's `about` column."""
    return name_key(rider_name("file_name"))


def with_elapsed(partitioner: GroupPartitioner, points: DataFrame) -> DataFrame:
    """Add the ride's `started_at` and `ended_at`, and the point's `elapsed_us` and `time_secs`."""
    with_bounds = partitioner.attach(
        points,
        started_at=group_aggregate(F.min, "point_time"),
        ended_at=group_aggregate(F.max, "point_time"),
    )
    elapsed = micros_between("started_at", "point_time")
    return with_bounds.withColumns(
        {"elapsed_us": elapsed, "time_secs": elapsed / MICROS_PER_SECOND}
    )


def aggregate_power_readings(
    partitioner: GroupPartitioner, points: DataFrame
) -> DataFrame:
    """Aggregate the points that have power into one reading per ride and timestamp.

    A reading has the `with_elapsed` columns, its number of `points`, their `total_watts` and their
    mean `watts`. Elapsed time is based on the whole ride, including points without power.
    """
    per_timestamp = (
        partitioner.colocate(filter_timed_points(points))
        .groupBy(*RIDE_KEYS, "point_time")
        .agg(F.count("watts").alias("points"), F.sum("watts").alias("total_watts"))
    )
    readings = with_elapsed(partitioner, per_timestamp).filter(F.col("points") > 0)
    return readings.withColumn("watts", F.try_divide("total_watts", "points"))


def build_ride_catalog(points: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per ride with its rider, point count, start time, duration and mean power.

    `mean_watts` is null if any point lacks power, so that incomplete recordings are easy to spot.
    """
    rides = (
        points.withColumn("watts", finite("watts"))
        .groupBy(*RIDE_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.min("point_time").alias("started_at"),
            seconds_between(F.min("point_time"), F.max("point_time")).alias(
                "duration_secs"
            ),
            F.when(F.count("watts") == F.count("*"), F.avg("watts")).alias(
                "mean_watts"
            ),
            *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
        )
    )
    firstname, surname = split_name(rider_key())
    return rides.select(
        *RIDE_KEYS,
        rider_name("file_name").alias("rider"),
        rider_key().alias("about"),
        firstname.alias("firstname"),
        surname.alias("surname"),
        "points",
        "started_at",
        "duration_secs",
        "mean_watts",
        *extra_aggregates,
    )


def join_latest_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner join to the latest weights on `about`, adding `user_id` and `weight`.

    Unmatched rows are dropped. If several people share a name, the row is repeated for each.
    """
    return df.join(weights.select("about", "user_id", "weight"), "about")


def apply_per_ride(
    points: DataFrame, func: Callable[[GroupPartitioner, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` per ride. Normal rides take one shuffle; skewed rides are split into slices."""
    return GroupPartitioner.measure(points, RIDE_KEYS).apart(points, func)
