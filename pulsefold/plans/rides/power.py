"""What happened within each ride: best efforts, pacing, end power and a regular time grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import MICROS_PER_SECOND, seconds_between
from pulsefold.operators.groups import GroupPartitioner, earlier, nearest
from pulsefold.plans.rides.points import (
    RIDE_KEYS,
    TEST_DURATION_SECS,
    apply_per_ride,
    aggregate_power_readings,
    filter_timed_points,
    with_elapsed,
)

# Each duration of the power curve in seconds, with the fewest points that a window of it needs.
CURVE_MIN_POINTS = {5: 4, 15: 12, 30: 24, 60: 48, 180: 144}

NUM_SEGMENTS = 10
END_POWER_FROM_SECS = 150

# The longest step between two readings that still counts as riding.
MAX_STEP_SECS = 10

_HOUR_US = 3600 * MICROS_PER_SECOND


def power_curve(points: DataFrame) -> DataFrame:
    """Find each ride's best mean power over each duration, and when that effort ended."""
    return apply_per_ride(points, _compute_power_curve)


def _compute_power_curve(rides: GroupPartitioner, points: DataFrame) -> DataFrame:
    readings = aggregate_power_readings(rides, points)
    elapsed = F.col("elapsed_us")

    # A ride is worked on by the hour. Each hour also sees the readings just before it.
    own_hour = F.floor(elapsed / _HOUR_US)
    last_hour = F.floor(
        (elapsed + max(CURVE_MIN_POINTS) * MICROS_PER_SECOND) / _HOUR_US
    )
    by_hour = readings.withColumn("hour", F.explode(F.sequence(own_hour, last_hour)))
    in_order = Window.partitionBy(*RIDE_KEYS, "hour").orderBy("elapsed_us")

    def within(column: str, secs: int) -> Column:
        # A sliding frame is summed afresh for every row; two running totals are not.
        def until(offset: int) -> Column:
            total = F.sum(column).over(
                in_order.rangeBetween(Window.unboundedPreceding, offset)
            )
            return F.coalesce(total, F.lit(0))

        return until(0) - until(-secs * MICROS_PER_SECOND)

    def mean_watts(secs: int, min_points: int) -> Column:
        counts = (F.col("hour") == own_hour) & (elapsed >= secs * MICROS_PER_SECOND)
        mean = F.try_divide(within("total_watts", secs), within("points", secs))
        return F.when(counts & (within("points", secs) >= min_points), mean)

    def best(mean: str) -> Column:
        # Means are compared after rounding, so that rounding noise does not decide a tie.
        rank = F.rint(F.col(mean) * 1e7), -elapsed
        effort = F.struct(
            *rank, F.col(mean).alias("best_watts"), F.col("time_secs").alias("end_secs")
        )
        return F.max(F.when(F.col(mean).isNotNull(), effort)).alias(mean)

    means = {
        str(secs): mean_watts(secs, fewest) for secs, fewest in CURVE_MIN_POINTS.items()
    }
    efforts = by_hour.withColumns(means).groupBy(*RIDE_KEYS).agg(*map(best, means))
    return (
        efforts.unpivot(RIDE_KEYS, list(means), "duration_secs", "effort")
        .filter(F.col("effort").isNotNull())
        .select(
            *RIDE_KEYS,
            F.col("duration_secs").cast("int"),
            "effort.best_watts",
            "effort.end_secs",
        )
    )


def segment_number(time_secs: Column) -> Column:
    """Return the tenth of the test, from 1, in which an elapsed time lies."""
    return (F.floor(time_secs / (TEST_DURATION_SECS / NUM_SEGMENTS)) + 1).cast("int")


def pacing_profile(points: DataFrame) -> DataFrame:
    """Show each ride's power, heart rate and cadence in each tenth of the test.

    `relative_power` compares a tenth with the whole test.
    """
    return apply_per_ride(points, _compute_pacing_profile)


def _compute_pacing_profile(rides: GroupPartitioner, points: DataFrame) -> DataFrame:
    needed = filter_timed_points(points).select(
        *RIDE_KEYS, "point_time", "watts", "heart_rate", "cadence"
    )
    segments = (
        with_elapsed(rides, needed)
        .filter(F.col("watts").isNotNull() & (F.col("time_secs") < TEST_DURATION_SECS))
        .groupBy(*RIDE_KEYS, segment_number(F.col("time_secs")).alias("segment"))
        .agg(
            F.count("*").alias("points"),
            F.sum("watts").alias("total_watts"),
            F.avg("watts").alias("avg_watts"),
            F.avg("heart_rate").alias("avg_heart_rate"),
            F.avg("cadence").alias("avg_cadence"),
        )
    )
    ride = Window.partitionBy(*RIDE_KEYS)
    ride_watts = F.sum("total_watts").over(ride) / F.sum("points").over(ride)
    return segments.select(
        *RIDE_KEYS,
        "segment",
        "points",
        "avg_watts",
        F.try_divide("avg_watts", ride_watts).alias("relative_power"),
        "avg_heart_rate",
        "avg_cadence",
    )


def score_trials(points: DataFrame) -> DataFrame:
    """Score each full test: mean, peak and end power, the work done and the fatigue index.

    End power, the mean of the last 30 seconds of an all-out test, estimates critical power.
    """
    return apply_per_ride(points, _score_trials)


def _score_trials(rides: GroupPartitioner, points: DataFrame) -> DataFrame:
    time_secs = F.col("time_secs")
    watts = F.col("watts")
    is_full = seconds_between("started_at", "ended_at") >= TEST_DURATION_SECS
    in_test = aggregate_power_readings(rides, points).filter(
        is_full & (time_secs <= TEST_DURATION_SECS)
    )
    step_secs = (F.col("elapsed_us") - F.col("previous_us")) / MICROS_PER_SECOND
    work = step_secs * (watts + F.col("previous_watts")) / 2
    scores = (
        _with_previous_reading(rides, in_test)
        .groupBy(*RIDE_KEYS)
        .agg(
            F.min("started_at").alias("started_at"),
            F.avg(watts).alias("avg_power"),
            F.max(watts).alias("peak_power"),
            F.avg(F.when(time_secs > END_POWER_FROM_SECS, watts)).alias("end_power"),
            F.coalesce(F.sum(work), F.lit(0.0)).alias("work_j"),
        )
    )
    fatigue = F.try_divide(F.col("peak_power") - F.col("end_power"), "peak_power")
    return scores.dropna(subset=["end_power"]).withColumn("fatigue_index", fatigue)


def ride_resample(points: DataFrame) -> DataFrame:
    """Put each ride's power on a one-second grid, drawing straight lines across short gaps."""
    return apply_per_ride(points, _resample_rides)


def _resample_rides(rides: GroupPartitioner, points: DataFrame) -> DataFrame:
    now = F.col("elapsed_us")
    before = F.col("previous_us")
    bridged = now - before <= MAX_STEP_SECS * MICROS_PER_SECOND
    first_sec = F.when(bridged, F.floor(before / MICROS_PER_SECOND) + 1).otherwise(
        F.ceil(now / MICROS_PER_SECOND)
    )
    last_sec = F.floor(now / MICROS_PER_SECOND)
    seconds = (
        _with_previous_reading(rides, aggregate_power_readings(rides, points))
        .filter(first_sec <= last_sec)
        .withColumn("elapsed_sec", F.explode(F.sequence(first_sec, last_sec)))
    )
    at = F.col("elapsed_sec") * MICROS_PER_SECOND
    rise = F.col("watts") - F.col("previous_watts")
    on_line = F.col("previous_watts") + rise * (at - before) / (now - before)
    watts = F.when(at == now, F.col("watts")).otherwise(on_line)
    return seconds.select(
        *RIDE_KEYS, "elapsed_sec", watts.alias("watts"), (at != now).alias("filled")
    )


def _with_previous_reading(rides: GroupPartitioner, readings: DataFrame) -> DataFrame:
    return rides.attach(
        readings,
        ["point_time"],
        previous_us=earlier(nearest, "elapsed_us"),
        previous_watts=earlier(nearest, "watts"),
    )
