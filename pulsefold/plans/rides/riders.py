"""Per-rider and cross-rider metrics: progression, rankings, heart rate zones and percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_day,
    week_start,
)
from pulsefold.operators.groups import GroupPartitioner, earlier, nearest
from pulsefold.operators.ordered import asof_join
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    TEST_DURATION_SECS,
    clean_points,
    join_latest_weights,
    build_ride_catalog,
    rider_key,
    filter_timed_points,
)
from pulsefold.plans.rides.power import MAX_STEP_SECS, segment_number, score_trials
from pulsefold.workspace import materialize

# Lower bounds of zones 2 to 5, as a percentage of the person's peak heart rate.
ZONE_LOWER_BOUNDS_PCT = (60, 70, 80, 90)

WEIGHT_BAND_KG = 10

# A personal best must beat the previous one by more than floating-point error.
_PERSONAL_BEST_MARGIN_WATTS = 1e-6

# This `percentile_approx` accuracy limits the rank error to 0.1% of the rows.
_QUANTILE_ACCURACY = 1000


def trial_weight_asof(
    points: DataFrame, weights: DataFrame, daily_weights: DataFrame
) -> DataFrame:
    """Compute each ride's power per kilogram from the weight as of its day and the latest one."""
    rides = (
        clean_points(points)
        .groupBy(*RIDE_KEYS)
        .agg(
            utc_day(F.min("point_time")).alias("ride_day"),
            F.avg("watts").alias("avg_watts"),
        )
        .dropna(subset=["ride_day"])
        .withColumn("about", rider_key())
    )
    matched_rides = materialize(
        join_latest_weights(rides, weights).withColumnRenamed("weight", "weight_latest")
    )
    partitioner = GroupPartitioner.measure(matched_rides, ["user_id"])
    weight_history = daily_weights.withColumnRenamed("weight", "weight_then")
    return asof_join(
        partitioner, matched_rides, weight_history, "ride_day", "weighed_on"
    ).select(
        *RIDE_KEYS,
        "user_id",
        "ride_day",
        "weighed_on",
        "weight_then",
        "weight_latest",
        "avg_watts",
        F.try_divide("avg_watts", "weight_then").alias("watts_kg_then"),
        F.try_divide("avg_watts", "weight_latest").alias("watts_kg_latest"),
    )


def trial_progression(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Number each person's complete trials, adding the previous result and personal bests."""
    trials = materialize(
        join_latest_weights(_get_complete_trials(points), weights).drop(
            "about", "weight"
        )
    )
    history = GroupPartitioner.measure(trials, ["user_id"]).attach(
        trials,
        ["started_at", *RIDE_KEYS],
        trials_before=earlier(F.sum, F.lit(1)),
        previous_power=earlier(nearest, "avg_power"),
        previous_start=earlier(nearest, "started_at"),
        best_before=earlier(F.max, "avg_power"),
    )
    is_personal_best = (
        F.col("avg_power") - F.col("best_before") > _PERSONAL_BEST_MARGIN_WATTS
    )
    return history.select(
        *RIDE_KEYS,
        "user_id",
        (F.coalesce("trials_before", F.lit(0)) + 1).alias("trial_no"),
        "started_at",
        "avg_power",
        "previous_power",
        F.datediff(utc_day("started_at"), utc_day("previous_start")).alias(
            "days_since_previous"
        ),
        "best_before",
        F.coalesce(is_personal_best, F.lit(True)).alias("is_best"),
    )


def trial_leaderboard(
    points: DataFrame, weights: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each month's `top_n` people by the power per kilogram of their best complete trial."""
    monthly_bests = (
        _get_complete_trials(points)
        .groupBy(F.trunc(utc_day("started_at"), "month").alias("month_start"), "about")
        .agg(F.max("avg_power").alias("best_power"), F.count("*").alias("trials"))
    )
    entrants = materialize(
        join_latest_weights(monthly_bests, weights).withColumn(
            "watts_kg", F.try_divide("best_power", "weight")
        )
    )
    # Spark pushes the rank limit below the shuffle, so each task sends only its top rows per month.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.round("watts_kg", 6).desc(), "user_id"
    )
    leaders = entrants.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    entrant_counts = entrants.groupBy("month_start").agg(
        F.count("*").alias("ranked_people")
    )
    return leaders.join(entrant_counts, "month_start").select(
        "month_start",
        "place",
        "user_id",
        "about",
        "watts_kg",
        "trials",
        "ranked_people",
    )


def heart_rate_zones(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum each person's weekly riding time in five zones relative to their peak heart rate.

    A point's duration is the time to the next point, or zero if that exceeds `MAX_STEP_SECS`.
    """
    latest_first = [-F.unix_micros("point_time"), F.bitwise_not("point_seq")]
    hr_points = filter_timed_points(points).select(
        *POINT_KEYS, "point_time", "heart_rate"
    )
    with_next_time = GroupPartitioner.measure(points, RIDE_KEYS).attach(
        hr_points, latest_first, next_time=earlier(nearest, "point_time")
    )
    step_us = micros_between("point_time", "next_time")
    duration_us = F.when(
        step_us <= MAX_STEP_SECS * MICROS_PER_SECOND, step_us
    ).otherwise(0)
    has_heart_rate = F.col("heart_rate") > 0
    hr_histogram = (
        with_next_time.filter(has_heart_rate)
        .groupBy(*RIDE_KEYS, utc_day("point_time").alias("day"), "heart_rate")
        .agg(F.count("*").alias("points"), F.sum(duration_us).alias("micros"))
        .withColumn("about", rider_key())
    )
    peaks = (
        hr_points.filter(has_heart_rate)
        .groupBy("file_name")
        .agg(F.max("heart_rate").alias("peak_hr"))
        .groupBy(rider_key().alias("about"))
        .agg(F.max("peak_hr").alias("peak_hr"))
    )
    thresholds_met = [
        F.col("heart_rate") * 100 >= F.col("peak_hr") * pct
        for pct in ZONE_LOWER_BOUNDS_PCT
    ]
    zone = 1 + sum(is_met.cast("int") for is_met in thresholds_met)
    return (
        hr_histogram.join(materialize(join_latest_weights(peaks, weights)), "about")
        .groupBy(
            "user_id",
            week_start("day").alias("week_start"),
            zone.alias("hr_zone"),
            "peak_hr",
        )
        .agg(
            F.sum("points").alias("points"),
            (F.sum("micros") / MICROS_PER_SECOND).alias("zone_secs"),
        )
    )


def estimate_power_percentiles(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of power per kilogram by weight band and test segment."""
    rides = join_latest_weights(build_ride_catalog(points), weights).select(
        *RIDE_KEYS, "started_at", "weight"
    )
    time_secs = seconds_between("started_at", "point_time")
    samples = (
        filter_timed_points(points)
        .dropna(subset=["watts"])
        .join(materialize(rides), RIDE_KEYS)
        .filter(time_secs < TEST_DURATION_SECS)
    )
    weight_band = (F.col("weight") - F.col("weight") % WEIGHT_BAND_KG).try_cast(
        "bigint"
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        F.try_divide("watts", "weight"),
        list(probabilities.values()),
        _QUANTILE_ACCURACY,
    )
    return samples.groupBy(
        weight_band.alias("weight_band"), segment_number(time_secs).alias("segment")
    ).agg(
        F.count("*").alias("points"),
        *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
    )


def _get_complete_trials(points: DataFrame) -> DataFrame:
    return score_trials(points).select(
        *RIDE_KEYS, "started_at", "avg_power", rider_key().alias("about")
    )
