"""Individual steps of the time-trial job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions import dates, text
from pulsefold.jobs.time_trials import SUMMARY
from pulsefold.operators import ordered
from pulsefold.operators.groups import GroupPartitioner
from pulsefold.operators.tuning import spread
from pulsefold.plans.rides import trials
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    clean_points,
    join_latest_weights,
    build_ride_catalog,
    with_elapsed,
)
from pulsefold.plans.rides.smoothing import POWER_SMOOTHER, DEFAULT_SPAN
from pulsefold.queries.inputs import Inputs
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.tcx import read_trackpoints
from pulsefold.workspace import materialize


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested trackpoints of unprocessed ride files. Malformed files set `problem`."""
    files = Inputs(spark, data_dir)["ride_files"].select(*RIDE_KEYS, "xml_text")
    return read_trackpoints(spread(files, *RIDE_KEYS))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC timestamp and date parsed from each unprocessed point's ISO time."""
    ride_day = dates.utc_day("point_time").alias("ride_day")
    return _load_unread_points(spark, data_dir).select(
        *POINT_KEYS, "point_time", ride_day
    )


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that unprocessed rides with no heart rate data still get a null `heart_rate` column."""
    counts = F.count("*").alias("points"), F.count("heart_rate").alias(
        "heart_rate_points"
    )
    return _load_unread_points(spark, data_dir).groupBy(*RIDE_KEYS).agg(*counts)


def union_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and unprocessed points. Unprocessed points have a null `arrived_at`."""
    stored_points = Inputs(spark, data_dir)["trackpoints"].select(
        *POINT_KEYS, "point_time", "arrived_at"
    )
    new_points = _load_unread_points(spark, data_dir).select(*POINT_KEYS, "point_time")
    return stored_points.unionByName(new_points, allowMissingColumns=True)


def union_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and unprocessed rides. A re-exported ride appears twice."""
    rides = _build_ride_catalog(spark, data_dir).unionByName(
        build_ride_catalog(_load_unread_points(spark, data_dir))
    )
    return rides.select(*RIDE_KEYS, "points", "started_at")


def file_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's file name without its extension."""
    return _build_ride_catalog(spark, data_dir).select(
        *RIDE_KEYS, text.strip_tcx_extension("file_name").alias("stem")
    )


def athlete_from_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider name extracted from each ride's file name."""
    return _build_ride_catalog(spark, data_dir).select(*RIDE_KEYS, "rider")


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's name split into first name and surname."""
    return (
        _build_ride_catalog(spark, data_dir)
        .select("about", "firstname", "surname")
        .distinct()
    )


def join_latest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the matching people and their latest weights."""
    matched_rides = join_latest_weights(
        _build_ride_catalog(spark, data_dir), Inputs(spark, data_dir).weights
    )
    return matched_rides.select(*RIDE_KEYS, "about", "user_id", "weight")


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's elapsed seconds since the earliest timestamp of its ride."""
    points = _points(spark, data_dir).select(*POINT_KEYS, "point_time")
    return with_elapsed(GroupPartitioner.measure(points, RIDE_KEYS), points).select(
        *points.columns, "time_secs"
    )


def format_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dd/mm/yyyy date under which each point is published."""
    ride_date = dates.format_dmy(dates.utc_day("point_time")).alias("ride_date")
    return _points(spark, data_dir).select(*POINT_KEYS, "point_time", ride_date)


def session_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ride's mean power to each point. The mean is null if any point has null power."""
    ride_means = materialize(
        _build_ride_catalog(spark, data_dir).select(*RIDE_KEYS, "mean_watts")
    )
    return (
        _points(spark, data_dir)
        .select(*POINT_KEYS, "watts")
        .join(ride_means, RIDE_KEYS)
    )


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null heart rate and cadence values within each ride."""
    fill_columns = ["heart_rate", "cadence"]
    points = _points(spark, data_dir).select(*POINT_KEYS, *fill_columns)
    return ordered.forward_fill(
        GroupPartitioner.measure(points, RIDE_KEYS), points, ["point_seq"], fill_columns
    )


def loess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's raw and LOESS-smoothed power."""
    points = _points(spark, data_dir).select(*POINT_KEYS, "point_time", "watts")
    return POWER_SMOOTHER.smooth(points, "smoothed_watts", DEFAULT_SPAN)


def trial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published point's power per kilogram and the proportion of the test elapsed."""
    matched_rides = join_latest_weights(
        _build_ride_catalog(spark, data_dir), Inputs(spark, data_dir).weights
    )
    rides = materialize(
        matched_rides.select(*RIDE_KEYS, "started_at", "user_id", "weight")
    )
    samples = trials.with_derived_metrics(
        _points(spark, data_dir).join(rides, RIDE_KEYS)
    )
    return samples.select(
        *POINT_KEYS, "user_id", "watts", "weight", "watts_kg", "time_secs", "test_pct"
    )


def summarise_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial aggregates (maxima, sums, counts) per ride and day for the summary."""
    return trials.ride_days(_points(spark, data_dir))


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with its columns renamed to the form's labels."""
    summary = trials.trial_daily_summary(
        _points(spark, data_dir), Inputs(spark, data_dir).weights
    )
    return summary.withColumnsRenamed(SUMMARY.labels)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points(Inputs(spark, data_dir)["trackpoints"])


def _build_ride_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ride_catalog(_points(spark, data_dir))


def _load_unread_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_struct(spark, data_dir).filter(F.col(PROBLEM_COLUMN).isNull())
