"""Queries on bike time trials."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.concurrency import run_concurrently
from pulsefold.jobs.held_rides import PendingRideStore
from pulsefold.jobs.ingest import ingest_rides
from pulsefold.jobs.merges import DailySummary
from pulsefold.models import heart_rate, pacing
from pulsefold.plans.rides import (
    points,
    power,
    quality,
    reliability,
    riders,
    smoothing,
    trials,
)
from pulsefold.plans.weights import get_daily_weights
from pulsefold.queries.defaults import (
    DEFAULT_RUN_ID,
    DEFAULT_UPLOADER_ID,
    get_output_store,
)
from pulsefold.queries.inputs import Inputs


def ride_file_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ride files into one typed row per trackpoint, quarantining malformed files."""
    return ingest_rides(
        Inputs(spark, data_dir)["ride_files"],
        get_output_store(spark, out_dir),
        DEFAULT_RUN_ID,
    )


def ride_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ride with its rider, start time and mean power."""
    return points.build_ride_catalog(_load_trackpoints(spark, data_dir))


def trial_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every point with elapsed time, smoothed power, the rider and power per kilogram."""
    inputs = Inputs(spark, data_dir)
    return trials.trial_samples(inputs["trackpoints"], inputs.weights)


def trial_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distance, time, heart rate, average power and latest weight per rider and day."""
    inputs = Inputs(spark, data_dir)
    return trials.trial_daily_summary(inputs["trackpoints"], inputs.weights)


def trial_summary_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily summary of the trackpoints, then merge newly ingested ride files into it."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, out_dir)
    summary = DailySummary(spark, store.root)
    _, new_points = run_concurrently(
        spark,
        lambda: summary.start(inputs["trackpoints"], inputs.weights),
        lambda: ingest_rides(inputs["ride_files"], store, DEFAULT_RUN_ID),
    )
    summary.merge(new_points, inputs.weights)
    return summary.read()


def held_rides_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each ride with the weight known on arrival, or keep it pending until one exists."""
    inputs = Inputs(spark, data_dir)
    pending_rides = PendingRideStore(get_output_store(spark, out_dir))
    pending_rides.release(
        inputs["trackpoints"], inputs["weigh_ins"], DEFAULT_UPLOADER_ID
    )
    return pending_rides.outcomes()


def power_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ride's power with a local quadratic fit at every point."""
    return smoothing.smoothed_power(_load_trackpoints(spark, data_dir))


def power_smoothing_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ride's power by interpolating between cell-vertex fits, as in classic LOESS."""
    return smoothing.smoothed_power(
        _load_trackpoints(spark, data_dir), method="interpolated"
    )


def robust_power_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ride's power with a fit that is robust to sensor spikes and dropouts."""
    return smoothing.smooth_power_robust(_load_trackpoints(spark, data_dir))


def smoothing_span_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smoothing spans per ride using leave-one-out cross-validation."""
    return smoothing.cross_validate_spans(_load_trackpoints(spark, data_dir))


def ride_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ride's missing readings, timestamp errors and recording gaps."""
    return quality.ride_quality_audit(_load_trackpoints(spark, data_dir))


def duplicate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that were uploaded more than once, regardless of file name."""
    return quality.duplicate_rides(_load_trackpoints(spark, data_dir))


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ride's best sustained power over 5, 15, 30, 60 and 180 seconds."""
    return power.power_curve(_load_trackpoints(spark, data_dir))


def pacing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's power, heart rate and cadence for each tenth of the test."""
    return power.pacing_profile(_load_trackpoints(spark, data_dir))


def trial_end_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete test: mean, peak and end power, work done and fatigue."""
    return power.score_trials(_load_trackpoints(spark, data_dir))


def trial_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each score's test-retest reliability, to distinguish real change from noise."""
    return reliability.trial_reliability(_load_trackpoints(spark, data_dir))


def ride_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ride's power to one-second intervals, so that rides can be overlaid."""
    return power.ride_resample(_load_trackpoints(spark, data_dir))


def trial_weight_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's power per kilogram using the as-of weight and the latest weight."""
    inputs = Inputs(spark, data_dir)
    weight_history = get_daily_weights(inputs["weigh_ins"])
    return riders.trial_weight_asof(
        inputs["trackpoints"], inputs.weights, weight_history
    )


def trial_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person's complete trials in order, with the previous result and personal bests."""
    inputs = Inputs(spark, data_dir)
    return riders.trial_progression(inputs["trackpoints"], inputs.weights)


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten riders by power per kilogram."""
    inputs = Inputs(spark, data_dir)
    return riders.trial_leaderboard(inputs["trackpoints"], inputs.weights)


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's weekly riding time in five heart-rate zones."""
    inputs = Inputs(spark, data_dir)
    return riders.heart_rate_zones(inputs["trackpoints"], inputs.weights)


def power_norms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population percentiles of power per kilogram for each tenth of the test."""
    inputs = Inputs(spark, data_dir)
    return riders.estimate_power_percentiles(inputs["trackpoints"], inputs.weights)


def heart_rate_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute heart rate from effort and elapsed time for rides without a heart rate monitor."""
    return heart_rate.impute_heart_rate(_load_trackpoints(spark, data_dir))


def pacing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete rides into four pacing styles."""
    return pacing.cluster_pacing_profiles(pacing_profile(spark, data_dir))


def _load_trackpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["trackpoints"]
