"""Test-retest reliability of time-trial scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.plans.rides.points import RIDE_KEYS, rider_key
from pulsefold.plans.rides.power import score_trials
from pulsefold.plans.rides.quality import duplicate_rides
from pulsefold.workspace import materialize

SCORE_COLUMNS = ["avg_power", "peak_power", "end_power", "work_j", "fatigue_index"]

# The two-sided 95% quantile of the normal distribution.
_Z_95 = 1.96
_MIN_SPREAD = 1e-6


def trial_reliability(points: DataFrame) -> DataFrame:
    """Compute each score's typical error, smallest detectable change and intraclass correlation.

    After deduplication, a rider's complete trials in one upload form a retest group. The statistics
    come from a one-way ANOVA over all groups with at least two trials.
    """
    duplicates = duplicate_rides(points).filter("NOT is_original")
    trials = (
        score_trials(points)
        .join(duplicates, RIDE_KEYS, "anti")
        .withColumn("about", rider_key())
    )
    scores = trials.unpivot(
        ["upload_id", "about"], SCORE_COLUMNS, "score", "value"
    ).dropna()
    group_size = F.col("size")
    group_mean = F.col("mean")
    retest_groups = materialize(
        scores.groupBy("score", "upload_id", "about")
        .agg(
            F.count("*").alias("size"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count("*")).alias("squares"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .filter(group_size > 1)
    )
    num_groups = F.count("*")
    num_rides = F.sum(group_size)
    # One row per score, so this is small enough to broadcast.
    grand_means = retest_groups.groupBy("score").agg(
        (F.sum(group_size * group_mean) / num_rides).alias("mean_value")
    )

    ms_within = F.sum("squares") / (num_rides - num_groups)
    ms_between = F.try_divide(
        F.sum(group_size * (group_mean - F.col("mean_value")) ** 2), num_groups - 1
    )
    effective_size = F.try_divide(
        num_rides - F.sum(group_size * group_size) / num_rides, num_groups - 1
    )
    icc = F.try_divide(
        ms_between - ms_within, ms_between + (effective_size - 1) * ms_within
    )
    return (
        retest_groups.join(F.broadcast(grand_means), "score")
        .groupBy("score")
        .agg(
            num_groups.alias("retest_groups"),
            num_rides.alias("rides"),
            F.first("mean_value").alias("mean_value"),
            F.sqrt(ms_within).alias("typical_error"),
            (_Z_95 * F.sqrt(2 * ms_within)).alias("detectable_change"),
            F.when(F.max("greatest") - F.min("least") > _MIN_SPREAD, icc).alias("icc"),
        )
    )
