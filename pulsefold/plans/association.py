"""Correlate blood markers with cycling power."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import utc_day
from pulsefold.operators.tuning import repartition_if_needed, estimate_sort_partitions
from pulsefold.plans.labs.values import TEST_ALIASES
from pulsefold.plans.rides.points import join_latest_weights, rider_key
from pulsefold.sources.tables import PANEL_TESTS
from pulsefold.workspace import materialize

PAIRING_DAYS = 28

_MIN_PAIRS = 3
_MIN_SPREAD = 1e-6


def blood_power_association(
    results: DataFrame, patients: DataFrame, trials: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the `correlation` and regression `slope` of power per kilogram on each test, by sex.

    Each day with a full trial is paired with the person's nearest result within four weeks, with
    ties going to the earlier one. `results` (from `merge_amended_results`) are used only if
    `patients` (from `get_roster_users`) maps their lab number to exactly one person of known sex.
    """
    pairs = _match_nearest_results(
        _get_daily_best_trials(trials, weights),
        _get_daily_first_results(results, patients),
    )
    power, value = F.col("power"), F.col("value")
    ranges = [F.max(column) - F.min(column) for column in (power, value)]
    has_enough_data = (F.count("*") >= _MIN_PAIRS) & (F.least(*ranges) > _MIN_SPREAD)
    covariance = F.covar_pop(power, value)
    correlation = F.try_divide(covariance, F.stddev_pop(power) * F.stddev_pop(value))
    return pairs.groupBy("test", "sex").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("user_id").alias("persons"),
        F.when(has_enough_data, correlation).alias("correlation"),
        F.when(has_enough_data, F.try_divide(covariance, F.var_pop(value))).alias(
            "slope"
        ),
    )


def _get_daily_best_trials(trials: DataFrame, weights: DataFrame) -> DataFrame:
    by_rider_day = trials.groupBy(
        rider_key().alias("about"), utc_day("started_at").alias("day")
    )
    daily_best = join_latest_weights(
        by_rider_day.agg(F.max("avg_power").alias("watts")), weights
    )
    return daily_best.select(
        "user_id", "day", (F.col("watts") / F.col("weight")).alias("power")
    )


def _get_daily_first_results(results: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the first numeric result per person, test and day."""
    users_by_reg_no = patients.groupBy("reg_no").agg(
        F.count("*").alias("holders"),
        F.min("user_id").alias("user_id"),
        F.min("sex").alias("sex"),
    )
    numeric_results = results.dropna(subset=["result_numeric"]).withColumns(
        {"day": utc_day("date_time_received"), "value": F.col("result_numeric")}
    )
    user_results = numeric_results.join(
        users_by_reg_no.filter("holders = 1").dropna(), "reg_no"
    )
    first_result = F.min_by(
        F.struct("day", "sex", "value"), F.struct("date_time_received", "reg_no")
    )
    return user_results.groupBy("user_id", "test", "day").agg(
        first_result.alias("result")
    )


def _match_nearest_results(
    daily_trials: DataFrame, daily_results: DataFrame
) -> DataFrame:
    """As-of join trials to the nearest result. Daily rows bound each group, so none is split."""
    tests = F.lit([TEST_ALIASES.get(test, test) for test in PANEL_TESTS])
    trials_per_test = daily_trials.withColumn("test", F.explode(tests))
    timeline = materialize(
        trials_per_test.unionByName(daily_results, allowMissingColumns=True)
    )
    num_partitions = estimate_sort_partitions(timeline.sparkSession, timeline.count())

    def last_non_null_result(sort_order: Column) -> Column:
        results_first_window = Window.partitionBy("user_id", "test").orderBy(
            sort_order, F.isnull("result")
        )
        return F.last("result", ignorenulls=True).over(results_first_window)

    with_neighbours = repartition_if_needed(
        timeline, num_partitions, "user_id", "test"
    ).withColumns(
        {
            "before": last_non_null_result(F.asc("day")),
            "after": last_non_null_result(F.desc("day")),
        }
    )
    after_is_nearer = F.datediff("after.day", "day") < F.datediff("day", "before.day")
    nearest = F.when(after_is_nearer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    paired = with_neighbours.dropna(subset=["power"]).withColumn("nearest", nearest)
    within_tolerance = paired.filter(
        F.abs(F.datediff("day", "nearest.day")) <= PAIRING_DAYS
    )
    return within_tolerance.select(
        "user_id", "test", "power", "nearest.sex", "nearest.value"
    )
