"""Derive population reference intervals per test and sex by iterative outlier trimming."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.groups import GroupPartitioner, Sizes
from pulsefold.operators.ordered import with_quantiles
from pulsefold.plans.labs.amendments import get_current_samples
from pulsefold.plans.labs.patients import get_roster_sexes
from pulsefold.plans.labs.values import unpivot_numeric_results
from pulsefold.workspace import materialize

OUTLIER_SDS = 3
MAX_TRIM_ITERATIONS = 10
LIMIT_QUANTILES = {"lower_limit": 0.025, "upper_limit": 0.975}

# There are two cohorts per test, regardless of data volume.
_COHORT_KEYS = ["test", "sex"]
_BOUNDS_COLUMNS = [
    *_COHORT_KEYS,
    "total_values",
    "origin",
    "rounds",
    "floor",
    "ceiling",
]


def compute_reference_intervals(panels: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the central 95% interval per test and sex after iteratively trimming outliers.

    Results are pre-aggregated to counts per distinct value, and later passes read only the counts.
    """
    spark = panels.sparkSession
    samples = get_current_samples(panels).join(
        get_roster_sexes(roster).dropna(), "reg_no"
    )
    value_counts = materialize(
        unpivot_numeric_results(samples)
        .groupBy(*_COHORT_KEYS, F.col("result_numeric").alias("value"))
        .count()
    )
    cohort_stats = _trim_outliers(value_counts)
    distinct_counts = cohort_stats["distinct_values"].to_pylist()
    bounds = spark.createDataFrame(cohort_stats)
    cohort_sizes = bounds.withColumnRenamed("distinct_values", "count")
    partitioner = GroupPartitioner.of_size(
        Sizes(
            cohort_sizes,
            _COHORT_KEYS,
            max(distinct_counts, default=0),
            sum(distinct_counts),
        )
    )
    inliers = _filter_within_bounds(value_counts, bounds)
    stat_columns = ["total_values", "kept_values", "rounds", "mean_value", "sd_value"]
    return (
        with_quantiles(
            partitioner, inliers, "value", LIMIT_QUANTILES, frequency="count"
        )
        .select(*_COHORT_KEYS, *stat_columns, *LIMIT_QUANTILES)
        .distinct()
    )


def _trim_outliers(value_counts: DataFrame) -> pa.Table:
    """Iteratively tighten each cohort's bounds to exclude outliers, and return its statistics."""
    bounds = value_counts.groupBy(*_COHORT_KEYS).agg(
        F.sum("count").alias("total_values"),
        F.min_by("value", F.struct(F.abs("value"), "value")).alias("origin"),
        F.lit(0).alias("rounds"),
        F.lit(-math.inf).alias("floor"),
        F.lit(math.inf).alias("ceiling"),
    )
    max_deviation = OUTLIER_SDS * F.col("sd_value")
    needs_trim = F.col("has_outlier")
    lower_bound = F.col("mean_value") - max_deviation
    upper_bound = F.col("mean_value") + max_deviation
    has_outlier = F.coalesce(
        (F.col("least") < lower_bound) | (F.col("greatest") > upper_bound), F.lit(False)
    )
    bound_updates = {
        "rounds": F.col("rounds") + needs_trim.cast("int"),
        "floor": F.greatest("floor", F.when(needs_trim, lower_bound)),
        "ceiling": F.least("ceiling", F.when(needs_trim, upper_bound)),
    }
    summary_aggs = _summary()
    for _ in range(MAX_TRIM_ITERATIONS + 1):
        stats = (
            _filter_within_bounds(value_counts, bounds)
            .groupBy(*_BOUNDS_COLUMNS)
            .agg(*summary_aggs)
        )
        cohort_stats = stats.withColumn("has_outlier", has_outlier).toArrow()
        if not any(cohort_stats["has_outlier"].to_pylist()):
            break
        bounds = value_counts.sparkSession.createDataFrame(cohort_stats).withColumns(
            bound_updates
        )
    return cohort_stats


def _filter_within_bounds(value_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    return value_counts.join(F.broadcast(bounds), _COHORT_KEYS).filter(
        "value BETWEEN floor AND ceiling"
    )


def _summary() -> list[Column]:
    """Return aggregate expressions for frequency-weighted summary statistics.

    Values are shifted by `origin`, the value nearest zero, before summing. This preserves precision
    when values are close together and, unlike the mean, `origin` is robust to extreme outliers.
    """
    offset = F.col("value") - F.col("origin")
    total_count = F.sum("count")
    offset_sum = F.sum(F.col("count") * offset)
    sum_of_squares = F.greatest(
        F.sum(F.col("count") * offset * offset) - offset_sum * offset_sum / total_count,
        F.lit(0),
    )
    all_equal = F.count("*") == 1
    mean = F.when(all_equal, F.min("value")).otherwise(
        F.col("origin") + offset_sum / total_count
    )
    variance = F.try_divide(
        F.when(all_equal, 0).otherwise(sum_of_squares), total_count - 1
    )
    return [
        total_count.alias("kept_values"),
        F.count("*").alias("distinct_values"),
        mean.alias("mean_value"),
        F.sqrt(variance).alias("sd_value"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]
