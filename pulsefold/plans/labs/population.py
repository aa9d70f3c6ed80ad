"""Population-level blood result statistics: abnormal rates and monthly percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import format_month, utc_day
from pulsefold.operators.tuning import spread
from pulsefold.plans.labs.amendments import has_sample_key
from pulsefold.plans.labs.patients import get_roster_sexes
from pulsefold.plans.labs.ranges import UNKNOWN_SEX
from pulsefold.plans.labs.values import unpivot_numeric_results, drop_missing_reg_no
from pulsefold.plans.labs.verdicts import (
    to_sex_bitmask,
    get_measured_results,
    with_result_flags,
)
from pulsefold.sources.tables import PANEL_TESTS

# Label for a rolled-up dimension in subtotal rows.
ALL_LABEL = "all"

# Bounds the rank error of approximate quantiles to 0.1% of the rows.
_QUANTILE_ACCURACY = 1000


def compute_abnormal_rates(
    panels: DataFrame, roster: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count low and high results by test, sex and month, including all subtotals.

    A result counts once per sex listed for its lab number, regardless of how many ranges and
    people it matches.
    """
    samples = drop_missing_reg_no(spread(panels)).join(
        get_roster_sexes(roster), "reg_no", "left"
    )
    derived_columns = {
        "sex": F.coalesce("sex", F.lit(UNKNOWN_SEX)),
        "sexes": to_sex_bitmask("sex"),
        "test_month": F.coalesce(_test_month(), F.lit("unknown")),
    }
    results = get_measured_results(samples.withColumns(derived_columns))
    dimensions = ["test", "sex", "test_month"]
    # Pre-aggregate, because the cube expands each input row into eight.
    counts = (
        with_result_flags(results, ranges)
        .groupBy(*dimensions, "is_published", "is_low", "is_high")
        .count()
        .filter("is_published")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_low = F.col("is_low")
    is_high = F.col("is_high")
    totals = counts.cube(*dimensions).agg(
        F.sum("count").alias("measurements"),
        count_where(is_low).alias("lows"),
        count_where(is_high).alias("highs"),
        (count_where(is_low | is_high) / F.sum("count")).alias("abnormal_share"),
    )
    return totals.fillna(ALL_LABEL, dimensions)


def estimate_monthly_percentiles(panels: DataFrame) -> DataFrame:
    """Estimate each test's 5th, 50th and 95th percentile, per month and over all months."""
    samples = (
        spread(panels)
        .filter(has_sample_key())
        .select(_test_month().alias("month"), *PANEL_TESTS)
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "result_numeric", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivot_numeric_results(samples)
        .withColumn("test_month", F.explode(F.array("month", F.lit(ALL_LABEL))))
        .groupBy("test", "test_month")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def _test_month() -> Column:
    return format_month(utc_day("date_time_received"))
