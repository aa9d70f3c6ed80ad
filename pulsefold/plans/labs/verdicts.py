"""Compute one set of flags per blood result, summarizing all of its published rows.

A result is published once per person, survey response and range. Whether it is published at all,
and whether any of its rows is low or high, depends only on the sexes that the roster lists for its
lab number. The range sheet is therefore pre-aggregated to thresholds per test and set of sexes,
which avoids fanning out and re-aggregating the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.numbers import extract_numeric
from pulsefold.functions.text import lookup
from pulsefold.operators.tuning import broadcast_if_tiny, spread
from pulsefold.plans.labs.patients import (
    prepare_panels,
    get_roster_sexes,
    get_roster_users,
)
from pulsefold.plans.labs.ranges import UNKNOWN_SEX, get_applicable_limits
from pulsefold.plans.labs.results import UNFLAGGED_TESTS
from pulsefold.plans.labs.values import drop_missing_reg_no, unpivot_tests
from pulsefold.sources.tables import PANEL_TESTS
from pulsefold.workspace import materialize

# Bit flags for encoding a set of sexes as a bitmask.
_SEX_BITS = {"male": 1, "female": 2, UNKNOWN_SEX: 4}
_UNKNOWN_SEX_MASK = _SEX_BITS[UNKNOWN_SEX]


def to_sex_bitmask(sex_col: str) -> Column:
    """Return the bitmask for a single sex, treating null as unknown."""
    return lookup(F.coalesce(sex_col, F.lit(UNKNOWN_SEX)), _SEX_BITS)


def with_sex_bitmask(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add `sexes`, the bitmask of roster sexes for the row's `reg_no`, or null if unmatched."""
    sex_masks = (
        get_roster_sexes(roster)
        .groupBy("reg_no")
        .agg(F.bit_or(to_sex_bitmask("sex")).alias("sexes"))
    )
    return df.join(materialize(sex_masks), "reg_no", "left")


def get_measured_results(panels: DataFrame) -> DataFrame:
    """Return one row per panel and test with a non-null `result`, adding `result_numeric`."""
    results = unpivot_tests(panels, PANEL_TESTS, "result").dropna(subset=["result"])
    return results.withColumn("result_numeric", extract_numeric("result"))


def with_result_flags(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `is_published`, `is_low` and `is_high` based on `test`, `result_numeric` and `sexes`."""
    value = F.col("result_numeric")
    is_high = (value >= F.col("high_from")) | (value > F.col("high_above"))
    flag_columns = {
        "is_published": F.coalesce("has_range", F.col("sex_set") != _UNKNOWN_SEX_MASK),
        "is_low": F.coalesce(value <= F.col("low_until"), F.lit(False)),
        "is_high": F.coalesce(is_high, F.lit(False)),
    }
    return (
        results.withColumn("sex_set", F.coalesce("sexes", F.lit(_UNKNOWN_SEX_MASK)))
        .join(
            broadcast_if_tiny(_compute_flag_thresholds(ranges)),
            ["test", "sex_set"],
            "left",
        )
        .withColumns(flag_columns)
        .select(*results.columns, *flag_columns)
    )


def find_dropped_results(
    panels: DataFrame, roster: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the measured results that are excluded from the published table, with the reason."""
    reason = (
        F.when(F.col("sexes").isNull(), "not_on_roster")
        .when(F.col("sexes") == _UNKNOWN_SEX_MASK, "sex_missing")
        .otherwise("no_range_for_sex")
    )
    measured = get_measured_results(
        with_sex_bitmask(drop_missing_reg_no(spread(panels)), roster)
    )
    dropped = with_result_flags(measured, ranges).filter(~F.col("is_published"))
    return dropped.select(
        "panel_id", "test", "reg_no", "result", reason.alias("reason")
    )


def days_tested(
    panels: DataFrame, roster: DataFrame, people: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count `abnormal_tests` for each person and `test_day` that has a published row.

    Results are pre-aggregated by lab number, sex and day before they are joined to people.
    """
    samples = prepare_panels(spread(panels)).dropna(subset=["test_day"])
    sex_masks = get_roster_sexes(roster).withColumn("sexes", to_sex_bitmask("sex"))
    results = unpivot_tests(samples.join(sex_masks, "reg_no"), PANEL_TESTS, "result")
    with_flags = with_result_flags(
        results.withColumn("result_numeric", extract_numeric("result")), ranges
    )
    test_bit = F.when(
        F.col("is_low") | F.col("is_high"), F.expr("shiftleft(1L, test_seq)")
    )
    # Group by a struct: grouping by `reg_no` directly would reuse the join's partitioning and
    # prevent adaptive query execution (AQE) from splitting skewed partitions.
    join_key = F.struct("reg_no", "sexes").alias("holder")
    daily_flags = with_flags.groupBy(join_key, "test_day").agg(
        F.bool_or("is_published").alias("is_published"),
        F.bit_or(test_bit.otherwise(0)).alias("abnormal"),
    )
    users = get_roster_users(roster, people).dropna(subset=["user_id"])
    return (
        daily_flags.filter("is_published")
        .join(
            users.withColumn("sexes", to_sex_bitmask("sex")).select(
                join_key, "user_id"
            ),
            "holder",
        )
        .groupBy("user_id", "test_day")
        .agg(F.bit_count(F.bit_or("abnormal")).cast("bigint").alias("abnormal_tests"))
    )


def _compute_flag_thresholds(ranges: DataFrame) -> DataFrame:
    """Compute, per test and sex bitmask, the thresholds at which any range flags a result."""
    all_sex_masks = F.explode(F.sequence(F.lit(1), F.lit(sum(_SEX_BITS.values()))))
    applies = F.col("sex_set").bitwiseAND(to_sex_bitmask("sex")) != 0
    can_flag = applies & ~F.col("test").isin(*UNFLAGGED_TESTS)
    low, high = F.col("low"), F.col("high")
    return (
        get_applicable_limits(ranges)
        .withColumn("sex_set", all_sex_masks)
        .groupBy("test", "sex_set")
        .agg(
            F.bool_or(applies).alias("has_range"),
            F.max(F.when(can_flag, low)).alias("low_until"),
            F.min(F.when(can_flag & (high > low), high)).alias("high_from"),
            # If the limits are inverted, every value above the lower limit is high.
            F.min(F.when(can_flag & (high <= low), low)).alias("high_above"),
        )
    )
