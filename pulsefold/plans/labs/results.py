"""Flag blood results against the reference ranges for the patient's sex."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.operators.tuning import broadcast_if_tiny, spread, repartition_by_range
from pulsefold.plans.labs.patients import prepare_panels, with_patients
from pulsefold.plans.labs.ranges import (
    LIMIT_COLUMNS,
    UNKNOWN_SEX,
    get_limits_by_sex,
    format_range,
)
from pulsefold.plans.labs.values import unpivot_tests, with_parsed_values
from pulsefold.sources.tables import PANEL_TESTS

LOW = "Low"
HIGH = "High"
PHASE_SPECIFIC = "phase-specific"

# Tests that are reported but never flagged.
UNFLAGGED_TESTS = ("adjusted_calcium",)

# Sort cost of a result relative to a narrow row, given its patient details and formatted limits.
RESULT_WEIGHT = 2

# Published columns that follow the panel key.
RESULT_COLUMNS = [
    "first_name",
    "last_name",
    "user_id",
    "sex",
    "date_of_birth",
    "age",
    "contraception",
    "test_date",
    "cycle_start",
    "day_of_cycle",
    "test",
    "test_seq",
    "value_text",
    "units",
    "range_scope",
    "abnormal",
    *LIMIT_COLUMNS,
    "reference_range",
    "value_numeric",
]


def flag_result(
    low: Column, high: Column, unflagged_tests: Sequence[str] = UNFLAGGED_TESTS
) -> Column:
    """Flag the `result_numeric` of a `test`. A value equal to a limit is out of range.

    Without a lower limit the flag is `phase-specific`, which calls for clinician review.
    """
    value = F.col("result_numeric")
    flag = (
        F.when(low.isNull(), PHASE_SPECIFIC)
        .when(value <= low, LOW)
        .when(value >= high, HIGH)
    )
    return F.when(~F.col("test").isin(*unflagged_tests), flag)


def is_out_of_range() -> Column:
    """Return whether a result's `abnormal` flag is low or high."""
    return F.col("abnormal").isin(LOW, HIGH)


def apply_reference_ranges(
    results: DataFrame,
    limits: DataFrame,
    unflagged_tests: Sequence[str] = UNFLAGGED_TESTS,
) -> DataFrame:
    """Join each `result` to every applicable range for its `test` and `sex`, and flag it.

    `limits` is the output of `get_limits_by_sex`. A result is dropped if its test has ranges but
    none applies. A test missing from the sheet is kept with null limits if the sex is known.
    """
    range_lookup = limits.withColumnRenamed("sex", "range_sex").withColumn(
        "reference_range", format_range(F.col("low"), F.col("high"))
    )
    null_limit = F.lit(None).cast("double")
    derived_columns = {
        "abnormal": flag_result(F.col("low"), F.col("high"), unflagged_tests),
        "reference_range": F.coalesce(
            "reference_range", format_range(null_limit, null_limit)
        ),
    }
    return (
        with_parsed_values(results)
        .withColumn("range_sex", F.coalesce("sex", F.lit(UNKNOWN_SEX)))
        .join(broadcast_if_tiny(range_lookup), ["test", "range_sex"], "left")
        .filter(F.coalesce("applies", F.col("sex").isNotNull()))
        .withColumns(derived_columns)
        .drop("range_sex", "applies")
    )


def detailed_results(
    panels: DataFrame,
    patients: DataFrame,
    ranges: DataFrame,
    tests: Sequence[str] = PANEL_TESTS,
    ranged_by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Return one row per panel, patient, test and range, with its flag and all joined columns.

    Patients are joined before the unpivot and the range sheet is small enough to broadcast, so the
    long table is never shuffled. A report also avoids a shuffle if `ranged_by` lists the panel and
    patient columns that lead its sort order.
    """
    wide_df = with_patients(prepare_panels(panels), patients)
    if ranged_by:
        weight = len(tests) * RESULT_WEIGHT
        wide_df = repartition_by_range(
            wide_df, *ranged_by, sized_like=panels, weight=weight
        )
    else:
        wide_df = spread(wide_df, "panel_id", sized_like=panels)
    return apply_reference_ranges(
        unpivot_tests(wide_df, tests, "result"), get_limits_by_sex(ranges)
    )


def select_published_columns(
    results: DataFrame, panel_key: Sequence[str] = ("panel_id",)
) -> DataFrame:
    """Select the published columns from the detailed results."""
    return results.select(*panel_key, *RESULT_COLUMNS)
