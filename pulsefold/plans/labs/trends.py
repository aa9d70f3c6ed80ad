"""Per-patient blood result trends over time. Resent reports are deduplicated."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import utc_day
from pulsefold.functions.numbers import extract_numeric
from pulsefold.operators.groups import (
    GroupPartitioner,
    earlier,
    nearest,
    group_aggregate,
)
from pulsefold.plans.labs.amendments import get_current_samples
from pulsefold.plans.labs.results import HIGH, LOW
from pulsefold.plans.labs.values import (
    TEST_ALIASES,
    unpivot_numeric_results,
    drop_missing_reg_no,
)
from pulsefold.plans.labs.verdicts import with_sex_bitmask, with_result_flags
from pulsefold.sources.tables import PANEL_TESTS

# Markers that are interpreted together to screen for low energy availability.
ENERGY_MARKERS = ("ferritin", "free_t4", "lh", "testosterone_ia", "fsh", "oestradiol")


def group_by_patient(
    panels: DataFrame, tests: Sequence[str] = PANEL_TESTS
) -> GroupPartitioner:
    """Return a partitioner keyed by lab number and sized for one row per sample and test."""
    return GroupPartitioner.measure(
        drop_missing_reg_no(panels), ["reg_no"], fan_out=len(tests)
    )


def compute_result_changes(panels: DataFrame) -> DataFrame:
    """Compare each result with the patient's previous one and with the mean of all earlier ones."""
    return group_by_patient(panels).apart(panels, _compute_changes)


def _compute_changes(patients: GroupPartitioner, panels: DataFrame) -> DataFrame:
    history = patients.by("test").attach(
        unpivot_numeric_results(get_current_samples(panels, patients=patients)),
        ["date_time_received"],
        earlier_count=earlier(F.sum, F.lit(1)),
        earlier_total=earlier(F.sum, "result_numeric"),
        previous_value=earlier(nearest, "result_numeric"),
        previous_time=earlier(nearest, "date_time_received"),
    )
    days_since_previous = F.datediff(
        utc_day("date_time_received"), utc_day("previous_time")
    )
    return history.select(
        "reg_no",
        "test",
        "date_time_received",
        "result_numeric",
        F.coalesce("earlier_count", F.lit(0)).alias("earlier_results"),
        "previous_value",
        days_since_previous.alias("days_since_previous"),
        F.try_divide("earlier_total", "earlier_count").alias("earlier_mean"),
        F.try_divide("result_numeric", "previous_value").alias("change_ratio"),
    )


def find_persistent_flags(
    panels: DataFrame, roster: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Find runs of two or more consecutive samples in which a test stays low or stays high.

    A run is `ongoing` if it includes the patient's latest result for the test.
    """
    return group_by_patient(panels).apart(
        panels, partial(_find_flag_runs, roster, ranges)
    )


def _find_flag_runs(
    roster: DataFrame, ranges: DataFrame, patients: GroupPartitioner, panels: DataFrame
) -> DataFrame:
    samples = get_current_samples(panels, patients=patients)
    results = with_result_flags(
        unpivot_numeric_results(with_sex_bitmask(samples, roster)), ranges
    )
    abnormal_flag = F.when(F.col("is_low"), LOW).when(F.col("is_high"), HIGH)
    flags = results.select(
        "reg_no",
        "test",
        "date_time_received",
        "result_numeric",
        abnormal_flag.alias("abnormal"),
    )

    def run_break_indicator(flag: str) -> Column:
        return F.when(F.col("abnormal") == flag, 0).otherwise(1)

    # Gaps and islands: rows in a run share the same count of earlier rows with a different flag.
    with_run_ids = patients.by("test").attach(
        flags,
        ["date_time_received"],
        low_run=earlier(F.sum, run_break_indicator(LOW)),
        high_run=earlier(F.sum, run_break_indicator(HIGH)),
        latest=group_aggregate(F.max, "date_time_received"),
    )
    is_low = F.col("abnormal") == LOW
    run_id = F.coalesce(
        F.when(is_low, F.col("low_run")).otherwise(F.col("high_run")), F.lit(0)
    )
    worst_value = F.when(is_low, F.min("result_numeric")).otherwise(
        F.max("result_numeric")
    )
    runs = (
        with_run_ids.dropna(subset=["abnormal"])
        .groupBy("reg_no", "test", "abnormal", run_id.alias("run"))
        .agg(
            F.min("date_time_received").alias("first_received"),
            F.max("date_time_received").alias("last_received"),
            F.count("*").alias("samples"),
            worst_value.alias("worst_value"),
            (F.max("date_time_received") == F.max("latest")).alias("ongoing"),
        )
    )
    return runs.filter(F.col("samples") > 1).select(
        "reg_no",
        "test",
        "first_received",
        "last_received",
        "abnormal",
        "samples",
        "worst_value",
        "ongoing",
    )


def build_energy_panel(panels: DataFrame) -> DataFrame:
    """Return each patient's latest value per energy marker and the time range those values span."""
    measured_at = {
        marker: F.when(F.col(marker).isNotNull(), F.col("date_time_received"))
        for marker in ENERGY_MARKERS
    }
    latest_times = [F.max(time) for time in measured_at.values()]
    latest_values = (
        get_current_samples(
            panels, ENERGY_MARKERS, group_by_patient(panels, ENERGY_MARKERS)
        )
        .withColumns({marker: extract_numeric(marker) for marker in ENERGY_MARKERS})
        .groupBy("reg_no")
        .agg(
            *[
                F.max_by(m, time).alias(TEST_ALIASES.get(m, m))
                for m, time in measured_at.items()
            ],
            sum(time.isNotNull().cast("int") for time in latest_times).alias("markers"),
            F.least(*latest_times).alias("oldest_received"),
            F.greatest(*latest_times).alias("newest_received"),
        )
    )
    return latest_values.filter(F.col("markers") > 0)
