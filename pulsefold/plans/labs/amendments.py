"""Deduplicate resent and amended lab reports into one current result per sample and test."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.numbers import extract_numeric
from pulsefold.operators.groups import GroupPartitioner, nearest, group_aggregate
from pulsefold.plans.labs.values import unpivot_tests
from pulsefold.sources.tables import PANEL_TESTS

# Panels with the same lab number and time of receipt are reports on the same sample.
SAMPLE_KEYS = ["reg_no", "date_time_received"]

_REPORT_ORDER = ["reported_at", "panel_id"]


def has_sample_key() -> Column:
    """Check whether both of a panel's sample key columns are non-null."""
    return F.col("reg_no").isNotNull() & F.col("date_time_received").isNotNull()


def merge_amended_results(
    panels: DataFrame, tests: Sequence[str] = PANEL_TESTS
) -> DataFrame:
    """Return the latest result per sample and test, with `first_result` and an `amended` flag.

    A test that a later report leaves blank keeps its earlier result.
    """
    reports = panels.filter(has_sample_key()).select(
        *SAMPLE_KEYS, *_REPORT_ORDER, *tests
    )
    with_counts = GroupPartitioner.measure(reports, SAMPLE_KEYS).attach(
        reports, sent=group_aggregate(F.sum, F.lit(1))
    )
    results = unpivot_tests(with_counts, tests, "result").dropna(subset=["result"])

    # Most samples are reported once, so only aggregate those with multiple reports.
    single_report_results = results.filter(F.col("sent") == 1).withColumns(
        {"first_result": F.col("result"), "reports": F.lit(1), "amended": F.lit(False)}
    )
    merged_results = (
        results.filter(F.col("sent") > 1)
        .groupBy(*SAMPLE_KEYS, "test")
        .agg(
            F.max_by("result", F.struct(*_REPORT_ORDER)).alias("result"),
            F.max_by("panel_id", F.struct(*_REPORT_ORDER)).alias("panel_id"),
            F.min_by("result", F.struct(*_REPORT_ORDER)).alias("first_result"),
            F.count("*").alias("reports"),
            (F.min("result") != F.max("result")).alias("amended"),
        )
    )
    return merged_results.union(
        single_report_results.select(*merged_results.columns)
    ).select(
        *SAMPLE_KEYS,
        "test",
        "result",
        extract_numeric("result").alias("result_numeric"),
        "panel_id",
        "first_result",
        "reports",
        "amended",
    )


def get_current_samples(
    panels: DataFrame,
    tests: Sequence[str] = PANEL_TESTS,
    patients: GroupPartitioner | None = None,
) -> DataFrame:
    """Return one row per sample, with the latest result of each test.

    Reports are merged in wide format, so one row per sample is shuffled instead of one per test.
    Pass `patients`, a partitioner by lab number, to reuse that shuffle in later per-patient steps.
    """
    reports = panels.filter(has_sample_key()).select(
        *SAMPLE_KEYS, *_REPORT_ORDER, *tests
    )
    if patients:
        reports = patients.colocate(reports)
        sample_partitioner = patients.by("date_time_received")
    else:
        sample_partitioner = GroupPartitioner.measure(reports, SAMPLE_KEYS)
    latest_values = {
        f"last_{name}": group_aggregate(nearest, name) for name in ("panel_id", *tests)
    }
    return (
        sample_partitioner.attach(reports, _REPORT_ORDER, **latest_values)
        .filter(F.col("panel_id") == F.col("last_panel_id"))
        .select(*SAMPLE_KEYS, *[F.col(f"last_{test}").alias(test) for test in tests])
    )
