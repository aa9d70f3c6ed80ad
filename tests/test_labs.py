"""Example-based tests for blood test results."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from pulsefold.plans.labs import ranges, reports, results, trends, verdicts
from pulsefold.plans.labs.amendments import merge_amended_results
from pulsefold.plans.labs.intervals import compute_reference_intervals
from pulsefold.plans.labs.patients import build_lab_patients, get_roster_cycles
from pulsefold.plans.labs.phases import flag_by_cycle_phase
from pulsefold.plans.labs.values import column_range
from pulsefold.queries.labs.results import workbook_cells
from pulsefold.queries.labs.steps import canonical_test, clean_names
from tests.builders import (
    PEOPLE,
    RANGES,
    ROSTER,
    SURVEYS,
    after,
    collect_tuples,
    sort_nulls_first,
    make_panel,
    rows,
    table,
)
from tests.workbooks import read_sheets

TESTS = ("ferritin", "adjusted_calcium", "testosterone_ia", "lh", "gfr")
PANELS = [
    make_panel(1, "R1", **dict(zip(TESTS, ["13", "3.1", "<0.404", "5.678", ">90"]))),
    make_panel(2, "R2", **dict(zip(TESTS, ["400", "2.3", "15", None, "75"]))),
    make_panel(3, "R9", **dict(zip(TESTS, ["50", "2.4", "10", "4", "80"]))),
    make_panel(4, None, ferritin="end of report"),
]


def build_detailed_results(spark, panels=PANELS, roster=ROSTER, range_rows=RANGES):
    lookups = {"lab_roster": roster, "people": PEOPLE, "cycle_surveys": SURVEYS}
    patients_df = build_lab_patients(
        *[table(spark, name, records) for name, records in lookups.items()]
    )
    panels_df = table(spark, "lab_panels", panels)
    ranges_df = table(spark, "lab_ranges", range_rows)
    return results.detailed_results(panels_df, patients_df, ranges_df, TESTS)


@pytest.fixture(scope="module")
def published(spark):
    return results.select_published_columns(build_detailed_results(spark))


def test_results_are_flagged_against_sex_specific_ranges(published):
    columns = [
        "first_name",
        "age",
        "day_of_cycle",
        "test",
        "value_text",
        "abnormal",
        "reference_range",
    ]
    assert collect_tuples(published.orderBy("panel_id", "test_seq"), *columns) == [
        ("Ada", 29, 10, "ferritin", "13", "Low", "13 - 150"),
        ("Ada", 29, 10, "adjusted_calcium", "3.1", None, "2.2 - 2.6"),
        ("Ada", 29, 10, "testosterone", "<0.4", "Low", "0.5 - 1.8"),
        ("Ada", 29, 10, "lh", "5.68", "phase-specific", "NA - NA"),
        ("Ada", 29, 10, "gfr", ">90", "phase-specific", "NA - NA"),
        ("Ben", 33, None, "ferritin", "400", "High", "30 - 400"),
        ("Ben", 33, None, "adjusted_calcium", "2.3", None, "2.2 - 2.6"),
        ("Ben", 33, None, "testosterone", "15", None, "8 - 30"),
        ("Ben", 33, None, "lh", None, None, "1.7 - 8.6"),
        ("Ben", 33, None, "gfr", "75", "phase-specific", "NA - NA"),
    ]


def test_flag_reports_are_ordered_by_last_name(published):
    assert rows(
        reports.build_flags_report(published).rows, "report_rank", "last_name", "test"
    ) == [
        (1, "Ross", "ferritin"),
        (2, "Ross", "gfr"),
        (3, "Vale", "ferritin"),
        (4, "Vale", "testosterone"),
        (5, "Vale", "lh"),
        (6, "Vale", "gfr"),
    ]
    low_high = reports.low_high_report(published)
    assert collect_tuples(low_high.rows, "value_text") == [("400",), ("13",), ("<0.4",)]


def test_full_report_shows_patient_details_once_per_block(published):
    report = reports.build_full_report(published)
    report_rows = collect_tuples(
        report.rows, "first_name", "day_of_cycle", "abnormal", "low"
    )
    assert report_rows[:2] == [("Ada", "10", "Low", "13"), ("", "", "-", "2.2")]
    assert report_rows[4:6] == [
        ("", "", "phase-specific", "-"),
        ("Ben", "", "High", "30"),
    ]


def test_conflicting_ranges_use_max_limits_and_are_reported(spark):
    range_rows = [
        (0, None, "x", 0, 0),
        (1, "TSH", None, 1, 5, "male"),
        (2, None, None, 2, 4, "male"),
    ]
    ranges_df = table(
        spark,
        "lab_ranges",
        [*range_rows, (3, "CRP", None, 1, 2), (4, None, None, 1, 2)],
    )
    assert rows(
        ranges.get_applicable_limits(ranges_df), "test", "sex", "units", "low", "high"
    ) == [
        ("crp", "female", "x", 1, 2),
        ("crp", "male", "x", 1, 2),
        ("tsh", "male", "x", 2, 5),
    ]
    assert rows(ranges.find_range_conflicts(ranges_df), "test", "sheet_rows") == [
        ("tsh", [1, 2])
    ]


def test_result_flags_match_aggregated_published_rows_for_edge_case_ranges(spark):
    edge_case_ranges = [
        (10, "Ferritin", None, 200, 100, "limits swapped"),
        (11, "GFR", None, None, 20, "male"),
        (12, "LH", None, 13, None, "female"),
    ]
    sex_codes = {
        "M": ["M"],
        "F": ["f"],
        "none": [None],
        "both": ["M", "F"],
        "some": ["M", None],
    }
    roster = [
        (reg_no, "A", "B", "C", sex)
        for reg_no, codes in sex_codes.items()
        for sex in codes
    ]
    cases = itertools.product(
        [*sex_codes, "absent"], ["0", "13", "100", "200", "201", "400", "n/a"]
    )
    panels = [
        make_panel(i, reg_no, **dict.fromkeys(TESTS, value))
        for i, (reg_no, value) in enumerate(cases)
    ]
    range_rows = [*RANGES, *edge_case_ranges]

    flag_aggs = [
        F.bool_or(F.col("abnormal").eqNullSafe(flag)) for flag in ("Low", "High")
    ]
    expected_df = (
        build_detailed_results(spark, panels, roster, range_rows)
        .groupBy("panel_id", "test")
        .agg(*flag_aggs)
    )
    panels_df = verdicts.with_sex_bitmask(
        table(spark, "lab_panels", panels), table(spark, "lab_roster", roster)
    )
    actual_df = verdicts.with_result_flags(
        verdicts.get_measured_results(panels_df), table(spark, "lab_ranges", range_rows)
    )
    assert rows(
        actual_df.filter("is_published"), "panel_id", "test", "is_low", "is_high"
    ) == rows(expected_df)


def test_phase_is_derived_from_most_recent_cycle(spark):
    surveys = [
        ("Ada Vale", "No", start)
        for start in ("21-09-2023", "01-09-2023", "05-10-2023")
    ]
    cycles_df = get_roster_cycles(
        table(spark, "lab_roster", ROSTER), table(spark, "cycle_surveys", surveys)
    )
    flags_df = flag_by_cycle_phase(
        table(spark, "lab_panels", PANELS),
        cycles_df,
        table(spark, "lab_ranges", RANGES),
    )
    assert rows(flags_df) == [(1, "lh", 5.678, 13, "mid-cycle", 14, 95.6, "Low")]


def test_amendment_overwrites_only_the_tests_it_contains(spark):
    panels = [
        make_panel(1, "R1", ferritin="130", lh="4"),
        make_panel(2, "R1", ferritin="13"),
        make_panel(3, "R1", None, lh="9"),
    ]
    merged_df = merge_amended_results(table(spark, "lab_panels", panels))
    assert rows(
        merged_df, "test", "result", "panel_id", "first_result", "reports", "amended"
    ) == [
        ("ferritin", "13", 2, "130", 2, True),
        ("lh", "4", 1, "4", 1, False),
    ]


def test_non_numeric_result_does_not_break_flag_streak(spark):
    values = ["10", "haemolysed", "8", "50", "12", "160", "170"]
    panels_df = table(
        spark,
        "lab_panels",
        [make_panel(i, "R1", after(i), ferritin=v) for i, v in enumerate(values)],
    )
    streaks_df = trends.find_persistent_flags(
        panels_df,
        table(spark, "lab_roster", ROSTER),
        table(spark, "lab_ranges", RANGES),
    )
    assert rows(streaks_df, "abnormal", "samples", "worst_value", "ongoing") == [
        ("High", 2, 170, True),
        ("Low", 2, 8, False),
    ]


def test_outlier_trimming_stops_after_ten_iterations(spark):
    values = [*[1, 2] * 20, *[10 ** (2 * power) for power in range(1, 13)]]
    panels = [
        make_panel(i, "R1", after(i), crp=str(value)) for i, value in enumerate(values)
    ]
    intervals_df = compute_reference_intervals(
        table(spark, "lab_panels", [*panels, make_panel(99, "R2", crp="5")]),
        table(spark, "lab_roster", ROSTER),
    )
    assert rows(
        intervals_df,
        "sex",
        "total_values",
        "kept_values",
        "rounds",
        F.isnull("sd_value"),
    ) == [
        ("female", 52, 42, 10, False),
        ("male", 1, 1, 0, True),
    ]


def test_column_range_is_inclusive():
    assert column_range(["id", "a", "b", "c"], "a", "b") == ["a", "b"]
    assert column_range(["id", "a", "b", "c"], "c", "a") == ["c", "b", "a"]
    with pytest.raises(ValueError, match="missing column: z"):
        column_range(["a"], "a", "z")


def test_workbook_queries_match_reference_reader(spark, data_dir):
    sheets = read_sheets(data_dir)
    cells = [
        (workbook, row, column, sheet.names[column], text)
        for workbook, sheet in sheets.items()
        for (row, column), text in sheet.cells.items()
        if row > 0
    ]
    assert rows(workbook_cells(spark, data_dir)) == sorted(cells)

    headers = [
        (workbook, column, sheet.cells.get((0, column)), name)
        for workbook, sheet in sheets.items()
        for column, name in sheet.names.items()
    ]
    assert rows(clean_names(spark, data_dir)) == sort_nulls_first(headers)
    header_counts = collections.Counter(
        (raw, name.removesuffix("_ia")) for _, _, raw, name in headers
    )
    assert rows(canonical_test(spark, data_dir)) == sort_nulls_first(
        (*pair, n) for pair, n in header_counts.items()
    )
