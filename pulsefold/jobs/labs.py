"""The blood-result job: load a folder of workbooks into the results form and write three reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pulsefold.concurrency import run_concurrently
from pulsefold.functions.dates import format_dmy
from pulsefold.jobs.ingest import ingest_workbooks
from pulsefold.operators.tuning import repartition_by_range
from pulsefold.plans.labs.patients import build_lab_patients
from pulsefold.plans.labs.ranges import get_limits_by_sex, find_range_conflicts
from pulsefold.plans.labs.reports import (
    COLUMN_LABELS,
    Report,
    build_flags_report,
    build_full_report,
    low_high_report,
)
from pulsefold.plans.labs.results import (
    RESULT_WEIGHT,
    UNFLAGGED_TESTS,
    select_published_columns,
    apply_reference_ranges,
)
from pulsefold.plans.labs.values import TEST_ALIASES
from pulsefold.plans.labs.workbooks import (
    WORKBOOK_PANEL_KEYS,
    detect_workbook_layouts,
    extract_workbook_panels,
    extract_workbook_results,
)
from pulsefold.plans.people import require_unambiguous
from pulsefold.sinks.forms import RUN_ID, Form, FormStore
from pulsefold.sinks.reports import write_report
from pulsefold.sources import folders
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.lookups import read_lookup
from pulsefold.sources.tables import SCHEMAS
from pulsefold.workspace import scratch_scope

RESULTS = Form("Lab Results", "test_date", COLUMN_LABELS)

# Map column names to their normalized headers in the roster workbook and the survey export.
ROSTER_HEADERS = {"lab_id": "id", "store_surname": "sb_surname"}
SURVEY_HEADERS = {
    "contraception": "are_you_currently_using_any_form_of_contraception",
    "cycle_start": "on_which_day_did_your_current_menstrual_cycle_start",
}


@dataclass(frozen=True)
class LabInputs:
    """Paths to the result workbooks and the three lookup tables (workbook, CSV or Parquet)."""

    results: str
    roster: str
    ranges: str
    surveys: str


@scratch_scope()
def upload_lab_results(
    store: FormStore,
    people: DataFrame,
    inputs: LabInputs,
    *,
    reports: str,
    run_id: str,
    entered_by: int,
    first_test: str = "ferritin",
    last_test: str = "gfr",
    aliases: Mapping[str, str] = TEST_ALIASES,
    unflagged: Sequence[str] = UNFLAGGED_TESTS,
    labelled: bool = False,
    strict_names: bool = False,
) -> int:
    """Publish the results from a folder of workbooks, and return the published row count.

    A workbook's test columns run from `first_test` through `last_test`, by normalized header.
    Workbooks that are unreadable or lack a required column are quarantined. Reports are written to
    `<reports>/run_id=<run_id>`. Rerunning with the same `run_id` overwrites that run's output.
    For `labelled`, see `write_lab_reports`.

    A result is attributed to every person with the patient's surname. With `strict_names`, an
    ambiguous match raises `AmbiguousNameError` instead, before anything is published.
    """
    spark = store.spark
    roster = read_lookup(spark, inputs.roster, SCHEMAS["lab_roster"], ROSTER_HEADERS)
    ranges = read_lookup(spark, inputs.ranges, SCHEMAS["lab_ranges"])
    surveys = read_lookup(
        spark, inputs.surveys, SCHEMAS["cycle_surveys"], SURVEY_HEADERS
    )
    patients = build_lab_patients(roster, people, surveys)

    workbooks = folders.lab_workbooks(folders.read_folder(spark, inputs.results))
    rows = ingest_workbooks(workbooks, store, run_id)
    layouts = detect_workbook_layouts(rows, first_test, last_test, aliases)
    panels = extract_workbook_panels(rows, layouts)
    if strict_names:
        require_unambiguous(panels, patients, "reg_no")
    _write_data_quality_issues(store, run_id, rows, layouts, ranges)

    evaluated = apply_reference_ranges(
        extract_workbook_results(panels, patients), get_limits_by_sex(ranges), unflagged
    )
    row_count = store.publish(
        RESULTS,
        select_published_columns(evaluated, WORKBOOK_PANEL_KEYS),
        run_id,
        entered_by,
    )
    results = store.records(RESULTS, run_id).drop("event_date", "entered_by")
    write_lab_reports(
        results,
        WORKBOOK_PANEL_KEYS,
        f"{reports}/{RUN_ID}={run_id}",
        labelled,
        row_count,
    )
    return row_count


def write_lab_reports(
    results: DataFrame,
    panel_keys: Sequence[str],
    folder: str,
    labelled: bool = False,
    row_count: int | None = None,
) -> dict[str, str]:
    """Write the full, flagged and low/high reports for stored `results`.

    `labelled` reports use clinician-facing names and headings, and omit IDs and line numbers.
    Passing `row_count` avoids an extra scan of the results. Returns report paths keyed by name.
    """
    spark = results.sparkSession

    def write(report: Report) -> tuple[str, str]:
        if not labelled:
            return report.name, write_report(report.rows, folder, report.name)
        display_df, headings = report.for_clinicians(panel_keys)
        return report.title, write_report(
            display_df, folder, report.title, headings=headings
        )

    def write_flagged() -> list[tuple[str, str]]:
        # Ranking materializes the flagged rows in order, so reuse them for the low/high report.
        flags = build_flags_report(results, panel_keys)
        low_high = low_high_report(
            flags.rows.select(*results.columns), panel_keys, is_ordered=True
        )
        return run_concurrently(spark, partial(write, flags), partial(write, low_high))

    partitioned = repartition_by_range(
        results,
        *panel_keys,
        sized_like=results,
        weight=RESULT_WEIGHT,
        row_count=row_count,
    )
    full, flagged = run_concurrently(
        spark, partial(write, build_full_report(partitioned, panel_keys)), write_flagged
    )
    return dict([full, *flagged])


def _write_data_quality_issues(
    store: FormStore,
    run_id: str,
    rows: DataFrame,
    layouts: DataFrame,
    ranges: DataFrame,
) -> None:
    """Quarantine workbooks with missing columns, and audit invalid dates and conflicting ranges."""
    file_names = rows.filter("row_seq = 0").select("workbook_id", "file_name")
    incomplete = file_names.join(
        layouts.select("workbook_id", PROBLEM_COLUMN).dropna(), "workbook_id"
    )
    test_date = format_dmy("test_day").alias(RESULTS.date)
    dates = extract_workbook_panels(rows, layouts).select(
        *WORKBOOK_PANEL_KEYS, test_date
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine("incomplete workbooks", incomplete, run_id),
        lambda: store.audit("range conflicts", find_range_conflicts(ranges), run_id),
        lambda: store.audit_dates(RESULTS, dates, run_id),
    )
