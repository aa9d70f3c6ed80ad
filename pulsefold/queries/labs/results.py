"""Queries on blood results."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.jobs.ingest import ingest_workbooks
from pulsefold.jobs.lab_privacy import release_for_research, repair_attribution
from pulsefold.jobs.labs import write_lab_reports
from pulsefold.jobs.merges import CurrentResults
from pulsefold.models import blood
from pulsefold.plans.labs import (
    intervals,
    patients,
    phases,
    population,
    ranges,
    reports,
    results,
    trends,
    values,
    verdicts,
)
from pulsefold.queries.defaults import (
    EPHEMERAL_SECRET,
    DEFAULT_RUN_ID,
    resolve_output_folder,
    get_output_store,
)
from pulsefold.queries.inputs import Inputs
from pulsefold.sinks.reports import read_report_records, write_report
from pulsefold.sources.sheets import unpivot_sheet
from pulsefold.workspace import checkpoint_rows, materialize_partitioned, scratch_scope


def workbook_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot each workbook's first sheet with normalised headers, quarantining invalid files."""
    workbooks = Inputs(spark, data_dir)["lab_workbooks"]
    return unpivot_sheet(
        ingest_workbooks(workbooks, get_output_store(spark, out_dir), DEFAULT_RUN_ID),
        "workbook_id",
    )


def lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide panels to one row per test, parsing censored and annotated results."""
    return values.lab_values(_load_panels(spark, data_dir))


def lab_panel_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each panel with roster details, person id, age and cycle survey answers."""
    inputs = Inputs(spark, data_dir)
    return patients.enrich_panels(inputs["lab_panels"], inputs.patients)


def lab_range_limits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return reference limits per test and sex, and write range conflicts to an audit table."""
    range_sheet = Inputs(spark, data_dir)["lab_ranges"]
    get_output_store(spark, out_dir).audit(
        "range conflicts", ranges.find_range_conflicts(range_sheet), DEFAULT_RUN_ID
    )
    return ranges.get_applicable_limits(range_sheet)


def lab_results(
    spark: SparkSession,
    data_dir: str,
    first_test: str = "ferritin",
    last_test: str = "gfr",
) -> DataFrame:
    """Return every result with demographics, sex-specific reference limits and a flag."""
    inputs = Inputs(spark, data_dir)
    panels = inputs["lab_panels"]
    range_sheet = inputs["lab_ranges"]
    test_columns = values.column_range(panels.columns, first_test, last_test)
    return results.select_published_columns(
        results.detailed_results(panels, inputs.patients, range_sheet, test_columns)
    )


def lab_flags_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report of all flagged results, sorted by last name."""
    return _write(
        reports.build_flags_report(
            _get_results_with_ranges(spark, data_dir, reports.last_name_sort_keys())
        ),
        out_dir,
    )


def lab_low_high_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report of low and high results only, sorted by last name."""
    results_df = _get_results_with_ranges(
        spark, data_dir, reports.last_name_sort_keys()
    )
    return _write(_checkpoint_report(reports.low_high_report(results_df)), out_dir)


def lab_full_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a human-readable report of all results, with demographics shown once per sample."""
    results_df = _get_results_with_ranges(spark, data_dir, ["panel_id"])
    return _write(_checkpoint_report(reports.build_full_report(results_df)), out_dir)


def lab_report_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three clinician-facing reports, and return every written record."""
    with scratch_scope():
        observation = Observation()
        folder = resolve_output_folder(spark, out_dir)
        observed = lab_results(spark, data_dir).observe(
            observation, F.count("*").alias("n")
        )
        # Partition by flag so the two flagged-result reports can prune the unflagged rows.
        materialized = materialize_partitioned(observed, "abnormal")
        paths = write_lab_reports(
            materialized,
            ["panel_id"],
            folder,
            labelled=True,
            row_count=observation.get["n"],
        )
    report_dfs = [
        read_report_records(spark, path).select(F.lit(name).alias("report"), "*")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def lab_dropped_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measured results that are dropped from the published table, with the reason."""
    inputs = Inputs(spark, data_dir)
    return verdicts.find_dropped_results(
        inputs["lab_panels"], inputs["lab_roster"], inputs["lab_ranges"]
    )


def lab_phase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hormone results against the reference limits for the patient's cycle phase."""
    inputs = Inputs(spark, data_dir)
    cycles = patients.get_roster_cycles(inputs["lab_roster"], inputs["cycle_surveys"])
    return phases.flag_by_cycle_phase(
        inputs["lab_panels"], cycles, inputs["lab_ranges"]
    )


def lab_amendments_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Load the results reported before `since`, then upsert the later reports."""
    panels = _load_panels(spark, data_dir)
    results_table = CurrentResults(spark, resolve_output_folder(spark, out_dir))
    results_table.merge(panels.filter(F.col("reported_at") < since), "earlier-reports")
    results_table.merge(panels.filter(F.col("reported_at") >= since), "later-reports")
    return results_table.read()


def lab_attribution_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute each panel to a single person, and route ambiguous matches to review."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, out_dir)
    tables = inputs["lab_panels"], inputs["lab_roster"], inputs["people"]
    return repair_attribution(store, *tables, DEFAULT_RUN_ID)


def lab_research_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: bytes = EPHEMERAL_SECRET,
) -> DataFrame:
    """Release a pseudonymised extract with no names or dates and a minimum group size of five."""
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, out_dir)
    tables = inputs["lab_panels"], inputs["lab_roster"], inputs["people"]
    folders = {"folder": f"{root}/released", "key_folder": f"{root}/restricted"}
    return release_for_research(*tables, secret=secret, **folders).extract


def lab_change_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each result with the patient's previous result and historical average."""
    return trends.compute_result_changes(_load_panels(spark, data_dir))


def lab_persistent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that stay low or stay high over consecutive samples."""
    inputs = Inputs(spark, data_dir)
    return trends.find_persistent_flags(
        inputs["lab_panels"], inputs["lab_roster"], inputs["lab_ranges"]
    )


def lab_energy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each patient's latest values of the six energy-deficiency markers into columns."""
    return trends.build_energy_panel(_load_panels(spark, data_dir))


def lab_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low and high results by test, sex and month, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return population.compute_abnormal_rates(
        inputs["lab_panels"], inputs["lab_roster"], inputs["lab_ranges"]
    )


def lab_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-specific reference intervals per test and sex."""
    inputs = Inputs(spark, data_dir)
    return intervals.compute_reference_intervals(
        inputs["lab_panels"], inputs["lab_roster"]
    )


def lab_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's monthly percentiles to track seasonality and assay drift."""
    return population.estimate_monthly_percentiles(_load_panels(spark, data_dir))


def lab_panel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each panel from six markers."""
    return blood.score_panel_anomalies(_load_panels(spark, data_dir))


def low_ferritin_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who will have low ferritin at their next test, to prioritise retesting."""
    return blood.predict_low_ferritin_risk(_load_panels(spark, data_dir))


def _load_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["lab_panels"]


def _get_results_with_ranges(
    spark: SparkSession, data_dir: str, order: Sequence[ColumnLike]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    panels = inputs["lab_panels"]
    range_sheet = inputs["lab_ranges"]
    return results.select_published_columns(
        results.detailed_results(panels, inputs.patients, range_sheet, ranged_by=order)
    )


def _write(report: reports.Report, out_dir: str | None) -> DataFrame:
    write_report(
        report.rows,
        resolve_output_folder(report.rows.sparkSession, out_dir),
        report.name,
    )
    return report.rows


def _checkpoint_report(report: reports.Report) -> reports.Report:
    return replace(report, rows=checkpoint_rows(report.rows))
