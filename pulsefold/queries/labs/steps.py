"""Individual stages of the blood-result job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions import numbers, text
from pulsefold.jobs.labs import RESULTS
from pulsefold.operators.tuning import broadcast_if_tiny, spread
from pulsefold.plans.labs import patients, ranges, reports, values
from pulsefold.plans.labs.results import is_out_of_range
from pulsefold.queries.defaults import resolve_output_folder
from pulsefold.queries.inputs import Inputs
from pulsefold.queries.labs.results import lab_panel_people, lab_results, lab_values
from pulsefold.sinks.reports import read_report, write_report
from pulsefold.sources.sheets import get_sheet_headers
from pulsefold.sources.xlsx import read_xlsx_rows

_RESULT_KEYS = ["panel_id", "test"]


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each workbook's raw headers to unique snake_case column names."""
    workbooks = Inputs(spark, data_dir)["lab_workbooks"].select(
        "workbook_id", "xlsx_bytes"
    )
    return get_sheet_headers(
        read_xlsx_rows(spread(workbooks, "workbook_id")), "workbook_id"
    )


def canonical_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workbooks by raw header and the canonical test name it maps to."""
    headers = clean_names(spark, data_dir).withColumn(
        "test", values.canonical_test_name("clean_header")
    )
    return headers.groupBy("raw_header", "test").agg(F.count("*").alias("workbooks"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop panels with a missing lab number."""
    return values.drop_missing_reg_no(Inputs(spark, data_dir)["lab_panels"])


def select_range(
    spark: SparkSession,
    data_dir: str,
    first_test: str = "ferritin",
    last_test: str = "gfr",
) -> DataFrame:
    """Select `panel_id` and the columns from `first_test` to `last_test`, inclusive."""
    panels = filter_not_null(spark, data_dir)
    return panels.select(
        "panel_id", *values.column_range(panels.columns, first_test, last_test)
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each test column strictly as a number; censored and annotated results become null."""
    wide_df = select_range(spark, data_dir)
    return wide_df.withColumns(
        {test: numbers.parse_number(test) for test in wide_df.columns[1:]}
    )


def unpivot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the test columns to one row per panel and test, keeping null results."""
    wide_df = select_range(spark, data_dir)
    return values.unpivot_tests(wide_df, wide_df.columns[1:], "result")


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric value used to compare each result with its reference limits."""
    return lab_values(spark, data_dir).select(*_RESULT_KEYS, "result", "result_numeric")


def censored_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's rounded value and display text, including any `<` or `>` prefix."""
    return lab_values(spark, data_dir).select(
        *_RESULT_KEYS, "result", "value_numeric", "value_text"
    )


def number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each result's rounded value without trailing zeros."""
    formatted = numbers.number_text("value_numeric").alias("printed")
    return lab_values(spark, data_dir).select(*_RESULT_KEYS, "value_numeric", formatted)


def recode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry's raw sex code and its recoded value."""
    roster = Inputs(spark, data_dir)["lab_roster"]
    return roster.select("lab_id", "sex", patients.recode_sex("sex").alias("read_as"))


def full_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-name key that joins each roster entry to its survey answers."""
    join_key = text.full_name_key("first_name", "store_surname").alias("full_name_key")
    return Inputs(spark, data_dir)["lab_roster"].select("lab_id", join_key)


def enrich_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each roster entry with person ids and birth dates, joining on surname."""
    inputs = Inputs(spark, data_dir)
    return patients.match_roster_to_people(
        inputs["lab_roster"], inputs["people"]
    ).distinct()


def join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster entries and people joined to each panel by lab number."""
    columns = ["panel_id", "reg_no", "first_name", "last_name", "sex", "user_id"]
    return lab_panel_people(spark, data_dir).select(*columns).distinct()


def join_cycle_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle survey answers joined to each panel."""
    columns = ["panel_id", "contraception", "cycle_start"]
    return lab_panel_people(spark, data_dir).select(*columns).distinct()


def day_of_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each reported cycle start to the test date."""
    columns = ["panel_id", "user_id", "cycle_start", "test_day", "day_of_cycle"]
    return lab_panel_people(spark, data_dir).select(*columns)


def age_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age on the test date, rounded to the nearest year."""
    columns = ["panel_id", "user_id", "date_of_birth", "test_day", "age"]
    return lab_panel_people(spark, data_dir).select(*columns).distinct()


def join_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each result to all reference ranges for its test, regardless of range scope."""
    range_sheet = ranges.forward_fill_ranges(Inputs(spark, data_dir)["lab_ranges"])
    return unpivot_results(spark, data_dir).join(
        broadcast_if_tiny(range_sheet), "test", "left"
    )


def filter_applicable_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's base limits after filtering out ranges for the other sex."""
    return _select_detailed_results(spark, data_dir, "sex", "low", "high")


def default_range_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's range scope. Ranges without a comment default to the patient's sex."""
    return _select_detailed_results(spark, data_dir, "sex", "range_scope")


def pivot_phase_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's limits for all cycle phases, pivoted into columns."""
    return _select_detailed_results(spark, data_dir, *ranges.LIMIT_COLUMNS)


def paste_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each result's reference range."""
    return _select_detailed_results(spark, data_dir, "low", "high", "reference_range")


def flag_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's flag with the numeric value and limits it is derived from."""
    return _select_detailed_results(
        spark, data_dir, "result_numeric", "low", "high", "abnormal"
    )


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `flag_result` to rows with a non-null flag."""
    return flag_result(spark, data_dir).dropna(subset=["abnormal"])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with columns renamed to their form labels."""
    return lab_results(spark, data_dir).withColumnsRenamed(RESULTS.labels)


def stable_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort panels into report order: by last name, with ties in the lab's original order."""
    panel_names = (
        lab_panel_people(spark, data_dir).select("last_name", "panel_id").distinct()
    )
    return panel_names.orderBy(*reports.last_name_sort_keys())


def lab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged results sorted by last name, with form labels as column names."""
    return _sort_and_label_results(
        lab_results(spark, data_dir).dropna(subset=["abnormal"])
    )


def lab_flags_without_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low and high results sorted by last name, with form labels as column names."""
    return _sort_and_label_results(
        lab_results(spark, data_dir).filter(is_out_of_range())
    )


def lab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report with form labels as column names, without writing it."""
    return _build_full_report(spark, data_dir).withColumnsRenamed(RESULTS.labels)


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report's patient columns, populated only on each block's first line."""
    patient_columns = [
        "first_name",
        "last_name",
        "sex",
        "age",
        "contraception",
        "day_of_cycle",
    ]
    return _build_full_report(spark, data_dir).select(
        "panel_id", "line_no", *patient_columns
    )


def fill_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report's flag and limit columns, with missing values filled by a dash."""
    return _build_full_report(spark, data_dir).select(
        *_RESULT_KEYS, "abnormal", *ranges.LIMIT_COLUMNS
    )


def csv_report_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flagged results to a sorted CSV report, and read it back."""
    flagged = filter_flagged(spark, data_dir)
    path = write_report(
        flagged, resolve_output_folder(spark, out_dir), "flagged_numbers", _RESULT_KEYS
    )
    return read_report(spark, path, flagged.schema)


def _select_detailed_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Inputs(spark, data_dir).detailed_results.select(
        *_RESULT_KEYS, "user_id", *columns
    )


def _sort_and_label_results(results: DataFrame) -> DataFrame:
    return results.orderBy(
        *reports.last_name_sort_keys(), "test_seq"
    ).withColumnsRenamed(RESULTS.labels)


def _build_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.number_report_lines(lab_results(spark, data_dir)).drop("patient")
