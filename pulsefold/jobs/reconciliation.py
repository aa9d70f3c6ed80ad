"""Reconcile every input file and record of the ride, blood and appointment uploads."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.concurrency import run_concurrently
from pulsefold.functions.dates import dmy_problem
from pulsefold.functions.text import name_key
from pulsefold.operators.tuning import spread
from pulsefold.plans.appointments import feeds
from pulsefold.plans.appointments.resolve import is_booking
from pulsefold.plans.labs.ranges import get_limits_by_sex
from pulsefold.plans.labs.results import apply_reference_ranges
from pulsefold.plans.labs.workbooks import (
    detect_workbook_layouts,
    extract_workbook_panels,
    extract_workbook_results,
)
from pulsefold.plans.rides.points import RIDE_KEYS, rider_key
from pulsefold.sinks.forms import FormStore
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.tcx import read_trackpoints
from pulsefold.sources.xlsx import read_xlsx_rows
from pulsefold.workspace import materialize

RECONCILIATION_TABLE = "audit/upload reconciliation"
REJECTED_FILES_TABLE = "audit/rejected files"
DROPPED_RECORDS_TABLE = "audit/dropped records"

_FILE_KEY = ["job", "source_id", "file_name"]
_COUNT_COLUMNS = ["records", "published", "dropped", "without_person", "several_people"]


class JobAudit(NamedTuple):
    """Audit data for one job: its `files`, with `status` and `problem`, and its `records`.

    Each record has a `reason` if it was dropped, or otherwise the number of `people` it matched.
    """

    files: DataFrame
    records: DataFrame


def build_ride_audit(files: DataFrame, weights: DataFrame) -> JobAudit:
    """Audit ride files and their trackpoints against the latest weights."""
    parsed = read_trackpoints(spread(files.select(*RIDE_KEYS, "xml_text"), *RIDE_KEYS))
    points = materialize(
        parsed.select(*RIDE_KEYS, F.col("point_seq").alias("row_seq"), PROBLEM_COLUMN)
    )
    file_status = files.join(points.dropna(subset=[PROBLEM_COLUMN]), RIDE_KEYS, "left")
    valid_points = points.filter(F.isnull(PROBLEM_COLUMN)).withColumn(
        "about", rider_key()
    )
    records = valid_points.join(_count_people_by_key(weights, "about"), "about", "left")
    reason = F.when(F.isnull("people"), "no weight for the rider")
    return _build_job_audit(
        "time_trial_upload", "upload_id", file_status, records, reason
    )


def build_lab_audit(
    files: DataFrame, patients: DataFrame, ranges: DataFrame
) -> JobAudit:
    """Audit workbooks and their results against `build_lab_patients` output and reference ranges."""
    id_columns = ["workbook_id", "file_name"]
    parsed = materialize(
        read_xlsx_rows(spread(files.select(*id_columns, "xlsx_bytes"), "workbook_id"))
    )
    rows = parsed.filter(F.isnull(PROBLEM_COLUMN))
    layouts = materialize(detect_workbook_layouts(rows, "ferritin", "gfr"))
    problems = parsed.select("workbook_id", PROBLEM_COLUMN).union(
        layouts.select("workbook_id", PROBLEM_COLUMN)
    )
    file_status = files.join(problems.dropna(), "workbook_id", "left")

    cell_keys = ["workbook_id", "row_seq", "col_seq"]
    panels = extract_workbook_panels(rows, layouts)
    published = apply_reference_ranges(
        extract_workbook_results(panels, patients), get_limits_by_sex(ranges)
    )
    people_counts = published.groupBy(*cell_keys).agg(
        F.count_distinct("user_id").alias("people")
    )
    col_seq = F.explode(F.sequence("first_col", "last_col"))
    cells = panels.join(files.select(*id_columns), "workbook_id").withColumn(
        "col_seq", col_seq
    )
    reason = F.when(F.isnull("people"), "no patient whose sex has a range")
    return _build_job_audit(
        "lab_upload",
        "workbook_id",
        file_status,
        cells.join(people_counts, cell_keys, "left"),
        reason,
    )


def build_booking_audit(files: DataFrame, directory: DataFrame) -> JobAudit:
    """Audit booking files and their slots against the output of `get_bookable_people`."""
    metadata = materialize(feeds.extract_file_metadata(files))
    latest = feeds.get_latest_file_versions(metadata).select(
        "file_id", F.lit(False).alias("superseded")
    )
    file_status = materialize(
        metadata.join(latest, "file_id", "left").fillna(True, ["superseded"])
    )
    slots = feeds.parse_file_slots(feeds.filter_valid_files(files), "file_name")
    records = (
        slots.withColumn("surname_key", name_key("surname"))
        .join(file_status.select("file_id", "superseded"), "file_id")
        .join(_count_people_by_key(directory, "surname_key"), "surname_key", "left")
    )
    reason = (
        F.when(F.col("superseded"), "superseded file")
        .when(~F.coalesce(is_booking(), F.lit(False)), "not a booking")
        .otherwise(F.concat(F.lit("start date: "), dmy_problem("start_date")))
    )
    return _build_job_audit(
        "appointments_upload", "file_id", file_status, records, reason
    )


def reconcile(store: FormStore, audits: list[JobAudit], run_id: str) -> DataFrame:
    """Write the per-file summary, rejected files and dropped records, and return the summary."""
    files, records = (reduce(DataFrame.union, dfs) for dfs in zip(*audits))
    is_published = F.isnull("reason")
    counts = records.groupBy(*_FILE_KEY).agg(
        F.count("*"),
        F.count_if(is_published),
        F.count_if(~is_published),
        F.count_if(is_published & (F.col("people") == 0)),
        F.count_if(is_published & (F.col("people") > 1)),
    )
    summary = files.drop(PROBLEM_COLUMN).join(
        counts.toDF(*_FILE_KEY, *_COUNT_COLUMNS), _FILE_KEY, "left"
    )
    tables = {
        RECONCILIATION_TABLE: summary.fillna(0, _COUNT_COLUMNS),
        REJECTED_FILES_TABLE: files.dropna(subset=[PROBLEM_COLUMN]).drop("status"),
        DROPPED_RECORDS_TABLE: records.filter(~is_published).drop("people"),
    }
    run_concurrently(
        store.spark, *[partial(store.write, *table, run_id) for table in tables.items()]
    )
    return store.read(RECONCILIATION_TABLE, run_id)


def _count_people_by_key(df: DataFrame, key_column: str) -> DataFrame:
    return materialize(
        df.groupBy(key_column).agg(F.count_distinct("user_id").alias("people"))
    )


def _build_job_audit(
    job: str, id_column: str, files: DataFrame, records: DataFrame, reason: Column
) -> JobAudit:
    def column_or_null(df: DataFrame, name: str, dtype: str) -> Column:
        return (
            (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)
        )

    key_columns = (
        F.lit(job).alias("job"),
        F.col(id_column).alias("source_id"),
        "file_name",
    )
    status = (
        F.when(F.isnotnull(PROBLEM_COLUMN), "rejected")
        .when(column_or_null(files, "superseded", "boolean"), "superseded")
        .otherwise("loaded")
    )
    outcome_columns = reason.alias("reason"), F.coalesce("people", F.lit(0)).alias(
        "people"
    )
    position_columns = "row_seq", column_or_null(records, "col_seq", "int")
    return JobAudit(
        files.select(*key_columns, status.alias("status"), PROBLEM_COLUMN),
        materialize(records.select(*key_columns, *position_columns, *outcome_columns)),
    )
