"""Parse DataFrames of whole files once, quarantining the invalid files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.tuning import spread
from pulsefold.plans.appointments.feeds import (
    extract_file_metadata,
    find_invalid_files,
    filter_valid_files,
)
from pulsefold.plans.rides.points import POINT_KEYS, RIDE_KEYS
from pulsefold.sinks.forms import FormStore
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.tcx import MEASURES, read_trackpoints
from pulsefold.sources.xlsx import read_xlsx_rows
from pulsefold.workspace import materialize


def ingest_rides(files: DataFrame, store: FormStore, run_id: str) -> DataFrame:
    """Return the trackpoints of ride files, and quarantine null and malformed documents."""
    parsed = materialize(
        read_trackpoints(spread(files.select(*RIDE_KEYS, "xml_text"), *RIDE_KEYS))
    )
    store.quarantine(
        "ride files",
        parsed.select(*RIDE_KEYS, PROBLEM_COLUMN).dropna(subset=[PROBLEM_COLUMN]),
        run_id,
    )
    return parsed.filter(F.col(PROBLEM_COLUMN).isNull()).select(
        *POINT_KEYS, "point_time", *MEASURES
    )


def ingest_workbooks(files: DataFrame, store: FormStore, run_id: str) -> DataFrame:
    """Return the rows of each workbook's first sheet, and quarantine unreadable workbooks."""
    id_columns = ["workbook_id", "file_name"]
    parsed = materialize(
        read_xlsx_rows(spread(files.select(*id_columns, "xlsx_bytes"), "workbook_id"))
    )
    unreadable = parsed.select(*id_columns, PROBLEM_COLUMN).dropna(
        subset=[PROBLEM_COLUMN]
    )
    store.quarantine("unreadable workbooks", unreadable, run_id)
    return parsed.filter(F.col(PROBLEM_COLUMN).isNull()).drop(PROBLEM_COLUMN)


def ingest_feeds(files: DataFrame, store: FormStore, run_id: str) -> DataFrame:
    """Return the valid booking files and quarantine the rest, reporting any missing column."""
    store.quarantine(
        "booking files", find_invalid_files(extract_file_metadata(files)), run_id
    )
    return filter_valid_files(files)
