"""Extract results from workbooks whose test columns and column order vary between files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import serial_date
from pulsefold.functions.numbers import parse_number
from pulsefold.plans.labs.patients import with_patients
from pulsefold.plans.labs.values import (
    TEST_ALIASES,
    canonical_test_name,
    drop_missing_reg_no,
)
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.sheets import (
    cell_at,
    describe_missing_columns,
    with_clean_headers,
)

WORKBOOK_PANEL_KEYS = ["workbook_id", "row_seq"]


def detect_workbook_layouts(
    sheet_rows: DataFrame,
    first_test: str,
    last_test: str,
    aliases: Mapping[str, str] = TEST_ALIASES,
) -> DataFrame:
    """Locate the required columns in each readable workbook, reporting missing ones in `problem`.

    `first_test` and `last_test` are cleaned header names. The `names` column lists all headers.
    """
    required_headers = {
        "reg_no_col": "reg_no",
        "received_col": "date_time_received",
        "first_col": first_test,
        "last_col": last_test,
    }
    headers = F.col("clean_headers")
    layouts = with_clean_headers(
        sheet_rows.filter(F.col("row_seq") == 0), F.col("cells")
    ).select(
        "workbook_id",
        F.transform(headers, lambda header: canonical_test_name(header, aliases)).alias(
            "names"
        ),
        *[
            F.nullifzero(F.array_position(headers, name)).cast("int").alias(index_col)
            for index_col, name in required_headers.items()
        ],
    )
    missing = [
        F.when(F.col(index_col).isNull(), name)
        for index_col, name in required_headers.items()
    ]
    return layouts.withColumn(PROBLEM_COLUMN, describe_missing_columns(missing))


def extract_workbook_panels(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the data rows of valid workbooks that have a `reg_no`, adding `test_day`."""
    valid_layouts = layouts.filter(F.col(PROBLEM_COLUMN).isNull()).drop(PROBLEM_COLUMN)
    panel_columns = {
        "reg_no": cell_at("reg_no_col"),
        "test_day": serial_date(parse_number(cell_at("received_col"))),
    }
    data_rows = sheet_rows.filter(F.col("row_seq") > 0).select(
        *WORKBOOK_PANEL_KEYS, "cells"
    )
    return drop_missing_reg_no(
        data_rows.join(valid_layouts, "workbook_id").withColumns(panel_columns)
    )


def extract_workbook_results(panels: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per panel, patient and column from the first test through the last."""
    col_index = F.col("col_seq")
    result_columns = {
        "test": F.get("names", col_index - 1),
        "test_seq": F.abs(col_index - F.col("first_col")) + 1,
        "result": cell_at("col_seq"),
    }
    return (
        with_patients(panels, patients)
        .withColumn("col_seq", F.explode(F.sequence("first_col", "last_col")))
        .withColumns(result_columns)
    )
