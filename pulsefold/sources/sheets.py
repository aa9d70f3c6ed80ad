"""Helpers for sheets whose headers are stored as data rather than in the schema.

The CSV and XLSX readers both return `row_seq` and `cells`, with the header as row 0. All operations
here are per file, and each file came from a single input row, so every group fits in one task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.text import snake_case
from pulsefold.operators.tuning import with_columns_no_inline


def with_clean_headers(files: DataFrame, header: Column) -> DataFrame:
    """Add each file's `header` as the array `raw_headers`, and normalized as `clean_headers`.

    Headers are converted to snake case. Duplicates within a file are suffixed `_2`, `_3` and so on.
    """
    headers_df = with_columns_no_inline(files, raw_headers=header)
    headers_df = with_columns_no_inline(
        headers_df, _names=F.transform("raw_headers", lambda raw: snake_case(raw))
    )

    def make_unique(name: Column, position: Column) -> Column:
        preceding = F.slice("_names", 1, position)
        suffixed = F.concat_ws(
            "_", name, position - F.size(F.array_remove(preceding, name)) + 1
        )
        return F.when(F.array_contains(preceding, name), suffixed).otherwise(name)

    return with_columns_no_inline(
        headers_df, clean_headers=F.transform("_names", make_unique)
    ).drop("_names")


def clean_headers(files: DataFrame, key: str, header: Column) -> DataFrame:
    """Return one row per header: `key`, 1-based `col_seq`, `raw_header` and `clean_header`."""
    fields = F.posexplode(F.arrays_zip("raw_headers", "clean_headers")).alias(
        "position", "field"
    )
    return (
        with_clean_headers(files, header)
        .select(key, fields)
        .select(
            key,
            (F.col("position") + 1).alias("col_seq"),
            F.col("field.raw_headers").alias("raw_header"),
            F.col("field.clean_headers").alias("clean_header"),
        )
    )


def get_sheet_headers(rows: DataFrame, key: str) -> DataFrame:
    """Apply `clean_headers` to the header row of each sheet."""
    return clean_headers(rows.filter(F.col("row_seq") == 0), key, F.col("cells"))


def explode_cells(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per cell: `key`, `row_seq`, 1-based `col_seq` and `cell_text`."""
    cells = rows.select(
        key, "row_seq", F.posexplode("cells").alias("col_seq", "cell_text")
    )
    return cells.withColumn("col_seq", F.col("col_seq") + 1)


def unpivot_sheet(rows: DataFrame, key: str) -> DataFrame:
    """Unpivot sheets to one row per non-empty data cell, with its normalized `header`."""
    cells = explode_cells(rows.filter(F.col("row_seq") > 0), key).filter(
        F.col("cell_text") != ""
    )
    return cells.join(get_sheet_headers(rows, key), [key, "col_seq"], "left").select(
        key, "row_seq", "col_seq", F.col("clean_header").alias("header"), "cell_text"
    )


def find_column_position(*names: str) -> Column:
    """Return an aggregate expression for the lowest `col_seq` with a `clean_header` in `names`."""
    return F.min(F.when(F.col("clean_header").isin(*names), F.col("col_seq")))


def cell_at(position_col: str) -> Column:
    """Return the cell at the 1-based position in `position_col`, or null if out of range."""
    return F.get("cells", F.col(position_col) - 1)


def describe_missing_columns(missing_names: Iterable[Column]) -> Column:
    """Build an error message from the non-null `missing_names`, or null if there are none."""
    names = F.concat_ws(", ", *missing_names)
    return F.when(names != "", F.concat(F.lit("missing column: "), names))
