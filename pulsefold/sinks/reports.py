"""Human-readable CSV reports with a header, a fixed row order and an unquoted `NA` for null."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pulsefold import filesystem
from pulsefold.functions.columns import ColumnLike, named
from pulsefold.functions.numbers import number_text
from pulsefold.functions.text import MISSING
from pulsefold.operators.tuning import broadcast_if_few_rows
from pulsefold.sinks.files import write_files
from pulsefold.sources.csv_text import split_csv_records, split_raw_fields, unquote
from pulsefold.workspace import materialize

# Keeps each part file small enough to open in a spreadsheet and to read whole in one task.
_RECORDS_PER_FILE = 100_000

# The stride between the first ids of consecutive partitions in `monotonically_increasing_id`.
_IDS_PER_TASK = 1 << 33


def write_report(
    rows: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[ColumnLike] = (),
    headings: Sequence[str] | None = None,
) -> str:
    """Write or overwrite the report `<folder>/report=<name>` and return its path.

    Read in file name order, the part files are sorted by `order_by`, or keep the input order if it
    is empty. Headers and strings are always quoted, so the string `NA` is distinct from null.
    Numbers are formatted without trailing zeros.

    Tasks write the part files under their final names to a hidden staging directory, which then
    replaces the whole report, so a failed write leaves the previous report intact. On success, the
    previous report is archived with a timestamp under `<folder>/_superseded` as an audit trail.
    """
    if not re.fullmatch(r"[\w .-]+", name):
        raise ValueError(
            f"A report's name is letters, digits, spaces, '_', '.' or '-': {name!r}"
        )
    spark = rows.sparkSession
    path = f"{folder}/report={name}"
    header = ",".join(map(_quote_column_name, headings or rows.columns))
    record = F.concat_ws(",", *map(_format_csv_value, rows.schema))
    # Spark's CSV writer cannot quote by data type, so format the records manually.
    ordered = rows.orderBy(*order_by) if order_by else rows
    numbered = ordered.select(
        F.monotonically_increasing_id().alias("id"), record.alias("record")
    )
    index_in_task = F.col("id") % _IDS_PER_TASK
    header_if_first = F.when(index_in_task % _RECORDS_PER_FILE == 0, header)
    first_id = F.lpad(
        (F.col("id") - index_in_task % _RECORDS_PER_FILE).cast("string"), 19, "0"
    )
    chunks = numbered.select(
        F.concat(F.lit("part-"), first_id, F.lit(".csv")).alias("relative_path"),
        F.concat_ws("\n", header_if_first, "record", F.lit("")).alias("content"),
    )
    staging_dir = filesystem.TemporaryDirectory(
        spark, filesystem.make_temp_sibling_path(path)
    )
    try:
        if not write_files(chunks, staging_dir.path):
            filesystem.write_text(
                spark, f"{staging_dir.path}/part-{0:019d}.csv", f"{header}\n"
            )
        now = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%fZ}"
        filesystem.replace_directory(
            spark, path, staging_dir.path, f"{folder}/_superseded/{name} {now}"
        )
    finally:
        staging_dir.remove()
    return path


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by `write_report`, casting its columns to `schema`."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = _parts(spark, path).select(
        _explode_csv_records().alias("position", "record")
    )
    fields = records.filter("position > 0").select(
        split_raw_fields("record").alias("fields")
    )

    def parse_field(position: int, field: StructField) -> Column:
        text = F.col("fields")[position]
        return (
            F.when(text != MISSING, unquote(text))
            .cast(field.dataType)
            .alias(field.name)
        )

    return fields.select(
        *[parse_field(position, field) for position, field in enumerate(target_schema)]
    )


def read_report_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as `record_no` and `record_text`, with a single header as record 0."""
    part_files = _parts(spark, path)
    # Only one row per part file, so the unpartitioned window stays small.
    row_counts = part_files.select(
        "part", (F.size(split_csv_records("text")) - 1).alias("rows")
    )
    part_window = Window.orderBy("part")
    offsets = row_counts.select(
        "part",
        (F.sum("rows").over(part_window) - F.col("rows")).alias("rows_before"),
        (F.row_number().over(part_window) == 1).alias("is_first"),
    )
    records = part_files.join(
        broadcast_if_few_rows(materialize(offsets)), "part"
    ).select(
        "rows_before",
        "is_first",
        _explode_csv_records().alias("position", "record_text"),
    )
    return records.filter("position > 0 OR is_first").select(
        (F.col("rows_before") + F.col("position")).alias("record_no"), "record_text"
    )


def write_csv_per_file(
    rows: DataFrame, files: DataFrame, order_col: str, folder: str
) -> int:
    """Write one numeric CSV per row of `files`, at its `relative_path` under `folder`.

    Each CSV contains the `rows` with that `relative_path`, sorted by `order_col`. A file with no
    rows gets a header-only CSV, which overwrites any stale output. Returns the number of files.
    """
    output_columns = rows.drop("relative_path").columns
    line = F.to_csv(F.struct(*output_columns), {"nullValue": MISSING})
    # Give the header a null sort key so that it sorts first.
    headers = files.select(
        "relative_path", F.lit(None).alias(order_col), F.lit(",".join(output_columns))
    )
    lines = rows.select("relative_path", order_col, line.alias("line")).union(headers)
    return write_files(
        lines.withColumn("content", F.concat("line", F.lit("\n"))), folder, [order_col]
    )


def _parts(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select("_metadata.file_name", "value").toDF("part", "text")


def _explode_csv_records() -> Column:
    # Explode the expression directly. For a named column, Spark would infer a filter before the
    # explode and split each file three times.
    return F.posexplode(split_csv_records("text"))


def _quote_column_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_csv_value(field: StructField) -> Column:
    value, quote = named(field.name), F.lit('"')
    if field.dataType == StringType():
        value = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    elif field.dataType == DoubleType():
        value = number_text(value)
    return F.coalesce(value.cast("string"), F.lit(MISSING))
