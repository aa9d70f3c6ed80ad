"""Parse CSV documents, stored one per row, into numbered records and fields inside the JVM.

Spark's CSV source applies one header to all files by position and does not preserve row order.
This module treats headers as data, so files with different schemas can be read in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column

# An opening quote is only recognized at the start of a field. Possessive quantifiers prevent
# backtracking, so matching takes linear time.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?=[^\r\n])({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_csv_records(text: ColumnLike) -> Column:
    """Split a document into its non-empty records."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def split_raw_fields(record: ColumnLike) -> Column:
    """Split a record into raw fields, preserving any quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def parse_csv_fields(record: ColumnLike) -> Column:
    """Split a record into fields and unquote them."""
    record = as_column(record)
    unquoted = F.transform(split_raw_fields(record), unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def parse_csv_header(text: ColumnLike) -> Column:
    """Return the fields of a document's first non-empty record, or null if there is none."""
    first_record = F.regexp_extract(text, _RECORD_PATTERN, 1)
    return F.when(first_record != "", parse_csv_fields(first_record))


def parse_csv_rows(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Explode each document into one row per record, with `row_seq` (0 for the header) and `cells`.

    A leading byte-order mark and empty lines are ignored. Quoted fields may contain commas, doubled
    quotes and line breaks. The other columns of `files` are passed through to each record.
    """
    passthrough_cols = [name for name in files.columns if name != text_col]
    records = files.select(
        *passthrough_cols,
        F.posexplode(split_csv_records(text_col)).alias("row_seq", "_record"),
    )
    return records.select(
        *passthrough_cols,
        F.col("row_seq").cast("bigint"),
        parse_csv_fields("_record").alias("cells"),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
