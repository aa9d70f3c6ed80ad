"""Read manually maintained lookup tables from XLSX, CSV or Parquet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsefold import filesystem
from pulsefold.functions.numbers import parse_number
from pulsefold.functions.text import missing_as_null
from pulsefold.sources import folders
from pulsefold.sources.csv_text import parse_csv_rows
from pulsefold.sources.sheets import (
    cell_at,
    find_column_position,
    describe_missing_columns,
    get_sheet_headers,
)
from pulsefold.sources.xlsx import read_xlsx_rows
from pulsefold.workspace import materialize

_PATH_COLUMN = "relative_path"


def read_lookup(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an XLSX, CSV or Parquet file or folder as a DataFrame with `schema`.

    For XLSX and CSV, columns are matched by name or alias against the normalized headers. If the
    schema has `row_seq`, it is set to the row position and the table must be a single file.
    Raises `ValueError` if a file is missing a column, since every result would otherwise be wrong.
    """
    if _has_files_with_extension(spark, path, "xlsx"):
        files = folders.lab_workbooks(folders.read_folder(spark, path, "*.xlsx"))
        rows = read_xlsx_rows(files.select(_PATH_COLUMN, "xlsx_bytes"))
    elif _has_files_with_extension(spark, path, "csv"):
        files = folders.to_csv_documents(folders.read_folder(spark, path, "*.csv"))
        rows = parse_csv_rows(files.select(_PATH_COLUMN, "csv_text"))
        rows = rows.withColumn("cells", F.transform("cells", missing_as_null))
    else:
        return spark.read.schema(schema).parquet(path)

    target_schema = StructType.fromDDL(schema)
    if "row_seq" in target_schema.names and files.count() > 1:
        raise ValueError(
            f"{path}: the order of its rows matters, so it must be a single file"
        )
    fields = [field for field in target_schema if field.name != "row_seq"]
    column_aliases = {
        field.name: (aliases or {}).get(field.name, field.name) for field in fields
    }
    rows = materialize(rows)
    column_positions = _resolve_column_positions(path, files, rows, column_aliases)
    records = rows.filter(F.col("row_seq") > 0).join(column_positions, _PATH_COLUMN)
    return records.withColumns(
        {field.name: _cast_cell(field) for field in fields}
    ).select(*target_schema.names)


def _has_files_with_extension(spark: SparkSession, path: str, extension: str) -> bool:
    return path.endswith(f".{extension}") or bool(
        filesystem.glob(spark, path, f"*.{extension}")
    )


def _resolve_column_positions(
    path: str, files: DataFrame, rows: DataFrame, column_aliases: Mapping[str, str]
) -> DataFrame:
    """Return each column's position in each file, raising `ValueError` if a column is missing."""
    column_positions = (
        files.select(_PATH_COLUMN)
        .join(get_sheet_headers(rows, _PATH_COLUMN), _PATH_COLUMN, "left")
        .groupBy(_PATH_COLUMN)
        .agg(
            *[
                find_column_position(name, alias).alias(name)
                for name, alias in column_aliases.items()
            ]
        )
    )
    problem = describe_missing_columns(
        F.when(F.col(name).isNull(), name) for name in column_aliases
    )
    if (
        invalid_file := column_positions.select(_PATH_COLUMN, problem.alias("problem"))
        .dropna()
        .first()
    ):
        raise ValueError(
            f"{path}/{invalid_file[_PATH_COLUMN]}".rstrip("/")
            + f": {invalid_file.problem}"
        )
    return column_positions


def _cast_cell(field: StructField) -> Column:
    cell = cell_at(field.name)
    return (
        cell
        if field.dataType == StringType()
        else parse_number(cell).try_cast(field.dataType)
    )
