"""Individual stages of the encoder job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.numbers import parse_number
from pulsefold.jobs.encoder import read_converted, build_series_by_path
from pulsefold.operators.tuning import repartition_for_fan_out
from pulsefold.plans import encoder
from pulsefold.queries.defaults import resolve_output_folder
from pulsefold.sinks.reports import write_csv_per_file
from pulsefold.sources.csv_text import parse_csv_rows
from pulsefold.sources.folders import build_labelled_path
from pulsefold.sources.sheets import explode_cells, unpivot_sheet
from pulsefold.sources.tables import InputTables


def skip_leading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip each export's header and description rows, and return one row per remaining cell."""
    lines = parse_csv_rows(_files(spark, data_dir).select("file_id", "csv_text"))
    return explode_cells(
        lines.filter(F.col("row_seq") > encoder.DESCRIPTION_LINES), "file_id"
    )


def parse_measure_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exports by normalised header, with its parsed measure and repetition."""
    headers = encoder.parse_encoder_headers(_files(spark, data_dir))
    return headers.groupBy("clean_header", "measure", "rep").agg(
        F.count("*").alias("files")
    )


def unpivot_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot samples to one row per numeric cell, excluding the sample number column."""
    cells = unpivot_sheet(parse_csv_rows(_files(spark, data_dir)), "file_id")
    is_sample = F.col("row_seq") > encoder.DESCRIPTION_LINES
    return (
        cells.filter(is_sample & (F.col("header") != encoder.SAMPLE_HEADER))
        .select(
            "file_id",
            "row_seq",
            "col_seq",
            "header",
            parse_number("cell_text").alias("value"),
        )
        .dropna(subset=["value"])
    )


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures per line and repetition, including padding for short repetitions."""
    return encoder.parse_rep_samples(_files(spark, data_dir))


def drop_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows of `pivot_measures` in which all measures are null."""
    return pivot_measures(spark, data_dir).dropna(how="all", subset=encoder.MEASURES)


def continuous_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repetition's sample numbers to the continuous time index."""
    series = encoder.build_continuous_series(_files(spark, data_dir))
    return series.select("file_id", "rep", "time_in_rep", "time_index")


def relocate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with `time_index` renamed to `time` and moved first, for plotting."""
    series = encoder.build_continuous_series(_files(spark, data_dir))
    return series.select(F.col("time_index").alias("time"), "*").drop("time_index")


def csv_per_source_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each export's series to a separate CSV file, and read the files back."""
    files = InputTables(spark, data_dir)["encoder_files"]
    folder = resolve_output_folder(spark, out_dir)
    files_with_paths = files.withColumn(
        "relative_path", build_labelled_path(file_id=F.col("file_id"))
    )
    series = build_series_by_path(
        repartition_for_fan_out(files_with_paths, "relative_path")
    )
    write_csv_per_file(series, files_with_paths, "time_index", folder)
    return read_converted(spark, folder)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_fan_out(
        InputTables(spark, data_dir)["encoder_files"], "file_id"
    )
