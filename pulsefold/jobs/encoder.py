"""The encoder job: convert a folder of exports into one continuous series per file."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.functions.text import missing_as_null
from pulsefold.operators.ordered import first_per_key
from pulsefold.plans.encoder import (
    MEASURES,
    SAMPLE_HEADER,
    build_continuous_series,
    build_conversion_log,
)
from pulsefold.sinks.files import file_exists
from pulsefold.sinks.forms import FormStore
from pulsefold.sinks.reports import write_csv_per_file
from pulsefold.sources import folders
from pulsefold.sources.csv_text import parse_csv_rows
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.workspace import materialize, scratch_scope

# Per-file status for each run. Written last, so any run that appears here is complete.
AUDIT_TABLE = "audit/encoder files"

_LOG_DIR = "_log"
_RUN_PREFIX = "arrivals-"
_WITHDRAWN = "withdrawn"

_AUDIT_SCHEMA = (
    "file_id bigint, file_name string, relative_path string, modified_at timestamp, size bigint, "
    "arrived_at timestamp, status string, row_count bigint, reps bigint, recorded_at timestamp"
)

_SERIES_TYPES = {
    "time_index": "bigint",
    "time_in_rep": "double",
    "rep": "int",
    **dict.fromkeys(MEASURES, "double"),
}


def get_conversion_log(spark: SparkSession, target: str) -> FormStore:
    """Return the store for the audit and quarantine tables inside an output folder."""
    return FormStore(spark, f"{target}/{_LOG_DIR}")


def convert_encoder_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each export in `source` as a continuous series, under the same path in `target`.

    A file without samples produces a header-only output, so a rerun leaves no stale data. Inputs
    are not modified. Returns the audit record for each file.
    """
    run_id = "whole-folder"
    with scratch_scope():
        _convert_exports(
            _list_exports(spark, source, target), target, run_id, write_empty=True
        )
    return get_conversion_log(spark, target).read(AUDIT_TABLE, run_id)


@scratch_scope()
def convert_new_exports(
    spark: SparkSession, source: str, target: str, only: DataFrame | None = None
) -> str | None:
    """Incrementally convert exports that are new or have changed since they were last processed.

    A file without samples produces no output, but any output from an earlier version of it is
    truncated to the header.

    If `only`, a DataFrame of `relative_path`, is given, other files are deferred to a later run.
    Returns the run ID, or None if there is nothing new. A retry reuses the failed run's ID.
    """
    log = get_conversion_log(spark, target)
    pending = _list_exports(spark, source, target)
    if log.runs(AUDIT_TABLE):
        pending = pending.without(
            _read_active_files(spark, target).select(*folders.FILE_VERSION_COLUMNS)
        )
    if only is not None:
        pending = pending.only(only)
    if pending.entries.isEmpty():
        return None
    run_id = _get_next_run_id(log)
    _convert_exports(pending, target, run_id, write_empty=False)
    return run_id


@scratch_scope()
def withdraw_missing_exports(
    spark: SparkSession, source: str, target: str
) -> str | None:
    """Truncate outputs to their header when the corresponding export is no longer in `source`.

    These exports are marked `withdrawn` and are converted again if they reappear. No files are
    deleted. Returns the run ID, or None if no export is missing.
    """
    log = get_conversion_log(spark, target)
    source_files = _list_exports(spark, source, target).entries
    missing = materialize(
        _read_active_files(spark, target).join(source_files, "relative_path", "anti")
    )
    if missing.isEmpty():
        return None
    empty_series = missing.limit(0).select(
        "relative_path",
        *[F.lit(None).cast(dtype).alias(name) for name, dtype in _SERIES_TYPES.items()],
    )
    outputs = materialize(
        missing.filter(file_exists(spark, target, F.col("relative_path")))
    )
    write_csv_per_file(empty_series, outputs, "time_index", target)

    run_id = _get_next_run_id(log)
    zero = F.lit(0).cast("bigint")
    status_columns = {"status": F.lit(_WITHDRAWN), "row_count": zero, "reps": zero}
    log.write(
        AUDIT_TABLE,
        missing.withColumns({**status_columns, "recorded_at": F.now()}),
        run_id,
    )
    return run_id


def read_latest_file_status(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest audit record for each export, superseding those of earlier versions."""
    audit_df = get_conversion_log(spark, target).read_or_empty(
        AUDIT_TABLE, _AUDIT_SCHEMA
    )
    latest = first_per_key(audit_df, ["relative_path"], [-F.unix_micros("recorded_at")])
    return latest.select(*audit_df.columns)


def build_series_by_path(files: DataFrame) -> DataFrame:
    """Return the continuous series of `files`, keyed by `relative_path` instead of `file_id`."""
    by_path = files.select(F.col("relative_path").alias("file_id"), "csv_text")
    return build_continuous_series(by_path).withColumnRenamed(
        "file_id", "relative_path"
    )


def _read_active_files(spark: SparkSession, target: str) -> DataFrame:
    return read_latest_file_status(spark, target).filter(F.col("status") != _WITHDRAWN)


def _get_next_run_id(log: FormStore) -> str:
    return f"{_RUN_PREFIX}{len(log.runs(AUDIT_TABLE)) + 1:06d}"


def _list_exports(spark: SparkSession, source: str, target: str) -> folders.Listing:
    filesystem.validate_target_outside_source(spark, source, target)
    filesystem.validate_target_outside_source(spark, target, source)
    return folders.list_folder(spark, source)


def _convert_exports(
    exports: folders.Listing, target: str, run_id: str, *, write_empty: bool
) -> None:
    """Write the series, then quarantine rejected files and write the audit records."""
    num_partitions = exports.task_count()
    files = folders.to_csv_documents(exports.read(num_partitions))
    # Spark loses the partitioning on read. Shuffle the raw text, which is smaller than its samples.
    series = materialize(
        build_series_by_path(files.repartition(num_partitions, "relative_path"))
    )
    audit_df = materialize(
        build_conversion_log(files, series.withColumn("file_id", folders.file_id()))
    )
    spark = files.sparkSession
    has_samples = F.col("row_count") > 0
    is_stale = file_exists(spark, target, F.when(~has_samples, F.col("relative_path")))
    outputs = (
        audit_df
        if write_empty
        else materialize(audit_df.filter(has_samples | is_stale))
    )
    write_csv_per_file(series, outputs, "time_index", target)

    rejected = audit_df.filter(F.col("status") == "rejected").select(
        "file_id",
        "file_name",
        "relative_path",
        F.lit(f"missing column: {SAMPLE_HEADER}").alias(PROBLEM_COLUMN),
    )
    log = get_conversion_log(spark, target)
    log.quarantine("encoder files", rejected, run_id)
    log.write(AUDIT_TABLE, audit_df.withColumn("recorded_at", F.now()), run_id)


def read_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of converted series into one DataFrame, keyed by each export's `file_id`."""
    listing = folders.list_folder(spark, folder)
    outputs = listing.entries.filter(~F.col("relative_path").startswith(f"{_LOG_DIR}/"))
    files = folders.to_csv_documents(replace(listing, entries=outputs).read())[
        ["file_id", "csv_text"]
    ]
    typed_columns = [
        missing_as_null(F.get("cells", position)).cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(_SERIES_TYPES.items())
    ]
    return (
        parse_csv_rows(files)
        .filter(F.col("row_seq") > 0)
        .select("file_id", *typed_columns)
    )
