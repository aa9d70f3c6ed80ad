"""Read a folder as a DataFrame with one whole file per row.

Each file has its own header, column count and row order, and is accepted or rejected as a whole,
so Spark's line-based readers are unsuitable. The output matches the schemas of the file tables in
`pulsefold.sources.tables`, so the same query plans run on both.

Ids are parsed from `key=value` labels in the path, to distinguish files with the same name:

    site_id=4/physio_appts_2024-07-29.csv             labels as folders
    site_id=4,file_id=17@physio_appts_2024-07-29.csv  labels before a percent-encoded name

Labels are optional. An unlabelled file is identified by its path, and its modification time is
used as its arrival time.

Folders are listed and read on the executors with PyArrow. Spark's file source would skip empty
files and names that start with `_` or `.`, and would fail on names that contain a colon.
"""

import itertools
import math
import os
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsefold.filesystem import TEMP_FILE_PREFIX, resolve_filesystem, qualify_path
from pulsefold.workspace import materialize

# Columns that identify a file version, distinguishing redeliveries to the same path.
FILE_VERSION_COLUMNS = ["relative_path", "modified_at", "size"]

_ENTRY_SCHEMA = "relative_path string, modified_us bigint, size bigint"
_ENTRY_ARROW_TYPES = {
    "relative_path": pa.string(),
    "modified_us": pa.int64(),
    "size": pa.int64(),
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LABEL_PREFIX_PATTERN = r"^(?:\w+=-?[0-9]+,?)+@"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10

_NAMES_AT_ONCE = 10_000

# Maximum metadata lookups under one entry before a task defers the rest for redistribution.
_LOOKUPS_BELOW = 10_000

# (relative path, modification time, size). The last two are None until it is known to be a file.
_ListingEntry = tuple[str, int | None, int | None]


@dataclass(frozen=True)
class Listing:
    """A set of files under the folder `root`. `entries` has the `FILE_VERSION_COLUMNS`."""

    root: str
    entries: DataFrame

    def only(self, files: DataFrame) -> "Listing":
        """Keep the entries that match a row of `files` on all of its columns (semi join)."""
        return replace(
            self, entries=materialize(self.entries.join(files, files.columns, "semi"))
        )

    def without(self, files: DataFrame) -> "Listing":
        """Drop the entries that match a row of `files` on all of its columns (anti join)."""
        return replace(
            self, entries=materialize(self.entries.join(files, files.columns, "anti"))
        )

    def task_count(self) -> int:
        """Estimate the number of read tasks from the file sizes."""
        cost_bytes = (
            self.entries.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0]
            or 0
        )
        cores = self.entries.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(cost_bytes / _TASK_BYTES))

    def read(self, tasks: int | None = None) -> DataFrame:
        """Add each file's `content`, which is null if the file is missing or access is denied.

        The paths are repartitioned into `tasks` partitions before any file is opened. A query that
        does not use `content` opens no files.
        """
        root = self.root

        @F.arrow_udf("binary")
        def read_content(paths: pa.Array) -> pa.Array:
            storage, base_path = resolve_filesystem(root)
            return pa.array(
                (_read_content(storage, base_path, path) for path in paths.to_pylist()),
                "binary",
            )

        repartitioned = self.entries.repartition(
            tasks or self.task_count(), "relative_path"
        )
        # Mark the UDF nondeterministic, or the optimizer would reread a file for each filter on
        # its content.
        return repartitioned.withColumn(
            "content", read_content.asNondeterministic()("relative_path")
        )


def list_folder(spark: SparkSession, folder: str, *name_patterns: str) -> Listing:
    """Recursively list the files under `folder`, optionally filtering names by glob patterns.

    One task lists the top level of `folder`. Its entries are repartitioned across many tasks, which
    fetch file metadata and walk the subfolders. Entries in a large subfolder are repartitioned
    again to avoid skew. Entries are streamed in batches, so folder size is not limited, except that
    on an object store or HDFS PyArrow fetches each folder's listing all at once.

    Only this library's in-progress temporary files are excluded. If `folder` is itself a file, it
    is listed with an empty relative path.
    """
    root = qualify_path(spark, folder)
    patterns = name_patterns or ("*",)

    def list_top_level(
        seed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage, base_path = resolve_filesystem(root)
        is_file = storage.get_file_info(base_path).is_file
        for _ in seed_batches:
            yield from _to_record_batches(
                [("", None, None)]
                if is_file
                else _list_children(storage, base_path, "")
            )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        return _to_record_batches(_files(*resolve_filesystem(root), entries, patterns))

    pending = spark.range(1, numPartitions=1).mapInArrow(list_top_level, _ENTRY_SCHEMA)
    resolved_dfs = []
    num_pending = None
    is_pending = F.isnull("size")
    while num_pending != 0:
        repartitioned = pending.repartition(
            spark.sparkContext.defaultParallelism, "relative_path"
        )
        walked = repartitioned.mapInArrow(walk, _ENTRY_SCHEMA)
        materialized = materialize(
            walked.observe(
                observation := Observation(), F.count_if(is_pending).alias("n")
            )
        )
        resolved_dfs.append(materialized.filter(~is_pending))
        pending = materialized.filter(is_pending)
        num_pending = observation.get["n"]
    entries = reduce(DataFrame.union, resolved_dfs).select(
        "relative_path", F.timestamp_micros("modified_us").alias("modified_at"), "size"
    )
    return Listing(root, entries)


def read_folder(spark: SparkSession, folder: str, *name_patterns: str) -> DataFrame:
    """Read the files found by `list_folder`, returning `FILE_VERSION_COLUMNS` and `content`."""
    return list_folder(spark, folder, *name_patterns).read()


def stream_arrivals(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the `relative_path` of new files that Spark detects, up to `max_files` per batch."""
    root = qualify_path(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    arrivals = reader.load(root, recursiveFileLookup=True, ignoreMissingFiles=True)
    return arrivals.select(
        F.substr("path", F.lit(len(root) + 2)).alias("relative_path")
    )


def ride_files(files: DataFrame, run_id: str = "") -> DataFrame:
    """Convert files to ride documents. Unlabelled files get one upload id per run and subfolder."""
    subfolder = F.regexp_extract("relative_path", r"(?s)^(.*)/", 1)
    upload_id = F.coalesce(
        _extract_path_label("upload_id"), F.xxhash64(F.lit(run_id), subfolder)
    )
    # Keep the raw bytes so that the XML parser honours each document's declared encoding.
    return _with_file_columns(files, upload_id=upload_id, xml_text=F.col("content"))


def lab_workbooks(files: DataFrame) -> DataFrame:
    """Convert files to lab result workbooks."""
    return _with_file_columns(
        files, workbook_id=file_id("workbook_id"), xlsx_bytes=F.col("content")
    )


def to_csv_documents(files: DataFrame) -> DataFrame:
    """Convert files to CSV documents, such as encoder exports."""
    return _with_file_columns(
        files, file_id=file_id(), csv_text=_decode_utf8("content")
    )


def booking_files(files: DataFrame) -> DataFrame:
    """Convert files to booking feeds. Unlabelled files default to site 0."""
    return to_csv_documents(files).withColumn(
        "site_id", F.coalesce(_extract_path_label("site_id"), F.lit(0))
    )


def build_labelled_path(**labels: Column) -> Column:
    """Build a `relative_path` that reversibly encodes `labels` and any `file_name`."""
    pairs = [
        F.concat(F.lit(f"{label}="), value.cast("string"))
        for label, value in labels.items()
    ]
    name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    return F.concat(F.concat_ws(",", *pairs), F.lit("@"), name)


def file_id(label: str = "file_id") -> Column:
    """Return the id from `label` in `relative_path`, falling back to a hash of the path."""
    return F.coalesce(_extract_path_label(label), F.xxhash64("relative_path"))


def arrival_time() -> Column:
    """Return the time from the `arrived_us` path label, falling back to the modification time."""
    return F.coalesce(
        F.timestamp_micros(_extract_path_label("arrived_us")), "modified_at"
    )


def _list_children(
    storage: fs.FileSystem, base_path: str, path: str
) -> Iterator[_ListingEntry]:
    """Yield the direct children of the folder at the relative `path`."""
    if isinstance(storage, fs.LocalFileSystem):
        with os.scandir(_join_path(base_path, path)) as children:
            yield from (
                (posixpath.join(path, child.name), None, None) for child in children
            )
    else:
        for info in storage.get_file_info(fs.FileSelector(_join_path(base_path, path))):
            yield _entry(posixpath.join(path, info.base_name), info)


def _files(
    storage: fs.FileSystem,
    base_path: str,
    entries: Iterable[_ListingEntry],
    patterns: tuple[str, ...],
) -> Iterator[_ListingEntry]:
    """Walk `entries` recursively, yielding matching files and entries whose lookup is deferred.

    Files that no longer exist are skipped.
    """

    def visit(
        entry: _ListingEntry, lookup_counter: Iterator[int]
    ) -> Iterator[_ListingEntry]:
        path, modified_us, size = entry
        if size is None and next(lookup_counter) > _LOOKUPS_BELOW:
            yield entry
        elif size is None:
            info = storage.get_file_info(_join_path(base_path, path))
            _, modified_us, size = _entry(path, info)
            if info.type == fs.FileType.Directory and not info.base_name.startswith(
                TEMP_FILE_PREFIX
            ):
                for child in _list_children(storage, base_path, path):
                    yield from visit(child, lookup_counter)
        if size is not None and _should_include_file(
            posixpath.basename(path or base_path), patterns
        ):
            yield path, modified_us, size

    return (result for entry in entries for result in visit(entry, itertools.count()))


def _entry(path: str, info: fs.FileInfo) -> _ListingEntry:
    return (
        (path, (info.mtime_ns or 0) // 1000, info.size)
        if info.is_file
        else (path, None, None)
    )


def _to_record_batches(entries: Iterable[_ListingEntry]) -> Iterator[pa.RecordBatch]:
    remaining = iter(entries)
    while chunk := list(itertools.islice(remaining, _NAMES_AT_ONCE)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_ENTRY_ARROW_TYPES))
        )


def _join_path(base_path: str, path: str) -> str:
    return f"{base_path}/{path}" if path else base_path


def _should_include_file(name: str, patterns: tuple[str, ...]) -> bool:
    return not name.startswith(TEMP_FILE_PREFIX) and any(
        fnmatchcase(name, pattern) for pattern in patterns
    )


def _read_content(storage: fs.FileSystem, base_path: str, path: str) -> bytes | None:
    try:
        with storage.open_input_stream(_join_path(base_path, path), None) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None


def _with_file_columns(files: DataFrame, **columns: Column) -> DataFrame:
    name = F.substring_index("relative_path", "/", -1)
    decoded = _percent_decode(F.regexp_replace(name, _LABEL_PREFIX_PATTERN, ""))
    file_name = F.when(name.rlike(_LABEL_PREFIX_PATTERN), decoded).otherwise(name)
    new_columns = {"file_name": file_name, "arrived_at": arrival_time(), **columns}
    return files.withColumns(new_columns).drop("content")


def _extract_path_label(name: str) -> Column:
    digits = F.regexp_extract("relative_path", rf"(?:^|[/,]){name}=(-?[0-9]+)[/,@]", 1)
    return digits.try_cast("bigint")


def _percent_decode(text: Column) -> Column:
    # Escape plus signs first, or the URL decoder would turn them into spaces.
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _decode_utf8(content_col: str) -> Column:
    return F.make_valid_utf8(F.col(content_col).cast("string"))
