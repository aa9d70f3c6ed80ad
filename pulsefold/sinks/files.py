"""Write and move individually named files from the executors.

Spark's writers choose their own file names, and commit one directory per source serially. Here each
task handles its own files. A file appears under its final name only once it is complete, and the
operations are idempotent, so failed and speculative tasks are safe.
"""

import itertools
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.filesystem import resolve_filesystem, qualify_path, writing


def write_files(chunks: DataFrame, folder: str, order_by: Sequence[str] = ()) -> int:
    """Write `content` to `relative_path` under `folder`, and return the number of files.

    Rows with the same path are chunks of one file; they are streamed, never collected in memory.
    They are grouped by path and sorted by `order_by`. Without it, they must already be consecutive.
    """
    root = qualify_path(chunks.sparkSession, folder)
    if order_by:
        chunks = chunks.repartition("relative_path").sortWithinPartitions(
            "relative_path", *order_by
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        storage, base_path = resolve_filesystem(root)
        for (name,), file_batches in group_consecutive_rows(batches, "relative_path"):
            with writing(storage, safe_join_path(base_path, name)) as file:
                for batch in file_batches:
                    file.write(_concat_binary(batch["content"]))
            yield name

    return _run_file_operation(
        chunks.select("relative_path", F.col("content").cast("binary")), write_partition
    )


def move_files(files: DataFrame, source: str, target: str) -> int:
    """Move each `relative_path` from `source` to `target`, and return the number of files moved.

    Both directories must be on the same file system. Missing source files are skipped.
    """
    source_root, target_root = (
        qualify_path(files.sparkSession, f) for f in (source, target)
    )

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        storage, source_base = resolve_filesystem(source_root)
        _, target_base = resolve_filesystem(target_root)
        for name in (
            name for batch in batches for name in batch["relative_path"].to_pylist()
        ):
            destination = safe_join_path(target_base, name)
            storage.create_dir(posixpath.dirname(destination))
            try:
                storage.move(f"{source_base}/{name}", destination)
            except FileNotFoundError:
                continue
            yield name

    return _run_file_operation(files.select("relative_path"), move_partition)


def file_exists(spark: SparkSession, folder: str, relative_path: Column) -> Column:
    """Check whether a file exists at `relative_path` under `folder`. Null paths skip the lookup."""
    root = qualify_path(spark, folder)

    @F.arrow_udf("boolean")
    def exists(names: pa.Array) -> pa.Array:
        storage, base_path = resolve_filesystem(root)
        paths = (name and safe_join_path(base_path, name) for name in names.to_pylist())
        return pa.array(
            [bool(path) and storage.get_file_info(path).is_file for path in paths]
        )

    return exists.asNondeterministic()(relative_path)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the non-null `keys`, yielding (key values, batch slices) pairs."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        starts = [index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()]
        return (
            batch[start:stop]
            for start, stop in itertools.pairwise([0, *starts, len(batch)])
        )

    key_slices = (
        rows for batch in batches if len(batch) for rows in split_by_key(batch)
    )
    return itertools.groupby(
        key_slices, lambda rows: tuple(rows[key][0].as_py() for key in keys)
    )


def safe_join_path(base_path: str, name: str) -> str:
    """Join `name` to `base_path`, rejecting path traversal."""
    if ".." in name.split("/"):
        raise ValueError(f"{name!r} leads out of {base_path}")
    return f"{base_path}/{name}"


def _concat_binary(chunks: pa.Array) -> bytes:
    """Concatenate binary values without creating a Python object for each."""
    list_array = pa.ListArray.from_arrays([0, len(chunks)], chunks)
    return pc.binary_join(list_array, pa.scalar(b"", chunks.type))[0].as_py()


def _run_file_operation(
    df: DataFrame, operation: Callable[[Iterator[pa.RecordBatch]], Iterator[str]]
) -> int:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"files": [sum(1 for _ in operation(batches))]})

    return (
        df.mapInArrow(process_partition, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )
