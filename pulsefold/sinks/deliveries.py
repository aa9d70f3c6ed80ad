"""Write multi-sender tables, storing each delivery (one sender's rows in a run) in its own files.

    <table>/run_id=<id>/event_month=<yyyymm>/<sender>.parquet

Overwriting a delivery never reads or rewrites another sender's data. Each file also has its own
schema: the table's fixed columns plus that delivery's extra columns. Spark's writer would need
every sender's columns in one plan, so a single very wide file could fail the whole write. Instead,
Spark partitions and sorts the rows, and each task streams its deliveries to their files.

A file is only replaced once it is fully written, so failed and retried tasks are safe.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.filesystem import resolve_filesystem, qualify_path, writing
from pulsefold.sinks.files import safe_join_path, group_consecutive_rows
from pulsefold.sinks.forms import MONTH, NO_MONTH, RUN_ID, FormStore

TABLE, SENDER = "target_table", "sender"
DELIVERY_KEYS = [TABLE, RUN_ID, SENDER]

# Sentinel month for a delivery's manifest rows, so that they sort before its data rows.
_MARKER_MONTH = NO_MONTH - 1

# Sender name of the empty placeholder file that lets readers infer the schema of an empty run.
_EMPTY_PLACEHOLDER = "no_rows"

_CELLS_AT_ONCE = 1 << 22


class TableLayout(NamedTuple):
    """The stored labels of a table's fixed columns, and whether it is partitioned by month."""

    labels: Mapping[str, str]
    by_month: bool = False


def replace_deliveries(
    store: FormStore,
    manifest: DataFrame,
    rows: DataFrame,
    layouts: Mapping[str, TableLayout],
    tasks: int,
) -> dict[str, int]:
    """Overwrite each delivery in `manifest` with its `rows`, if any. Return row counts per table.

    Both DataFrames have the `DELIVERY_KEYS` columns. A delivery may have several manifest rows, and
    each with a non-null `column` adds an extra column. It holds the `value` of the `extra_fields`
    entry with the same `header` and `nth`. Rows of month-partitioned tables also have `MONTH`.
    """
    root = qualify_path(store.spark, store.root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base_path = resolve_filesystem(root)
        row_counts = Counter()
        for (table, run_id, sender), parts in group_consecutive_rows(
            batches, *DELIVERY_KEYS
        ):
            sender_files = _SenderFiles(
                storage,
                safe_join_path(base_path, f"{table}/{RUN_ID}={run_id}"),
                sender,
                layouts[table],
            )
            row_counts[table] += sender_files.replace(parts)
        if row_counts:
            yield pa.record_batch(
                {TABLE: list(row_counts), "rows": list(row_counts.values())}
            )

    manifest_rows = manifest.withColumn(MONTH, F.lit(_MARKER_MONTH))
    combined_rows = manifest_rows.unionByName(rows, allowMissingColumns=True).fillna(
        {MONTH: NO_MONTH}
    )
    sorted_rows = combined_rows.repartition(tasks, *DELIVERY_KEYS).sortWithinPartitions(
        *DELIVERY_KEYS, MONTH, "column"
    )
    partition_counts = sorted_rows.mapInArrow(
        write_partition, f"{TABLE} string, rows bigint"
    )
    return dict(partition_counts.groupBy(TABLE).sum("rows").collect())


class _SenderFiles(NamedTuple):
    """The files of one `sender` in a run's `folder`."""

    storage: fs.FileSystem
    folder: str
    sender: str
    layout: TableLayout

    def replace(self, parts: Iterable[pa.RecordBatch]) -> int:
        """Write a delivery from its manifest and data rows, and truncate its stale files."""
        month_groups = group_consecutive_rows(parts, MONTH)
        manifest = pa.concat_batches(list(next(month_groups)[1]))
        extra_columns = manifest.filter(manifest["column"].is_valid())
        # Listing a missing directory would fail if another task created it concurrently.
        is_new_run = (
            self.storage.get_file_info(self.folder).type == fs.FileType.NotFound
        )
        stale_paths = set() if is_new_run else self._stored()
        row_count = 0
        for (month,), batches in month_groups:
            row_count += self._write(self._path(month), extra_columns, batches)
            stale_paths.discard(self._path(month))
        # The run directory may exist without any files: a failed task may have left it empty.
        placeholder_path = self._replace(sender=_EMPTY_PLACEHOLDER)._path(NO_MONTH)
        if not (
            row_count
            or stale_paths
            or self.storage.get_file_info(placeholder_path).is_file
        ):
            stale_paths.add(placeholder_path)
        for path in stale_paths:
            self._write(path, extra_columns, [])
        return row_count

    def _path(self, month: int | str) -> str:
        partition = f"{MONTH}={month}/" if self.layout.by_month else ""
        return safe_join_path(self.folder, f"{partition}{self.sender}.parquet")

    def _stored(self) -> set[str]:
        months = [NO_MONTH]
        if self.layout.by_month:
            partition_dirs = self.storage.get_file_info(fs.FileSelector(self.folder))
            months = [
                info.base_name.removeprefix(f"{MONTH}=") for info in partition_dirs
            ]
        file_infos = self.storage.get_file_info([self._path(month) for month in months])
        return {info.path for info in file_infos if info.is_file}

    def _write(
        self,
        path: str,
        extra_columns: pa.RecordBatch,
        batches: Iterable[pa.RecordBatch],
    ) -> int:
        labels, row_count = self.layout.labels, 0
        fixed_fields = [
            (label, extra_columns.schema.field(name).type)
            for name, label in labels.items()
        ]
        schema = pa.schema(
            fixed_fields
            + [(name, pa.string()) for name in extra_columns["column"].to_pylist()]
        )
        chunk_size = max(1, _CELLS_AT_ONCE // len(schema))
        chunks = (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        with (
            writing(self.storage, path) as file,
            pq.ParquetWriter(file, schema, store_schema=False) as writer,
        ):
            for rows in chunks:
                columns = [
                    *rows.select(list(labels)).columns,
                    *_pivot_extra_fields(rows, extra_columns),
                ]
                writer.write_batch(pa.record_batch(columns, schema))
                row_count += len(rows)
        return row_count


def _pivot_extra_fields(
    rows: pa.RecordBatch, extra_columns: pa.RecordBatch
) -> list[pa.Array]:
    """Pivot the `extra_fields` of `rows` into one array per entry in `extra_columns`."""
    if not len(extra_columns):
        return []
    fields = pa.RecordBatch.from_struct_array(rows["extra_fields"].flatten())
    column_indices = pc.index_in(
        _extra_field_key(fields), _extra_field_key(extra_columns)
    ).to_numpy()
    row_indices = pc.list_parent_indices(rows["extra_fields"]).to_numpy()
    field_indices = np.full(len(extra_columns) * len(rows), -1)
    field_indices[column_indices * len(rows) + row_indices] = np.arange(len(fields))
    cells = fields["value"].take(pa.array(field_indices, mask=field_indices < 0))
    return [
        cells[start : start + len(rows)] for start in range(0, len(cells), len(rows))
    ]


def _extra_field_key(fields: pa.RecordBatch) -> pa.Array:
    return pc.binary_join_element_wise(
        fields["nth"].cast(pa.string()), fields["header"], ":"
    )
