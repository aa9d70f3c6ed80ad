"""A partitioned Parquet table that supports upserts and deletes by key.

Each write goes to a new versioned directory and is committed by writing its manifest. As a result,
a merge writes only the changed rows, an interrupted write leaves the previous version readable,
and an existing DataFrame keeps seeing the version it was read from (snapshot isolation).

    <path>/000001/_part=0/ ...
    <path>/000002-<write id>/_part=5/
    <path>/000002-<write id>/_manifest.json   the directories that currently form each partition

A merge reads and compacts only the affected partitions. Concurrent writers are not supported.
Files not referenced by the latest manifest are never read again; the retention policy removes them.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsefold import filesystem
from pulsefold.operators.joins import null_safe_join
from pulsefold.operators.ordered import first_per_key
from pulsefold.operators.tuning import SHUFFLE_PARTITIONS_CONF, broadcast_if_few_rows

# Session config for a new table's partition count. Defaults to the shuffle partition count.
TABLE_PARTITIONS_CONF = "spark.pulsefold.tablePartitions"

_DELETED, _PART = "_deleted", "_part"
_MANIFEST_FILE = "_manifest.json"


class _Manifest(NamedTuple):
    """The table schema and each partition's directories: its snapshot, then its change sets."""

    schema: dict
    partitions: list[list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per combination of `keys`, compared with null-safe equality.

    By default, a new row overwrites the existing row with the same key. If `accumulate` maps every
    non-key column to `F.sum`, `F.min` or `F.max`, rows with the same key are aggregated instead.

    `partition_by` is an integer expression derived from the keys, such as a day number, and
    defaults to their hash. Rows are assigned by its value modulo the partition count. A partition
    is compacted into a new snapshot after `compact_after` change sets.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    accumulate: Mapping[str, Callable[[str], Column]] | None = None
    partition_by: Column | None = None
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest() is not None

    def has_write(self, write_id: str) -> bool:
        """Return whether an upsert with this `write_id` has been committed."""
        committed = filesystem.glob(
            self.spark, self.path, f"*-{write_id}/{_MANIFEST_FILE}"
        )
        return any(
            name.partition("-")[2] == f"{write_id}/{_MANIFEST_FILE}"
            for name in committed
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the partitions that `near` maps to."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        partition_ids = range(len(manifest.partitions))
        if near is not None:
            partition_ids = near.agg(F.collect_set(self._part(manifest))).first()[0]
        return self._read(manifest, partition_ids)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Return `read(near=rows)` with the columns of `rows`; empty before the first commit."""
        return self.read(rows).select(*rows.columns) if self.exists() else rows.limit(0)

    def upsert(
        self,
        rows: DataFrame,
        *,
        delete: DataFrame | None = None,
        write_id: str | None = None,
    ) -> None:
        """Atomically upsert `rows` and delete the keys in `delete`, which must not be in `rows`.

        `write_id` is recorded in the same commit, so a streaming job can detect a replayed batch.
        """
        if delete is not None and self.accumulate:
            raise ValueError("An accumulating table takes no deletes")
        changes = _mark_not_deleted(self._totals(rows) if self.accumulate else rows)
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        manifest = self._commit(
            changes, self._manifest() or self._blank(changes), write_id
        )

        version_counts = enumerate(map(len, manifest.partitions))
        if to_compact := {
            part for part, count in version_counts if count > self.compact_after
        }:
            retained = [
                [] if part in to_compact else dirs
                for part, dirs in enumerate(manifest.partitions)
            ]
            self._commit(
                _mark_not_deleted(self._read(manifest, to_compact)),
                manifest._replace(partitions=retained),
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(_mark_not_deleted(rows), self._blank(_mark_not_deleted(rows)))

    def _read(self, manifest: _Manifest, partition_ids: Iterable[int]) -> DataFrame:
        partition_paths = [
            [f"{self.path}/{name}/{_PART}={part}" for name in manifest.partitions[part]]
            for part in partition_ids
        ]

        def scan(versions: slice) -> DataFrame:
            paths = [
                path
                for version_paths in partition_paths
                for path in version_paths[versions]
            ]
            reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
            return reader.parquet(*paths, recursiveFileLookup=True)

        rows = scan(slice(1))
        max_versions = max(map(len, partition_paths), default=0)
        if max_versions > 1 and self.accumulate:
            return self._totals(scan(slice(None)))
        if max_versions > 1:
            changes = scan(slice(1, None))
            changed_keys = broadcast_if_few_rows(changes.select(*self.keys))
            latest = changes if max_versions == 2 else self._latest(changes)
            rows = null_safe_join(rows, changed_keys, self.keys, "anti").unionByName(
                latest
            )
        return rows.filter(~F.col(_DELETED)).drop(_DELETED)

    def _latest(self, changes: DataFrame) -> DataFrame:
        version = F.regexp_extract(
            "_metadata.file_path", r"/([0-9]+)[^/]*/[^/]+/[^/]+$", 1
        )
        versioned = changes.withColumn("_version", version.cast("bigint"))
        return first_per_key(versioned, self.keys, [-F.col("_version")]).drop(
            "_version"
        )

    def _totals(self, rows: DataFrame) -> DataFrame:
        aggregations = [
            agg_func(name).alias(name) for name, agg_func in self.accumulate.items()
        ]
        return rows.groupBy(*self.keys).agg(*aggregations)

    def _part(self, manifest: _Manifest) -> Column:
        value = (
            F.xxhash64(*self.keys) if self.partition_by is None else self.partition_by
        )
        return F.pmod(F.coalesce(value, F.lit(0)), F.lit(len(manifest.partitions)))

    def _blank(self, rows: DataFrame) -> _Manifest:
        conf = self.spark.conf
        num_partitions = int(
            conf.get(TABLE_PARTITIONS_CONF, conf.get(SHUFFLE_PARTITIONS_CONF))
        )
        return _Manifest(rows.schema.jsonValue(), [[] for _ in range(num_partitions)])

    def _commit(
        self, rows: DataFrame, base_manifest: _Manifest, write_id: str | None = None
    ) -> _Manifest:
        version = max(map(_version, self._attempts()), default=0) + 1
        name = f"{version:06d}-{write_id}" if write_id else f"{version:06d}"
        folder = f"{self.path}/{name}"
        partitioned = rows.withColumn(_PART, self._part(base_manifest)).hint(
            "rebalance", _PART
        )
        partitioned.write.partitionBy(_PART).parquet(folder)

        written_partitions = set(filesystem.glob(self.spark, folder, f"{_PART}=*"))
        partitions = [
            [*dirs, name] if f"{_PART}={part}" in written_partitions else dirs
            for part, dirs in enumerate(base_manifest.partitions)
        ]
        new_manifest = base_manifest._replace(partitions=partitions)
        filesystem.write_text(
            self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(new_manifest._asdict())
        )
        return new_manifest

    def _attempts(self) -> list[str]:
        """List all version directories, including uncommitted ones, newest first."""
        return sorted(
            filesystem.glob(self.spark, self.path, "[0-9]*"), key=_version, reverse=True
        )

    def _manifest(self) -> _Manifest | None:
        for name in self._attempts():
            if filesystem.exists(
                self.spark, path := f"{self.path}/{name}/{_MANIFEST_FILE}"
            ):
                return _Manifest(**json.loads(filesystem.read_text(self.spark, path)))
        return None


def _mark_not_deleted(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_DELETED, F.lit(False))


def _version(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
