"""Scratch storage in the cluster's shared folder, so that jobs survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pulsefold import filesystem
from pulsefold.session import configured

_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")

# Spark otherwise keeps a finished query's shuffle files until garbage collection cleans them up.
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Concurrent writers let a task write a few partitions without sorting by the partition column.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsefold-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/pulsefold-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when its scope or the application ends."""
    temp_dir = filesystem.TemporaryDirectory(spark, new_folder_path(spark, label))
    _register_scope_cleanup(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. Long-running jobs need this.

    DataFrames built inside the context cannot be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream steps also
    get column pruning and accurate size statistics. Adaptive query execution can split a skewed key
    in a join with the table, which it cannot do in a join with an aggregation on that key.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "step"))


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Materialize `rows` partitioned by `column`, so that filters on it get partition pruning.

    The column should have low cardinality and no empty strings, which would be read back as null.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    with configured(spark, _CONCURRENT_WRITERS_CONF):
        rows.write.partitionBy(column).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `steps`, then delete its intermediate scratch and shuffle files."""
    folder = create_scratch_folder(spark, "step")
    with scratch_scope(), configured(spark, _EAGER_SHUFFLE_CLEANUP_CONF):
        return _store(steps(), folder)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`. Unlike `materialize`, this preserves row order."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    checkpoint = filesystem.TemporaryCheckpoint(rows)
    _register_scope_cleanup(checkpoint)
    return checkpoint.rows


def _register_scope_cleanup(folder: filesystem.TemporaryDirectory) -> None:
    if (scope := _scratch_scope.get(None)) is not None:
        scope.callback(folder.remove)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
