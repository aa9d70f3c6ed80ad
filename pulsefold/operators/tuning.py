"""Performance tuning for cases where Spark misestimates per-row cost. Results are unaffected."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Session config key and default for the target number of narrow rows per sort task.
TASK_ROWS_CONF = "spark.pulsefold.taskRows"
_DEFAULT_TASK_ROWS = 500_000

# Spark reads files in splits of 4 to 128 MB, so a table with less than this many bytes per core
# leaves at least half of the cores idle.
_SMALL_BYTES_PER_CORE = 2 << 20

# Spark's limit on shuffle partitions. An estimate above it means that the size is unknown.
_MAX_TASKS = 1 << 24

_TINY_TABLE_BYTES = 1 << 20
_FEW_ROWS = 200_000
_BROADCAST_MAX_BYTES = 16 << 20


def spread(
    rows: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores a table that is too small to be split but expensive to parse.

    Larger tables are returned unchanged, so this never shuffles more than a few megabytes per core.
    Spark cannot estimate the size of a join, so pass the join's main input as `sized_like`.
    """
    return (
        rows.repartition(_cores(rows), *keys) if _is_small(sized_like or rows) else rows
    )


def repartition_by_range(
    rows: DataFrame,
    *order_by: ColumnLike,
    sized_like: DataFrame,
    weight: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Range-partition by `order_by`, with one partition per core if the table is small.

    Otherwise the partition count scales with the row count. Each row expands to the equivalent of
    `weight` narrow rows before it is sorted, so a table of few bytes may still need many
    partitions. Passing `row_count` avoids the counting passes.
    """

    def estimate_partitions(df: DataFrame) -> int | None:
        count = df.count() if row_count is None else row_count
        return estimate_sort_partitions(rows.sparkSession, count * weight)

    if _is_small(sized_like) and not estimate_partitions(sized_like):
        return rows.repartitionByRange(_cores(rows), *order_by)
    num_partitions = estimate_partitions(rows)
    return (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )


def repartition_for_fan_out(
    rows: DataFrame, *keys: str, task_bytes: int = 16 << 20
) -> DataFrame:
    """Repartition by `keys`, or round-robin without any, before a step that multiplies the rows.

    Adaptive query execution (AQE) sizes partitions by input bytes and would coalesce them to a few.
    The partition count scales with the size of `rows`, which must be a stored table, not a join.
    """
    return rows.repartition(task_count(rows, task_bytes), *keys)


def task_count(rows: DataFrame, task_bytes: int) -> int:
    """Return the task count for about `task_bytes` of a stored table each, at least one per core."""
    num_partitions = math.ceil(_estimated_bytes(rows) / task_bytes)
    if num_partitions > _MAX_TASKS:
        return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    return max(num_partitions, _cores(rows))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for sorting `row_count` rows, or None if one per core is enough.

    AQE sizes partitions by compressed bytes, which greatly underestimates the sort memory needed
    for repetitive rows. It also never exceeds the session's shuffle partition count, which is the
    lower bound here.
    """
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(max(num_partitions, shuffle_partitions), _MAX_TASKS)


def repartition_if_needed(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, as given by `estimate_sort_partitions`.

    Without `tasks` or `keys` this is a no-op. Data already partitioned this way is not reshuffled.
    """
    return rows.repartition(tasks, *keys) if tasks and keys else rows


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Broadcast a lookup table of up to a megabyte, even if auto-broadcast is disabled.

    Intended for tables with so few join keys that a shuffle join would use only a few tasks.
    """
    return F.broadcast(rows) if _estimated_bytes(rows) <= _TINY_TABLE_BYTES else rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast, in both bytes and rows."""
    return _estimated_bytes(rows) <= _BROADCAST_MAX_BYTES and rows.count() <= _FEW_ROWS


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table if it has few rows; otherwise hint a sort-merge join.

    Spark decides by file size, but sorted keys compress so well that millions fit in a small file.
    """
    return F.broadcast(rows) if is_broadcastable(rows) else rows.hint("merge")


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    The optimizer inlines a plain column's expression into every predicate that uses it. It cannot
    do that with the output of a generator.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _is_small(rows: DataFrame) -> bool:
    return (
        not rows.isStreaming
        and _estimated_bytes(rows) < _cores(rows) * _SMALL_BYTES_PER_CORE
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
