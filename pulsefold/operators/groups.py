"""Skew-tolerant window aggregates for groups that are too large for a single task.

A Spark window sends each group to one task. That is the cheapest plan for small groups, but it
stalls the job when, say, a guest account holds a third of the table. `GroupPartitioner` measures
group sizes and splits skewed groups into slices, then merges partial aggregates across the slices.
All other groups use a regular window, with a partition count sized to the data. Both strategies
give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column
from pulsefold.operators.joins import null_safe_join
from pulsefold.operators.tuning import repartition_if_needed, estimate_sort_partitions
from pulsefold.workspace import materialize

# A group is split if it exceeds the average number of rows per shuffle partition. That threshold
# is floored at the minimum size worth splitting and capped by this session setting.
MAX_GROUP_ROWS_CONF = "spark.pulsefold.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 2_000_000
_MIN_ROWS_TO_SPLIT = 50_000

_SLICE_COL = "_slice"

# Hot keys are tracked by hash bucket, which keeps the list bounded however many there are. A small
# group that collides with a hot key is split unnecessarily, but its result is unchanged.
_KEY_BUCKETS = 1 << 16


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a row's whole group, or over the preceding rows in the group.

    `aggregate` must give the same result when reapplied to its own partial aggregates, as `F.sum`,
    `F.min`, `F.max` and `nearest` do. Nulls are ignored, and an empty input gives null.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    running: bool


def group_aggregate(
    aggregate: Callable[[Column], Column], value: ColumnLike
) -> WindowAggregate:
    """Aggregate `value` over all rows in the group."""
    return WindowAggregate(aggregate, as_column(value), running=False)


def earlier(
    aggregate: Callable[[Column], Column], value: ColumnLike
) -> WindowAggregate:
    """Aggregate `value` over the preceding rows in the group, excluding the current row."""
    return WindowAggregate(aggregate, as_column(value), running=True)


def nearest(value: Column) -> Column:
    """Return the last non-null value. With `earlier`, this acts as a lag that ignores nulls."""
    return F.last(value, ignorenulls=True)


# Merge a running aggregate within a slice with the value carried over from the preceding slices.
_MERGE_FUNCTIONS = {
    F.sum: lambda local, carried: F.coalesce(local + carried, local, carried),
    F.min: F.least,
    F.max: F.greatest,
    nearest: F.coalesce,
}


@dataclass(frozen=True)
class Sizes:
    """Group size statistics: the row `count` per group, the `largest` count and the `total`."""

    counts: DataFrame
    keys: Sequence[str]
    largest: int
    total: int

    @property
    def tasks(self) -> int | None:
        """The partition count from `estimate_sort_partitions` for the total number of rows."""
        return estimate_sort_partitions(self.counts.sparkSession, self.total)

    def larger_than(self, threshold: float) -> Column:
        """Return a predicate on the key columns that matches every group larger than `threshold`.

        Smaller groups may also match because of hash collisions.
        """
        bucket = F.pmod(F.hash(*self.keys), F.lit(_KEY_BUCKETS))
        hot_buckets = (
            self.counts.filter(F.col("count") > threshold)
            .agg(F.collect_set(bucket))
            .first()[0]
        )
        return bucket.isin(hot_buckets)


def compute_group_sizes(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> Sizes:
    """Compute group sizes, counting each row `fan_out` times. Only the key columns are read."""
    counts = rows.groupBy(*keys).agg((F.count("*") * fan_out).alias("count"))
    largest, total = counts.agg(F.max("count"), F.sum("count")).first()
    return Sizes(counts, keys, largest or 0, total or 0)


@dataclass(frozen=True)
class GroupPartitioner:
    """A partitioning strategy for rows grouped by `keys`.

    `split` enables slicing of groups, restricted to those matching the `only` predicate if set.
    Unsplit groups are distributed over `tasks` partitions, or as many as Spark chooses if unset.
    """

    keys: Sequence[str]
    split: bool
    only: Column | None = None
    tasks: int | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], fan_out: int = 1
    ) -> GroupPartitioner:
        """Choose a strategy from the group sizes in `rows`, allowing `fan_out` outputs per row."""
        return cls.of_size(compute_group_sizes(rows, keys, fan_out))

    @classmethod
    def of_size(cls, sizes: Sizes) -> GroupPartitioner:
        """Choose a strategy from precomputed group sizes."""
        conf = sizes.counts.sparkSession.conf
        avg_partition_rows = sizes.total / int(conf.get("spark.sql.shuffle.partitions"))
        max_group_rows = int(
            conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS))
        )
        threshold = min(max(avg_partition_rows, _MIN_ROWS_TO_SPLIT), max_group_rows)
        if sizes.largest <= threshold:
            return cls(sizes.keys, split=False, tasks=sizes.tasks)
        return cls(
            sizes.keys, split=True, only=sizes.larger_than(threshold), tasks=sizes.tasks
        )

    def by(self, *extra_keys: str) -> GroupPartitioner:
        """Add grouping keys. Subgroups are no larger, so need no measuring or repartitioning."""
        return replace(self, keys=[*self.keys, *extra_keys], tasks=None)

    def apart(
        self,
        rows: DataFrame,
        transform: Callable[[GroupPartitioner, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform` to the non-skewed and skewed groups separately and union the results.

        The non-skewed groups are then shuffled only once, however many steps `transform` has.
        """
        if self.only is None:
            return transform(self, rows)
        non_skewed = transform(
            replace(self, split=False, only=None), rows.filter(~self.only)
        )
        return non_skewed.unionByName(
            transform(GroupPartitioner(self.keys, split=True), rows.filter(self.only))
        )

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by the group keys once, so that later per-group steps need no shuffle.

        If any group must be split, `rows` is returned unchanged.
        """
        partition_args = [self.tasks] if self.tasks else []
        return rows if self.split else rows.repartition(*partition_args, *self.keys)

    def attach(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnLike] = (),
        /,
        **aggs: WindowAggregate,
    ) -> DataFrame:
        """Add one column per window aggregate in `aggs`.

        `order_by` is ascending and only required for `earlier` aggregates. It should be unique
        within a group, because tied rows are never split across slices.
        """
        if self.only is not None:
            return self.apart(
                rows,
                lambda partitioner, subset: partitioner.attach(
                    subset, order_by, **aggs
                ),
            )
        if self.split:
            return self._attach_in_slices(rows, order_by, aggs)
        return repartition_if_needed(rows, self.tasks, *self.keys).withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _build_window_spec(agg, self.keys, order_by)
                )
                for name, agg in aggs.items()
            }
        )

    def _attach_in_slices(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnLike],
        aggs: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        # Range boundaries are resampled on every evaluation, so materialize to keep slices stable.
        partitioned = (
            rows.repartitionByRange(*self.keys, *order_by) if order_by else rows
        )
        sliced = materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
        slice_keys = [*self.keys, _SLICE_COL]

        partials = sliced.groupBy(*slice_keys).agg(
            *[
                _partial_aggregate(agg, order_by).alias(name)
                for name, agg in aggs.items()
            ]
        )
        cross_slice_aggs = {
            f"_carried_{name}": replace(agg, value=F.col(name))
            for name, agg in aggs.items()
        }
        carried = GroupPartitioner(self.keys, split=False).attach(
            partials, [_SLICE_COL], **cross_slice_aggs
        )

        running_aggs = {name: agg for name, agg in aggs.items() if agg.running}
        local = GroupPartitioner(slice_keys, split=False).attach(
            sliced, order_by, **running_aggs
        )
        result_cols = {name: F.col(f"_carried_{name}") for name in aggs}
        for name, agg in running_aggs.items():
            result_cols[name] = _MERGE_FUNCTIONS[agg.aggregate](
                F.col(name), result_cols[name]
            )
        joined = null_safe_join(local, carried.drop(*aggs), slice_keys, "left")
        return joined.withColumns(result_cols).select(*rows.columns, *aggs)


def _build_window_spec(
    agg: WindowAggregate, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if not order_by and not agg.running:
        return window
    frame_end = -1 if agg.running else Window.unboundedFollowing
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)


def _partial_aggregate(agg: WindowAggregate, order_by: Sequence[ColumnLike]) -> Column:
    if agg.aggregate is nearest:
        return F.max_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order_by)))
    return agg.aggregate(agg.value)
