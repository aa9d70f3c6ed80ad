"""Operators that depend on the order of the rows within a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column
from pulsefold.operators.groups import (
    GroupPartitioner,
    earlier,
    nearest,
    group_aggregate,
)
from pulsefold.workspace import checkpoint_rows


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in ascending `order_by` order.

    Partial aggregation shuffles only one candidate per key and task, however many rows a key has.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def forward_fill(
    partitioner: GroupPartitioner,
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls in each of `columns` with the last preceding non-null value in the group."""
    previous_cols = {f"_above_{name}": earlier(nearest, name) for name in columns}
    filled_cols = {
        name: F.coalesce(name, source) for name, source in zip(columns, previous_cols)
    }
    return (
        partitioner.attach(df, order_by, **previous_cols)
        .withColumns(filled_cols)
        .drop(*previous_cols)
    )


def asof_join(
    partitioner: GroupPartitioner,
    left_df: DataFrame,
    right_df: DataFrame,
    left_on: str,
    right_on: str,
) -> DataFrame:
    """Join each left row to the latest right row in its group with `right_on <= left_on`.

    Unmatched rows get nulls. `right_on` must be unique within a group. The inputs are unioned and
    scanned in order instead of range-joined, so the work is linear.
    """
    value_cols = [name for name in right_df.columns if name not in partitioner.keys]
    tagged_right_df = right_df.select(
        *partitioner.keys,
        F.col(right_on).alias("_when"),
        F.lit(False).alias("_asking"),
        F.struct(*value_cols).alias("_state"),
    )
    tagged_left_df = left_df.withColumns(
        {"_when": F.col(left_on), "_asking": F.lit(True)}
    )
    union_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    matched_df = partitioner.attach(
        union_df, ["_when", "_asking"], _answer=earlier(nearest, "_state")
    )
    return matched_df.filter("_asking").select(*left_df.columns, "_answer.*")


def with_quantiles(
    partitioner: GroupPartitioner,
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    frequency: str | None = None,
    tiebreak: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Add the exact quantiles of each group's non-null values to its rows.

    A quantile is linearly interpolated at position `probability * (n - 1)` of the sorted values.
    `frequency` names a column of frequency weights. `tiebreak` adds sort keys so that a heavily
    skewed value can also be split across partitions.
    """
    count = F.when(F.col(value_col).isNull(), 0).otherwise(
        F.col(frequency) if frequency else 1
    )
    rank_cols = {
        "_below": earlier(F.sum, count),
        "_size": group_aggregate(F.sum, count),
    }
    first_index = F.coalesce("_below", F.lit(0))
    bound_cols, quantile_cols = {}, {}
    for name, probability in probabilities.items():
        position = (F.col("_size") - 1) * probability
        for side, index in (("under", F.floor(position)), ("over", F.ceil(position))):
            value_at_index = F.when(
                (first_index <= index) & (index < first_index + count), F.col(value_col)
            )
            bound_cols[f"_{side}_{name}"] = group_aggregate(F.max, value_at_index)
        lower = F.col(f"_under_{name}")
        upper = F.col(f"_over_{name}")
        fraction = position - F.floor(position)
        interpolated = lower * (1 - fraction) + upper * fraction
        quantile_cols[name] = F.when(lower == upper, lower).otherwise(interpolated)

    def add_bounds(
        subset_partitioner: GroupPartitioner, subset_df: DataFrame
    ) -> DataFrame:
        return subset_partitioner.attach(
            subset_partitioner.attach(subset_df, [value_col, *tiebreak], **rank_cols),
            **bound_cols,
        )

    return (
        partitioner.apart(df, add_bounds)
        .withColumns(quantile_cols)
        .select(*df.columns, *probabilities)
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Sort ascending by `order_by` and add each row's global rank. Ties share a rank.

    An unpartitioned window would sort the table in a single task. This uses a distributed sort
    and offsets each range partition by the row count of the preceding partitions.
    """
    sort_keys = {f"_key_{i}": as_column(key) for i, key in enumerate(order_by)}
    sorted_df = (
        df.withColumns(sort_keys)
        .orderBy(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    tied_df = sorted_df.withColumn(
        "_row", F.min("_row").over(Window.partitionBy(*sort_keys))
    )
    # Range bounds are resampled on each evaluation, so checkpoint to keep the IDs stable.
    sorted_df = checkpoint_rows(tied_df.drop(*sort_keys))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    # There is only one offset per sort partition, regardless of table size.
    offsets_df = partition_stats_df.select(
        "_range", (preceding_count - F.col("first") + 1).alias("_offset")
    )
    rank = F.col("_row") + F.col("_offset")
    # Every partition has an offset. A left join lets Spark prune the join if the rank is unused.
    ranked_df = sorted_df.join(F.broadcast(offsets_df), "_range", "left")
    return ranked_df.select(*df.columns, rank.alias(output_col))
