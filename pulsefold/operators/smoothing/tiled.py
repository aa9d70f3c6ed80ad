"""Smooth series that are too long for one task, exactly and in O(n log n).

A neighbourhood is a fixed fraction of its series, so splitting a long series into overlapping
chunks would leave both the chunk size and the work per point unbounded. Instead, the readings
(points aggregated by time) are bucketed into the leaves of a tree whose nodes hold compressed
summaries of their ranges. A tile of points then needs only three leaves (its own and those at the
ends of its neighbourhoods), plus a few summaries per level for everything in between.

Input has non-null `series`, `time` and `value` columns. Fits are keyed by `series` and `time`.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsefold.functions.dates import micros_between
from pulsefold.functions.numbers import finite
from pulsefold.operators.groups import (
    GroupPartitioner,
    earlier,
    nearest,
    group_aggregate,
)
from pulsefold.operators.ordered import asof_join, with_quantiles
from pulsefold.operators.smoothing import kernel
from pulsefold.workspace import materialize

# A leaf holds 256 readings, and each internal node has 8 children.
_LEAF_BITS = 8
_BRANCH_BITS = 3

_SERIES_GROUPS = GroupPartitioner(["series"], split=True)
_TILE_KEYS = ["first_leaf", "own_leaf", "last_leaf"]


def direct(points: DataFrame, span: float) -> DataFrame:
    """Fit at every distinct timestamp."""
    readings = _merge_tied_points(points)
    return _fit_targets(
        readings,
        _with_neighbourhood_bounds(readings, _readings_as_targets(readings), span),
    )


def robust(points: DataFrame, span: float) -> DataFrame:
    """Fit at every timestamp, then refit with bisquare weights to downweight large residuals."""
    readings = _merge_tied_points(points)
    targets = _with_neighbourhood_bounds(readings, _readings_as_targets(readings), span)
    fits = materialize(_fit_targets(readings, targets))
    for _ in range(kernel.ROBUST_REFITS):
        residuals = _with_median_error(_SERIES_GROUPS, _compute_residuals(points, fits))
        scaled_residual = F.coalesce("error", F.lit(0)) / (
            kernel.ROBUST_CUTOFF * F.col("median_error")
        )
        weight = F.greatest(1 - scaled_residual**2, F.lit(0)) ** 2 * F.col("count")
        reweighted = (
            residuals.where(F.col("median_error") >= kernel.ROBUST_MIN_SCALE)
            .groupBy("series", "index", "x")
            .agg(
                F.sum(weight).alias("mass"),
                F.sum(weight * F.col("value")).alias("load"),
            )
        )
        current_fits = fits.withColumnRenamed("fit", "current").drop("slope")
        refits = _fit_targets(materialize(reweighted), current_fits)
        fits = materialize(
            refits.withColumn("fit", F.coalesce("fit", "current")).drop("current")
        )
    return fits


def interpolated(points: DataFrame, span: float) -> DataFrame:
    """Fit only at cell vertices and use cubic Hermite interpolation between them."""
    readings = _merge_tied_points(points)
    fits = _fit_targets(
        readings,
        _with_neighbourhood_bounds(
            readings, _compute_cell_vertices(readings, span), span
        ),
    )
    # The vertex count depends only on the span: about 65 per series for a span of 0.1.
    series_window = Window.partitionBy("series").orderBy("x")
    vertex_cols = ("x", "fit", "slope")
    cells = fits.select(
        "series",
        *[F.col(name).alias(f"left_{name}") for name in vertex_cols],
        *[
            F.lead(name).over(series_window).alias(f"right_{name}")
            for name in vertex_cols
        ],
    )
    targets_with_cells = asof_join(
        _SERIES_GROUPS,
        _readings_as_targets(readings),
        materialize(cells),
        "x",
        "left_x",
    )
    left, right = (
        [F.col(f"{side}_{name}") for name in vertex_cols] for side in ("left", "right")
    )
    return targets_with_cells.withColumn(
        "fit", kernel.hermite_interpolate(F.col("x"), left, right)
    )


def span_errors(points: DataFrame, spans: Sequence[float]) -> DataFrame:
    """Return the median leave-one-out error for each series and span."""
    readings = _merge_tied_points(points)
    targets = None
    for span in spans:
        span_targets = _with_neighbourhood_bounds(
            readings,
            _readings_as_targets(readings).withColumn("span", F.lit(span)),
            span,
        )
        targets = span_targets if targets is None else targets.unionByName(span_targets)
    predictions = _fit_targets(readings, targets, leave_out=True).withColumn(
        "spans_solved", F.count("fit").over(Window.partitionBy("series", "time"))
    )
    complete_predictions = predictions.where(F.col("spans_solved") == len(spans))
    residuals = _compute_residuals(
        points, complete_predictions.select("series", "time", "span", "fit")
    )
    return (
        _with_median_error(_SERIES_GROUPS.by("span"), residuals)
        .groupBy("series", "span")
        .agg(
            F.sum("count").alias("points"), F.max("median_error").alias("median_error")
        )
    )


def _merge_tied_points(points: DataFrame) -> DataFrame:
    """Aggregate points by time into readings, each with its index and its first point's rank."""
    aggregated = points.groupBy("series", "time").agg(
        F.count("*").alias("mass"), F.sum("value").alias("load")
    )
    indexed = _SERIES_GROUPS.attach(
        aggregated,
        ["time"],
        readings_before=earlier(F.sum, F.lit(1)),
        points_before=earlier(F.sum, "mass"),
        previous=earlier(nearest, "time"),
        size=group_aggregate(F.sum, "mass"),
        start=group_aggregate(F.min, "time"),
        end=group_aggregate(F.max, "time"),
    )
    position_cols = {"x": "time", "previous_x": "previous", "last_x": "end"}
    return materialize(
        indexed.select(
            "series",
            "time",
            "mass",
            "load",
            "size",
            F.coalesce("readings_before", F.lit(0)).alias("index"),
            (F.coalesce("points_before", F.lit(0)) + 1).alias("first_rank"),
            *[
                micros_between("start", time_col).cast("double").alias(x_col)
                for x_col, time_col in position_cols.items()
            ],
        )
    )


def _readings_as_targets(readings: DataFrame) -> DataFrame:
    return readings.select("series", "time", "index", "x")


def _lookup_by_rank(readings: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the `index` and `x` of the reading that contains the point at each `rank`."""
    rank_lookup = readings.select("series", "first_rank", "index", "x")
    return asof_join(_SERIES_GROUPS, ranks, rank_lookup, "rank", "first_rank")


def _compute_cell_vertices(readings: DataFrame, span: float) -> DataFrame:
    """Return the cell vertices: the midpoint of each split, and one just beyond each end."""

    @F.pandas_udf("array<bigint>")
    def split_ranks_udf(sizes: pd.Series) -> pd.Series:
        return sizes.map(lambda size: kernel.cell_split_ranks(size, span))

    first_readings = readings.where("x = 0")
    last_readings = readings.where("x = last_x")
    adjacent_ranks = first_readings.select(
        "series", F.explode(split_ranks_udf("size")).alias("cut")
    ).withColumn("rank", F.explode(F.array("cut", F.col("cut") + 1)))
    inner_vertices = (
        _lookup_by_rank(readings, adjacent_ranks)
        .groupBy("series", "cut")
        .agg(F.min("index").alias("index"), F.avg("x").alias("x"))
        .drop("cut")
    )
    margin = F.greatest(kernel.CELL_MARGIN * F.col("last_x"), F.lit(1))
    return (
        inner_vertices.union(
            first_readings.select("series", "index", F.col("x") - margin)
        )
        .union(last_readings.select("series", "index", F.col("x") + margin))
        .distinct()
    )


def _with_neighbourhood_bounds(
    readings: DataFrame, targets: DataFrame, span: float
) -> DataFrame:
    """Add each target's bandwidth (`reach`), own leaf, and first and last neighbourhood leaves.

    A neighbourhood is a window of consecutive points. The window starting at one reading is nearer
    than the previous window once the target passes the midpoint of the two windows' outer ends.
    """
    num_neighbours = F.least(
        "size", F.floor(F.col("size") * span + kernel.SPAN_TOLERANCE)
    )
    window_starts = readings.select(
        "series",
        "size",
        "previous_x",
        F.col("index").alias("first_index"),
        F.col("x").alias("first_x"),
        (F.col("first_rank") + F.greatest(num_neighbours, F.lit(1)) - 1).alias("rank"),
    )
    windows = _lookup_by_rank(readings, window_starts.where("rank <= size")).select(
        "series",
        "first_index",
        "first_x",
        F.col("index").alias("last_index"),
        F.col("x").alias("last_x"),
        F.coalesce((F.col("previous_x") + F.col("x")) / 2, F.lit(-math.inf)).alias(
            "best_from"
        ),
    )
    index_leaf_pairs = zip(("first_index", "index", "last_index"), _TILE_KEYS)
    return materialize(
        asof_join(_SERIES_GROUPS, targets, windows, "x", "best_from").select(
            *targets.columns,
            F.greatest(
                F.col("x") - F.col("first_x"), F.col("last_x") - F.col("x")
            ).alias("reach"),
            *[
                F.shiftright(index_col, _LEAF_BITS).alias(leaf_col)
                for index_col, leaf_col in index_leaf_pairs
            ],
        )
    )


def _build_summary_tree(readings: DataFrame, height: int) -> DataFrame:
    """Union the readings (level 0) with their compressed summaries, adding `node` and `parent`."""

    def compress_children(children: pd.DataFrame) -> pd.DataFrame:
        children = children.sort_values("x")
        x, weights = kernel.compress_readings(
            children["x"].to_numpy(), children[["mass", "load"]].to_numpy()
        )
        support = np.zeros(len(x), dtype=np.int64)
        support[len(x) // 2] = children["support"].sum()
        node = children["parent"].iat[0]
        return children.head(len(x)).assign(
            level=children["level"].iat[0] + 1,
            node=node,
            parent=node >> _BRANCH_BITS,
            x=x,
            mass=weights[:, 0],
            load=weights[:, 1],
            support=support,
        )

    tree = level = readings.select(
        "series",
        F.lit(0).alias("level"),
        F.col("index").alias("node"),
        F.shiftright("index", _LEAF_BITS).alias("parent"),
        "x",
        F.col("mass").cast("double"),
        "load",
        (F.col("mass") > 0).cast("bigint").alias("support"),
    )
    for _ in range(height):
        level = level.groupBy("series", "parent").applyInPandas(
            compress_children, level.schema
        )
        tree = tree.unionByName(level)
    return tree


def _fit_targets(
    readings: DataFrame, targets: DataFrame, leave_out: bool = False
) -> DataFrame:
    """Add `fit` and `slope` to targets that already have neighbourhood bounds."""

    def fit_tile(tile_pdf: pd.DataFrame, neighbours_pdf: pd.DataFrame) -> pd.DataFrame:
        neighbours_pdf = neighbours_pdf.sort_values("x")
        fit, slope = kernel.fit_local_quadratic(
            *(neighbours_pdf[name].to_numpy(float) for name in ("x", "mass", "load")),
            *(tile_pdf[name].to_numpy(float) for name in ("x", "reach")),
            support=neighbours_pdf["support"].to_numpy(),
            leave_out=leave_out,
        )
        return tile_pdf.assign(fit=fit, slope=slope)

    neighbours = _gather_tile_neighbours(readings, targets)
    tiles = targets.groupBy("series", *_TILE_KEYS).cogroup(
        neighbours.groupBy("series", *_TILE_KEYS)
    )
    schema = StructType([*targets.schema]).add("fit", "double").add("slope", "double")
    return tiles.applyInPandas(fit_tile, schema).withColumn("fit", finite("fit"))


def _gather_tile_neighbours(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each tile to the readings of its three leaves and summaries of the leaves in between.

    At each level, the required summaries are siblings of the three leaves or of their ancestors.
    """

    def get_ancestor(leaf_col: str, levels_up: Column) -> Column:
        return F.call_function("shiftright", F.col(leaf_col), levels_up * _BRANCH_BITS)

    max_leaf = targets.agg(F.max("last_leaf")).first()[0] or 0
    height = math.ceil(max_leaf.bit_length() / _BRANCH_BITS)
    level, node = F.col("level"), F.col("node")
    ancestors = F.array_distinct(
        F.array(*[get_ancestor(leaf_col, level) for leaf_col in _TILE_KEYS])
    )
    first_node, own_node, last_node = (
        get_ancestor(leaf_col, level - 1) for leaf_col in _TILE_KEYS
    )
    # Alias to create new attributes, so the cogroup can distinguish them from the targets' columns.
    tile_cols = [F.col(name).alias(name) for name in ("series", *_TILE_KEYS)]
    return (
        targets.select(*tile_cols)
        .distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(height))))
        .withColumn("parent", F.explode(ancestors))
        .join(_build_summary_tree(readings, height), ["series", "level", "parent"])
        .where(
            (level == 0)
            | ((node > first_node) & (node < last_node) & (node != own_node))
        )
        .select("series", *_TILE_KEYS, "x", "mass", "load", "support")
    )


def _compute_residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Return each distinct point with its `count`, fit and absolute residual (`error`)."""
    point_counts = points.groupBy("series", "time", "value").count()
    joined = point_counts.join(fits, ["series", "time"])
    return joined.withColumn("error", F.abs(F.col("value") - F.col("fit")))


def _with_median_error(
    partitioner: GroupPartitioner, residuals: DataFrame
) -> DataFrame:
    return with_quantiles(
        partitioner,
        residuals,
        "error",
        {"median_error": 0.5},
        frequency="count",
        tiebreak=["time"],
    )
