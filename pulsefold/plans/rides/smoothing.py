"""LOESS smoothing of each ride's power over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.groups import GroupPartitioner
from pulsefold.operators.smoothing import LoessSmoother
from pulsefold.plans.rides.points import POINT_KEYS, RIDE_KEYS, with_elapsed

# The fraction of a ride's points that each local fit uses.
DEFAULT_SPAN = 0.1

POWER_SMOOTHER = LoessSmoother(RIDE_KEYS, time="point_time", value="watts")


def smoothed_power(
    points: DataFrame, span: float = DEFAULT_SPAN, method: str = "direct"
) -> DataFrame:
    """Return each point's `time_secs` and `smoothed_watts`.

    See `LoessSmoother.smooth` for `method`.
    """
    power_points = points.select(*POINT_KEYS, "point_time", "watts")

    def add_time_secs(partitioner: GroupPartitioner, df: DataFrame) -> DataFrame:
        return with_elapsed(partitioner, df).select(*df.columns, "time_secs")

    smoothed = POWER_SMOOTHER.smooth(
        power_points, "smoothed_watts", span, method, prepare=add_time_secs
    )
    return smoothed.select(*POINT_KEYS, "time_secs", "smoothed_watts")


def smooth_power_robust(points: DataFrame, span: float = DEFAULT_SPAN) -> DataFrame:
    """Return each point's `robust_watts`, from a fit that is robust to spikes and dropouts."""
    power_points = points.select(*POINT_KEYS, "point_time", "watts")
    return POWER_SMOOTHER.smooth(power_points, "robust_watts", span, "robust").select(
        *POINT_KEYS, "robust_watts"
    )


def cross_validate_spans(
    points: DataFrame, span_pcts: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Compute the median leave-one-out cross-validation error for each ride and span."""
    power_points = points.select(*RIDE_KEYS, "point_time", "watts")
    errors = POWER_SMOOTHER.span_errors(power_points, [pct / 100 for pct in span_pcts])
    span_pct = F.rint(F.col("span") * 100).cast("int")
    return errors.select(
        *RIDE_KEYS, span_pct.alias("span_pct"), "points", "median_error"
    )
