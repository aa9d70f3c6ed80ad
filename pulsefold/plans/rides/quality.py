"""Data quality checks and duplicate detection for rides."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import seconds_between
from pulsefold.operators.groups import (
    GroupPartitioner,
    earlier,
    nearest,
    group_aggregate,
)
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    TEST_DURATION_SECS,
    clean_points,
    apply_per_ride,
)
from pulsefold.sources.tcx import MEASURES
from pulsefold.workspace import materialize

# An interval between consecutive timestamps that exceeds this counts as a recording gap.
GAP_THRESHOLD_SECS = 2


def ride_quality_audit(points: DataFrame) -> DataFrame:
    """Count each ride's missing values, duplicate or out-of-order timestamps and recording gaps."""
    return apply_per_ride(points, _audit_rides)


def _audit_rides(rides: GroupPartitioner, points: DataFrame) -> DataFrame:
    flagged = clean_points(points).select(
        *POINT_KEYS,
        "point_time",
        F.col("watts").isNull().alias("no_watts"),
        F.col("heart_rate").isNull().alias("no_heart_rate"),
    )
    previous_time = earlier(nearest, "point_time")
    flagged = rides.attach(flagged, ["point_seq"], previous_in_file=previous_time)
    flagged = rides.attach(
        flagged, ["point_time", "point_seq"], previous_in_time=previous_time
    )
    step_secs = seconds_between("previous_in_time", "point_time")
    duration = seconds_between(F.min("point_time"), F.max("point_time"))
    return flagged.groupBy(*RIDE_KEYS).agg(
        F.count("*").alias("points"),
        F.count_if(F.col("point_time").isNull()).alias("missing_time"),
        F.count_if("no_watts").alias("missing_watts"),
        F.count_if("no_heart_rate").alias("missing_heart_rate"),
        F.count_if(step_secs == 0).alias("repeated_times"),
        F.count_if(F.col("point_time") < F.col("previous_in_file")).alias(
            "out_of_order"
        ),
        F.count_if(step_secs > GAP_THRESHOLD_SECS).alias("gaps"),
        F.max(F.when(step_secs > 0, step_secs)).alias("longest_step_secs"),
        F.coalesce(duration >= TEST_DURATION_SECS, F.lit(False)).alias("full_length"),
    )


def duplicate_rides(points: DataFrame) -> DataFrame:
    """Find rides with the same sequence of timestamps and measures, regardless of file name.

    Each row references its group's original, chosen by lowest `upload_id`, then shortest file name.
    """
    fingerprints = materialize(_compute_ride_fingerprints(points))
    precedence = F.struct("upload_id", F.length("file_name"), "file_name")
    grouped = GroupPartitioner.measure(
        fingerprints, ["print_a", "print_b", "points"]
    ).attach(
        fingerprints,
        copies=group_aggregate(F.sum, F.lit(1)),
        original=group_aggregate(F.min, precedence),
    )
    return grouped.filter(F.col("copies") > 1).select(
        *RIDE_KEYS,
        F.col("original.upload_id").alias("original_upload_id"),
        F.col("original.file_name").alias("original_file_name"),
        (F.col("original") == precedence).alias("is_original"),
        "copies",
        "points",
    )


def _compute_ride_fingerprints(points: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each ride from the values and order of its points.

    Each point is hashed with its position and the hashes are combined with XOR, so a whole ride
    never has to be collected into a single partition.
    """
    # Encode nulls explicitly: xxhash64 skips them, so the same value in adjacent columns could
    # otherwise produce the same hash.
    hash_inputs = ["point_time", F.col("point_time").isNull()]
    hash_inputs += [F.coalesce(name, F.lit(math.nan)) for name in MEASURES]
    hash_cols = ("print_a", "print_b")
    hashed = clean_points(points).select(
        *POINT_KEYS,
        *[
            F.xxhash64(F.lit(hash_col), *hash_inputs).alias(hash_col)
            for hash_col in hash_cols
        ],
    )
    partitioner = GroupPartitioner.measure(points, RIDE_KEYS)
    indexed = partitioner.attach(
        hashed, ["point_seq"], position=earlier(F.sum, F.lit(1))
    )
    return indexed.groupBy(*RIDE_KEYS).agg(
        *[
            F.bit_xor(F.xxhash64(hash_col, "position")).alias(hash_col)
            for hash_col in hash_cols
        ],
        F.count("*").alias("points"),
    )
