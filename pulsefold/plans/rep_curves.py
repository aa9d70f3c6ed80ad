"""Mean repetition curves, computed from time-normalized repetitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.operators.tuning import repartition_for_fan_out
from pulsefold.plans.encoder import build_continuous_series, parse_set_labels

CURVE_MEASURES = ["speed_ms", "force_n", "power_w"]

_CURVE_KEYS = ["file_id", "rep", "measure"]


def time_normalize_reps(series: DataFrame) -> DataFrame:
    """Resample each repetition to one `value` per `measure` and integer `rep_pct` of its duration.

    Rows with the same time are averaged into one reading, and values are linearly interpolated
    between readings. A measure with fewer than two readings is dropped. Each segment is exploded
    into only the percentages that it spans.
    """
    unpivoted = series.unpivot(
        ["file_id", "rep", "time_in_rep"], CURVE_MEASURES, "measure", "reading"
    )
    readings = (
        unpivoted.dropna()
        .groupBy(*_CURVE_KEYS, "time_in_rep")
        .agg(F.avg("reading").alias("reading"))
    )
    time_window = Window.partitionBy(*_CURVE_KEYS).orderBy("time_in_rep")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.min("time_in_rep").over(full_window)
    end = F.max("time_in_rep").over(full_window)
    progress = F.try_divide(F.col("time_in_rep") - start, end - start)
    normalized = readings.withColumn("at", 100 * progress)

    pct = F.col("at")
    reading = F.col("reading")
    next_pct = F.lead("at").over(time_window)
    segments = normalized.withColumns(
        {
            "slope": F.try_divide(
                F.lead("reading").over(time_window) - reading, next_pct - pct
            ),
            "first": F.ceil(pct).cast("int"),
            "last": F.coalesce(F.ceil(next_pct).cast("int") - 1, F.lit(100)),
        }
    )
    grid_pct = F.explode(F.sequence("first", "last"))
    points = segments.filter("first <= last").withColumn("rep_pct", grid_pct)
    value = reading + F.coalesce("slope", F.lit(0.0)) * (F.col("rep_pct") - pct)
    return points.select(*_CURVE_KEYS, "rep_pct", value.alias("value"))


def compute_mean_curves(files: DataFrame) -> DataFrame:
    """Average the `time_normalize_reps` output by lifter, exercise and load, across all exports.

    Each file's labels are packed into a struct with its id, to avoid a join before aggregating.
    """
    labels = parse_set_labels()
    labelled_files = files.withColumns(labels).dropna(subset=list(labels))
    keyed_files = labelled_files.select(
        F.struct("file_id", *labels).alias("file_id"), "csv_text"
    )
    normalized = time_normalize_reps(
        build_continuous_series(repartition_for_fan_out(keyed_files, "file_id"))
    )
    labelled_curves = normalized.select("file_id.*", "measure", "rep_pct", "value")
    return labelled_curves.groupBy(*labels, "measure", "rep_pct").agg(
        F.count("*").alias("reps"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd_value"),
    )
