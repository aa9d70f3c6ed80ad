"""Live views of streaming trackpoints.

Uploads can arrive weeks late, so no watermark could safely close a window or session, and a state
store would grow without bound. Instead, each micro-batch is aggregated independently, and the
stored table is the only state.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsefold.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from pulsefold.plans.rides.points import RIDE_KEYS, rider_key, filter_timed_points
from pulsefold.plans.weights import filter_eligible_weigh_ins
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.streaming.runner import for_each_batch, upsert_stream
from pulsefold.workspace import materialize

WINDOW_SECS = 30
SESSION_GAP_MINS = 30

# The function that merges partial aggregates for each column.
_POWER_AGGREGATES = {"points": F.sum, "watts_total": F.sum, "watts_points": F.sum}
_WINDOW_AGGREGATES = {
    **_POWER_AGGREGATES,
    "max_watts": F.max,
    "heart_rate_total": F.sum,
    "heart_rate_points": F.sum,
    "max_heart_rate": F.max,
}
_SESSION_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    **_POWER_AGGREGATES,
    "max_heart_rate": F.max,
}


@dataclass(frozen=True)
class TelemetryWindows:
    """Each ride's power and heart rate in 30-second tumbling windows, stored at `path`."""

    spark: SparkSession
    path: str

    def follow(self, points: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the windows from a stream of trackpoints."""
        window = F.window("point_time", f"{WINDOW_SECS} seconds")
        partials_df = _to_partial_aggregates(points).withColumn(
            "window_start", window["start"]
        )
        return upsert_stream(
            partials_df.select(*self._table.keys, *_WINDOW_AGGREGATES), self._table
        )

    def read(self) -> DataFrame:
        """Return the current aggregates for each window."""
        return self._table.read().select(
            *self._table.keys,
            "points",
            _mean_from_totals("watts"),
            "max_watts",
            _mean_from_totals("heart_rate"),
            "max_heart_rate",
        )

    @property
    def _table(self) -> KeyedTable:
        keys = [*RIDE_KEYS, "window_start"]
        epoch_day = F.unix_date(utc_day("window_start"))
        return KeyedTable(
            self.spark, self.path, keys, _WINDOW_AGGREGATES, partition_by=epoch_day
        )


@dataclass(frozen=True)
class RiderSessions:
    """Each rider's trackpoints, sessionized across files and stored at `path`.

    A gap of more than 30 minutes ends a session. A late-arriving point can merge two sessions.
    """

    spark: SparkSession
    path: str

    def follow(self, points: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the sessions from a stream of trackpoints."""
        event_time = F.col("point_time")
        partials_df = _to_partial_aggregates(points).withColumns(
            {"session_start": event_time, "session_end": event_time}
        )
        return for_each_batch(
            partials_df.select("file_name", *_SESSION_AGGREGATES), self._merge
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including those that may still be open."""
        return self._table.read().select(
            "about",
            "session_start",
            "session_end",
            "points",
            _mean_from_totals("watts"),
            "max_heart_rate",
        )

    def _merge(self, batch_df: DataFrame, write_id: str) -> None:
        if self._table.has_write(write_id):
            return
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in _SESSION_AGGREGATES.items()
        ]
        # Points in the same 30-minute window always belong to one session. Pre-aggregating them
        # leaves at most 48 rows per rider per day.
        time_bucket = F.window("session_start", f"{SESSION_GAP_MINS} minutes")
        partials_df = (
            batch_df.groupBy(rider_key().alias("about"), time_bucket)
            .agg(*agg_exprs)
            .drop("window")
        )
        partials_df = materialize(partials_df)
        existing_df = self._table.read_near(partials_df).join(
            partials_df.select("about"), "about", "semi"
        )

        duration_secs = (
            micros_between("session_start", "session_end").cast("decimal(18,0)")
            / MICROS_PER_SECOND
        )
        gap_duration = F.make_interval(mins=F.lit(SESSION_GAP_MINS), secs=duration_secs)
        sessions_df = materialize(
            existing_df.withColumn("stored_start", F.col("session_start"))
            .unionByName(partials_df, allowMissingColumns=True)
            .groupBy("about", F.session_window("session_start", gap_duration))
            .agg(
                *agg_exprs,
                F.count("*").alias("parts"),
                F.collect_list("stored_start").alias("absorbed"),
            )
            .filter(F.col("parts") > F.array_size("absorbed"))
        )
        superseded_start = F.explode(
            F.array_except("absorbed", F.array("session_start"))
        )
        self._table.upsert(
            sessions_df.select(*partials_df.columns),
            delete=sessions_df.select("about", superseded_start.alias("session_start")),
            write_id=write_id,
        )

    @property
    def _table(self) -> KeyedTable:
        keys = ["about", "session_start"]
        return KeyedTable(self.spark, self.path, keys, partition_by=F.xxhash64("about"))


@dataclass(frozen=True)
class RideDaysWithWeight:
    """Each rider's daily ride aggregates with that day's first weigh-in, stored at `path`."""

    spark: SparkSession
    path: str

    def follow(self, points: DataFrame, weigh_ins: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the ride days from both streams, in any arrival order.

        Both streams upsert into the same row per name and day, which joins them without buffering
        either side.
        """
        rides_df = _to_partial_aggregates(points).select(
            rider_key().alias("about"),
            utc_day("point_time").alias("ride_day"),
            *_POWER_AGGREGATES,
        )
        weights_df = filter_eligible_weigh_ins(weigh_ins).select(
            "about",
            F.col("weighed_on").alias("ride_day"),
            F.struct("entry_id", "user_id", "weight").alias("weigh_in"),
        )
        return upsert_stream(
            rides_df.unionByName(weights_df, allowMissingColumns=True), self._table
        )

    def read(self) -> DataFrame:
        """Return the current ride days. Weigh-in columns are null on days without a weigh-in."""
        ride_days_df = self._table.read().filter(F.col("points") > 0)
        summary_df = ride_days_df.select(
            "about", "ride_day", "points", _mean_from_totals("watts"), "weigh_in.*"
        )
        return summary_df.withColumn("watts_kg", F.try_divide("avg_watts", "weight"))

    @property
    def _table(self) -> KeyedTable:
        aggregates = {**_POWER_AGGREGATES, "weigh_in": F.min}
        epoch_day = F.unix_date("ride_day")
        return KeyedTable(
            self.spark,
            self.path,
            ["about", "ride_day"],
            aggregates,
            partition_by=epoch_day,
        )


def _to_partial_aggregates(points: DataFrame) -> DataFrame:
    """Convert each timestamped point into a single-point partial aggregate."""
    partial_cols = {"points": F.lit(1)}
    for measure in ("watts", "heart_rate"):
        partial_cols[f"{measure}_total"] = partial_cols[f"max_{measure}"] = F.col(
            measure
        )
        partial_cols[f"{measure}_points"] = F.col(measure).isNotNull().cast("int")
    return filter_timed_points(points).withColumns(partial_cols)


def _mean_from_totals(measure: str) -> Column:
    return F.try_divide(f"{measure}_total", f"{measure}_points").alias(f"avg_{measure}")
