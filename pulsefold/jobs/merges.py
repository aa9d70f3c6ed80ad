"""Incrementally merge late, duplicate and corrected input into stored tables.

Each merge reads only the affected partitions and writes only the affected keys. Merges are
idempotent and safe to retry after a partial failure: a merge that updates several tables writes
them in an order that lets a retry redo the earlier writes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.concurrency import run_concurrently
from pulsefold.functions.dates import parse_dmy, utc_day
from pulsefold.functions.text import name_key
from pulsefold.operators.joins import null_safe_join
from pulsefold.plans.appointments.feeds import (
    FEED_WEEK_KEYS,
    chosen_files,
    parse_file_slots,
    filter_valid_files,
)
from pulsefold.plans.appointments.resolve import is_booking
from pulsefold.plans.labs.amendments import (
    SAMPLE_KEYS,
    has_sample_key,
    merge_amended_results,
)
from pulsefold.plans.rides.points import RIDE_KEYS
from pulsefold.plans.rides.trials import ride_days, aggregate_ride_days
from pulsefold.plans.weights import filter_eligible_weigh_ins, get_latest_weigh_ins
from pulsefold.sinks.forms import FormStore
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.sources.tables import PANEL_TESTS
from pulsefold.workspace import materialize, scratch_scope

_RIDER_DAY_KEY = ["rider", "ride_date"]
_BOOKING_KEY = [
    *FEED_WEEK_KEYS,
    "surname_key",
    "practitioner",
    "start_date",
    "start_time",
    "end_time",
]


@dataclass(frozen=True)
class _KeyedTableGroup:
    """Base class for related keyed tables stored under one folder."""

    spark: SparkSession
    folder: str

    def _table(
        self, name: str, keys: list[str], partition_by: Column | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, partition_by=partition_by
        )


class LatestWeights(_KeyedTableGroup):
    """Each person's latest plausible weight, with its source `entry_id`."""

    def read(self) -> DataFrame:
        """Return the current weights."""
        return self._weights.read()

    @scratch_scope()
    def merge(self, weigh_ins: DataFrame) -> None:
        """Upsert new weigh-ins. A late entry with an older date does not overwrite a weight."""
        incoming = materialize(
            get_latest_weigh_ins(filter_eligible_weigh_ins(weigh_ins))
        )
        existing = self._weights.read_near(incoming).join(
            incoming.select("user_id"), "user_id", "semi"
        )
        self._weights.upsert(get_latest_weigh_ins(incoming.unionByName(existing)))

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Diff the weights against an earlier `read`, adding `action` and `previous_weight`."""
        previous = snapshot.select(
            "user_id",
            F.col("entry_id").alias("previous_entry"),
            F.col("weight").alias("previous_weight"),
        )
        action = (
            F.when(F.col("previous_entry").isNull(), "inserted")
            .when(F.col("previous_entry") != F.col("entry_id"), "updated")
            .otherwise("unchanged")
        )
        current = self.read()
        return current.join(previous, "user_id", "left").select(
            *current.columns, action.alias("action"), "previous_weight"
        )

    @property
    def _weights(self) -> KeyedTable:
        return self._table("weights", ["user_id"])


class DailySummary(_KeyedTableGroup):
    """The daily time-trial summary.

    Each ride's daily totals are stored alongside it, so a merge never rereads earlier trackpoints.
    Both tables are partitioned by day. A third table, partitioned by upload, maps rides to days.
    """

    def read(self) -> DataFrame:
        """Return the current summary. `from_inbox` marks the days that include a merged ride."""
        return self._summary.read()

    def is_started(self) -> bool:
        """Return whether the summary table exists."""
        return self._summary.exists()

    def start(self, points: DataFrame, weights: DataFrame) -> None:
        """Build the summary from scratch using trackpoints and the latest weights."""
        self._ride_days.replace(
            ride_days(points).withColumn("from_inbox", F.lit(False))
        )
        daily_totals = self._ride_days.read()
        self._days_of_rides.replace(daily_totals.select(*RIDE_KEYS, *_RIDER_DAY_KEY))
        self._summary.replace(self._summarise(daily_totals, weights))

    @scratch_scope()
    def merge(self, points: DataFrame, weights: DataFrame) -> None:
        """Upsert rides, fully replacing existing ones and deleting any day left without rides."""
        incoming = materialize(ride_days(points).withColumn("from_inbox", F.lit(True)))
        rides = incoming.select(*RIDE_KEYS)
        days = incoming.select(*RIDE_KEYS, *_RIDER_DAY_KEY)
        replaced = self._days_of_rides.read(near=rides).join(rides, RIDE_KEYS, "semi")
        stale_days = materialize(
            null_safe_join(replaced, days, self._ride_days.keys, "anti")
        )

        affected_keys = days.unionByName(stale_days).select(*_RIDER_DAY_KEY).distinct()
        existing = null_safe_join(
            self._ride_days.read(near=affected_keys),
            affected_keys,
            _RIDER_DAY_KEY,
            "semi",
        )
        unchanged = existing.join(rides, RIDE_KEYS, "anti")
        new_summary = materialize(
            self._summarise(unchanged.unionByName(incoming), weights)
        )
        old_summary = null_safe_join(
            self._summary.read(near=affected_keys),
            affected_keys,
            _RIDER_DAY_KEY,
            "semi",
        )
        stale_summary = null_safe_join(
            old_summary, new_summary, self._summary.keys, "anti"
        )
        run_concurrently(
            self.spark,
            lambda: self._summary.upsert(new_summary, delete=stale_summary),
            lambda: self._ride_days.upsert(incoming, delete=stale_days),
        )
        self._days_of_rides.upsert(days, delete=stale_days)

    @staticmethod
    def _summarise(daily_totals: DataFrame, weights: DataFrame) -> DataFrame:
        return aggregate_ride_days(
            daily_totals, weights, from_inbox=F.max("from_inbox")
        )

    @property
    def _summary(self) -> KeyedTable:
        return self._table("summary", [*_RIDER_DAY_KEY, "user_id"], _ride_day_number())

    @property
    def _ride_days(self) -> KeyedTable:
        return self._table("ride_days", [*RIDE_KEYS, "ride_date"], _ride_day_number())

    @property
    def _days_of_rides(self) -> KeyedTable:
        return self._table(
            "days_of_rides", [*RIDE_KEYS, "ride_date"], F.xxhash64("upload_id")
        )


class Bookings(_KeyedTableGroup):
    """Every booking seen in any version of a weekly feed, with its current status."""

    def read(self) -> DataFrame:
        """Return the bookings, with the IDs of the first and last files that contain each one.

        `status` is `cancelled` if the booking is missing from the feed's latest version, otherwise
        `kept` if it is in the first version, and otherwise `added`.
        """
        return self._bookings.read().select(
            *_BOOKING_KEY,
            "status",
            F.col("first_seen.file_id").alias("first_file_id"),
            F.col("last_seen.file_id").alias("last_file_id"),
        )

    @scratch_scope()
    def merge(self, files: DataFrame) -> None:
        """Merge booking files, which may arrive out of order. Already merged files are skipped."""
        version = F.struct("arrived_at", "file_id").alias("version")
        incoming = materialize(
            filter_valid_files(files).select("file_id", *FEED_WEEK_KEYS, version)
        )
        processed = self._files.read_near(incoming)
        unprocessed = materialize(
            incoming.join(processed.select("file_id"), "file_id", "anti")
        )
        new_files = filter_valid_files(chosen_files(files, unprocessed)).select(
            "*", version
        )

        versions = materialize(
            unprocessed.unionByName(
                processed.join(
                    unprocessed.select(*FEED_WEEK_KEYS), FEED_WEEK_KEYS, "semi"
                )
            )
            .groupBy(*FEED_WEEK_KEYS)
            .agg(
                F.min("version").alias("first_version"),
                F.max("version").alias("last_version"),
            )
        )
        self._bookings.upsert(self._restated(new_files, versions))
        self._files.upsert(unprocessed)

    def _restated(self, new_files: DataFrame, versions: DataFrame) -> DataFrame:
        """Recompute the status of all existing and new bookings for the feed weeks in `versions`."""
        version_columns = {
            "first_seen": F.col("version"),
            "last_seen": F.col("version"),
        }
        incoming = materialize(
            parse_file_slots(new_files, "version")
            .filter(is_booking())
            .withColumns({"surname_key": name_key("surname"), **version_columns})
            .select(*_BOOKING_KEY, *version_columns)
        )
        # A version without rows still cancels its week's bookings.
        affected_weeks = incoming.unionByName(
            versions.select(*FEED_WEEK_KEYS), allowMissingColumns=True
        )
        existing = self._bookings.read_near(affected_weeks).join(
            versions, FEED_WEEK_KEYS, "semi"
        )
        status = (
            F.when(F.col("last_seen") != F.col("last_version"), "cancelled")
            .when(F.col("first_seen") == F.col("first_version"), "kept")
            .otherwise("added")
        )
        return (
            incoming.unionByName(existing)
            .groupBy(*_BOOKING_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .join(versions, FEED_WEEK_KEYS)
            .select(*incoming.columns, status.alias("status"))
        )

    @property
    def _bookings(self) -> KeyedTable:
        return self._table("bookings", _BOOKING_KEY, _week_number())

    @property
    def _files(self) -> KeyedTable:
        return self._table("files", ["week_start", "file_id"], _week_number())


class CurrentResults(_KeyedTableGroup):
    """The current blood result for each sample and test, stored alongside its source reports."""

    def read(self) -> DataFrame:
        """Return the current results, with the same schema as `merge_amended_results`."""
        return self._results.read()

    @scratch_scope()
    def merge(self, panels: DataFrame, run_id: str) -> None:
        """Merge reports, which may arrive out of order, and quarantine those with no sample key."""
        reports = panels.filter(has_sample_key()).select(
            "panel_id", *SAMPLE_KEYS, "reported_at", *PANEL_TESTS
        )
        store = FormStore(self.spark, self.folder)
        samples, *_ = run_concurrently(
            self.spark,
            lambda: materialize(reports.select(*SAMPLE_KEYS).distinct()),
            lambda: store.quarantine(
                "panels", panels.filter(~has_sample_key()), run_id
            ),
            lambda: self._reports.upsert(reports),
        )
        sample_reports = self._reports.read(near=samples).join(
            samples, SAMPLE_KEYS, "semi"
        )
        self._results.upsert(merge_amended_results(sample_reports))

    @property
    def _results(self) -> KeyedTable:
        return self._table("results", [*SAMPLE_KEYS, "test"], _sample_day_number())

    @property
    def _reports(self) -> KeyedTable:
        return self._table(
            "reports", ["date_time_received", "panel_id"], _sample_day_number()
        )


def _ride_day_number() -> Column:
    return F.unix_date(parse_dmy("ride_date"))


def _week_number() -> Column:
    return F.floor(F.unix_date("week_start") / 7)


def _sample_day_number() -> Column:
    return F.unix_date(utc_day("date_time_received"))
