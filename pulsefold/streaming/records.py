"""Live views of streaming weigh-ins, bookings and blood reports, backed by Spark's state store.

The state holds one entry per person, distinct appointment or alert. On a cluster, use the RocksDB
state store (`spark.sql.streaming.stateStore.providerClass`), as `session.DEFAULT_SPARK_CONF` does.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsefold.functions.dates import parse_dmy
from pulsefold.operators.joins import lookup_join
from pulsefold.plans.appointments.resolve import is_standard_booking, match_surnames
from pulsefold.plans.labs.amendments import SAMPLE_KEYS
from pulsefold.plans.labs.patients import get_roster_users
from pulsefold.plans.labs.ranges import get_limits_by_sex
from pulsefold.plans.labs.results import is_out_of_range, apply_reference_ranges
from pulsefold.plans.labs.values import drop_missing_reg_no, unpivot_tests
from pulsefold.plans.people import get_bookable_people
from pulsefold.plans.weights import filter_eligible_weigh_ins, latest_first_order
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.sources.tables import PANEL_TESTS
from pulsefold.streaming.runner import upsert_stream
from pulsefold.workspace import materialize


@dataclass(frozen=True)
class LiveWeights:
    """Each person's latest, lowest and highest plausible weight, stored at `path`."""

    spark: SparkSession
    path: str

    def follow(self, weigh_ins: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the weights from a stream of weigh-ins."""
        weigh_in_struct = F.struct("entry_id", "about", "weight", "weighed_on")
        aggregated_df = (
            filter_eligible_weigh_ins(weigh_ins)
            .groupBy("user_id")
            .agg(
                F.min_by(weigh_in_struct, F.struct(*latest_first_order())).alias(
                    "newest"
                ),
                F.min("weight").alias("lowest_weight"),
                F.max("weight").alias("highest_weight"),
            )
        )
        weights_df = aggregated_df.select(
            "user_id", "newest.*", "lowest_weight", "highest_weight"
        )
        return upsert_stream(weights_df, self._table)

    def read(self) -> DataFrame:
        """Return the current weights."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, ["user_id"])


@dataclass(frozen=True)
class AppointmentCounts:
    """Total and unmatched appointment counts per site, feed and day, stored at `path`."""

    spark: SparkSession
    path: str

    def follow(self, slots: DataFrame, people: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the counts from a stream of slots, ignoring duplicates."""
        bookable_people_df = materialize(get_bookable_people(people))
        bookings_df = slots.filter(is_standard_booking())
        dated_df = bookings_df.withColumn("booking_day", parse_dmy("start_date"))
        deduplicated_df = (
            match_surnames(dated_df.dropna(subset=["booking_day"]), bookable_people_df)
            .select(
                *self._table.keys, "practitioner", "user_id", "start_time", "end_time"
            )
            .dropDuplicates()
        )
        counts = {
            "appointments": F.lit(1),
            "unmatched": F.col("user_id").isNull().cast("int"),
        }
        return upsert_stream(deduplicated_df.withColumns(counts), self._table)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        aggregates = {"appointments": F.sum, "unmatched": F.sum}
        keys = ["site_id", "feed", "booking_day"]
        epoch_day = F.unix_date("booking_day")
        return KeyedTable(
            self.spark, self.path, keys, aggregates, partition_by=epoch_day
        )


@dataclass(frozen=True)
class LabAlerts:
    """Append-only alerts, one per out-of-range blood result and person, stored at `path`."""

    spark: SparkSession
    path: str

    def follow(
        self, panels: DataFrame, roster: DataFrame, people: DataFrame, ranges: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that appends alerts from a stream of panels.

        Resent reports are deduplicated, but an amended report may raise new alerts.
        """
        patients_df = materialize(get_roster_users(roster, people))
        samples_df = lookup_join(
            drop_missing_reg_no(panels), patients_df, "reg_no", ["panel_id"]
        )
        alerts_df = (
            apply_reference_ranges(
                unpivot_tests(samples_df, PANEL_TESTS, "result"),
                get_limits_by_sex(ranges),
            )
            .filter(is_out_of_range())
            .select(*SAMPLE_KEYS, "user_id", "test", "value_text", "units", "abnormal")
            .dropDuplicates()
        )
        return alerts_df.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.spark.read.parquet(self.path)
