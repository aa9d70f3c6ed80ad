"""Publish rides with the weight known on arrival, and hold rides whose rider has no weight yet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.jobs.time_trials import SAMPLES
from pulsefold.operators.tuning import (
    is_broadcastable,
    repartition_if_needed,
    estimate_sort_partitions,
)
from pulsefold.plans.rides.points import (
    POINT_KEYS,
    RIDE_KEYS,
    apply_per_ride,
    build_ride_catalog,
)
from pulsefold.plans.rides.release import match_earliest_weights, build_weight_intervals
from pulsefold.plans.rides.trials import TrialProtocol, build_trial_samples
from pulsefold.sinks.forms import RUN_ID, FormStore
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.workspace import materialize, scratch_scope

# Maps each run's published rides to users. Any run that appears here has stored its samples.
LEDGER_TABLE = "audit/released rides"

_LEDGER_COLUMNS = [*RIDE_KEYS, "user_id", "arrived_at", "published_at", "weight"]


@dataclass(frozen=True)
class PendingRideStore:
    """Manages the samples form in `store` and the held trackpoints of rides awaiting a weight."""

    store: FormStore

    @scratch_scope()
    def release(
        self,
        points: DataFrame,
        weigh_ins: DataFrame,
        entered_by: int,
        protocol: TrialProtocol = TrialProtocol(),
    ) -> None:
        """Publish the new and held trackpoints that have a matching weight, and hold the rest.

        Late-arriving points are appended to their held ride. Already published rides are skipped.
        A ride is deleted from the held table only after its samples are stored, so a run can be
        interrupted and retried at any point.
        """
        store = self.store
        completed_runs = self.store.runs(LEDGER_TABLE)
        held = self._held.read() if self._held.exists() else points.limit(0)
        num_partitions = (
            estimate_sort_partitions(store.spark, points.count())
            if self._held.exists()
            else None
        )
        new_points = repartition_if_needed(points, num_partitions, *POINT_KEYS).join(
            held, POINT_KEYS, "anti"
        )
        pending_points = new_points.unionByName(held)
        rides = build_ride_catalog(pending_points, arrived_at=F.max("arrived_at"))
        if completed_runs:
            rides = rides.join(store.read(LEDGER_TABLE), RIDE_KEYS, "anti")
        rides = materialize(rides)
        matched = materialize(
            match_earliest_weights(
                rides, materialize(build_weight_intervals(weigh_ins))
            )
        )

        run_id = f"release-{len(completed_runs) + 1:06d}"
        samples = build_trial_samples(
            pending_points, matched.drop("arrived_at", "published_at"), protocol
        )
        store.publish(SAMPLES, samples, run_id, entered_by)
        store.write(LEDGER_TABLE, matched.select(*_LEDGER_COLUMNS), run_id)
        unmatched = materialize(
            rides.select(*RIDE_KEYS).join(matched, RIDE_KEYS, "anti")
        )
        published = held.join(store.read(LEDGER_TABLE), RIDE_KEYS, "semi")
        self._held.upsert(
            _filter_points_by_rides(unmatched, new_points), delete=published
        )

    def outcomes(self) -> DataFrame:
        """Return each ride's `status`: published `on_arrival`, `released` later, or still `held`."""
        ledger = self.store.read(LEDGER_TABLE)
        join_keys = [RUN_ID, *RIDE_KEYS, "user_id"]
        sample_stats = (
            self.store.records(SAMPLES)
            .groupBy(*join_keys)
            .agg(F.count("*").alias("samples"), F.avg("watts_kg").alias("avg_watts_kg"))
        )
        published_on_arrival = F.col("published_at") == F.col("arrived_at")
        status = F.when(published_on_arrival, "on_arrival").otherwise("released")
        held = (
            self._held.read()
            .groupBy(*RIDE_KEYS)
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        held_defaults = {"status": F.lit("held"), "samples": F.lit(0)}
        held = held.join(ledger, RIDE_KEYS, "anti").withColumns(held_defaults)
        return (
            ledger.join(sample_stats, join_keys)
            .withColumn("status", status)
            .unionByName(held, allowMissingColumns=True)
            .select(
                *RIDE_KEYS,
                "user_id",
                "status",
                *_LEDGER_COLUMNS[3:],
                "samples",
                "avg_watts_kg",
            )
        )

    @property
    def _held(self) -> KeyedTable:
        path = f"{self.store.root}/held rides"
        return KeyedTable(
            self.store.spark, path, POINT_KEYS, partition_by=F.xxhash64(*RIDE_KEYS)
        )


def _filter_points_by_rides(rides: DataFrame, points: DataFrame) -> DataFrame:
    """Semi-join `points` to materialized `rides`, broadcasting a small `rides` to avoid a shuffle."""
    if is_broadcastable(rides):
        return points.join(F.broadcast(rides), RIDE_KEYS, "semi")
    return apply_per_ride(
        points, lambda groups, df: groups.colocate(df).join(rides, RIDE_KEYS, "semi")
    )
