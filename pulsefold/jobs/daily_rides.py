"""Run the time-trial job once per UTC day, using the weights known at the end of that day.

Multiple days are published in one batch, so a backfill costs no more than a single run. Each day's
samples are written to run `day-<date>-<upload>` and its summary to `day-<date>`. A day's files may
span several uploads, so its summary is recomputed from all of its stored samples.
"""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pulsefold.functions.dates import timestamp_from_minutes, utc_day
from pulsefold.jobs.ingest import ingest_rides
from pulsefold.jobs.time_trials import LEDGER_TABLE, SAMPLES, SUMMARY, process_inbox
from pulsefold.operators.joins import null_safe_join
from pulsefold.plans.rides.points import RIDE_KEYS, build_ride_catalog
from pulsefold.plans.rides.release import (
    select_end_of_day_weigh_ins,
    join_weights_as_of,
    build_weight_intervals,
)
from pulsefold.plans.rides.trials import (
    TrialProtocol,
    build_trial_samples,
    summarise_samples,
)
from pulsefold.sinks.forms import RUN_ID, FormStore
from pulsefold.sources import folders
from pulsefold.workspace import materialize, scratch_scope

_DAILY_RUN_ID_PATTERN = r"^day-([0-9]{4}-[0-9]{2}-[0-9]{2})"

_SUMMARY_SCHEMA = (
    "run_day date, rider string, ride_date string, user_id bigint, exercise string, "
    "weight_kg double, distance_m double, time_s double, max_hr double, avg_hr double, "
    "avg_power_w double, samples bigint, avg_watts_kg double"
)


@scratch_scope()
def upload_daily_rides(
    store: FormStore,
    weigh_ins: DataFrame,
    *,
    inbox: str,
    archive: str,
    entered_by: int,
    protocol: TrialProtocol = TrialProtocol(),
    last_day: dt.date | None = None,
    only: DataFrame | None = None,
) -> str | None:
    """Publish and archive the ride files that arrived up to `last_day` (default: yesterday).

    Later files are deferred because more weigh-ins may still arrive for their day. `weigh_ins` must
    include every entry made up to the files' arrival days; later entries have no effect. A ride
    with no matching weight on its day produces no rows. Otherwise behaves like `upload_time_trials`.
    """
    last_day = last_day or dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)

    def publish(files: DataFrame, upload_id: str) -> None:
        publish_daily_rides(files, weigh_ins, store, upload_id, entered_by, protocol)

    is_due = utc_day(folders.arrival_time()) <= last_day
    return process_inbox(store, inbox, archive, publish, only, is_due)


def publish_daily_rides(
    files: DataFrame,
    weigh_ins: DataFrame,
    store: FormStore,
    upload_id: str,
    entered_by: int,
    protocol: TrialProtocol,
) -> None:
    """Write one upload's samples to per-day runs and recompute the summaries for those days.

    Files for other days are not listed or read. A retry also clears days written only by the failed
    attempt, so a file removed between attempts leaves no stale rows. An already summarised day is
    left unchanged if the upload has no readable ride for it.
    """
    # Safe to collect: the set is bounded by the number of calendar days.
    days_metric = F.collect_set("run_day").alias("days")
    arrival_stats = Observation()
    ride_stats = Observation()
    arrivals = files.groupBy(*RIDE_KEYS).agg(
        F.max(utc_day("arrived_at")).alias("run_day")
    )
    arrivals = materialize(arrivals.observe(arrival_stats, days_metric))
    points = ingest_rides(files, store, upload_id)
    rides = build_ride_catalog(points).join(arrivals, RIDE_KEYS)
    rides = materialize(
        rides.observe(ride_stats, days_metric, F.sum("points").alias("points"))
    )

    day_by_run = {
        run: day[0]
        for run in store.runs(SAMPLES.name)
        if (day := re.match(_DAILY_RUN_ID_PATTERN, run))
    }
    retried_days = {
        day for run, day in day_by_run.items() if run == f"{day}-{upload_id}"
    }
    new_days = _get_daily_run_ids(arrival_stats) - set(store.runs(SUMMARY.name))
    day_runs = sorted(_get_daily_run_ids(ride_stats) | retried_days | new_days)
    if not day_runs:
        return
    upload_runs = [f"{day}-{upload_id}" for day in day_runs]

    run_dates = [dt.date.fromisoformat(run.removeprefix("day-")) for run in day_runs]
    daily_weigh_ins = materialize(
        select_end_of_day_weigh_ins(weigh_ins, min(run_dates), max(run_dates))
    )
    day_end = timestamp_from_minutes(F.date_add("run_day", 1), F.lit(0))
    run_id = F.concat_ws("-", F.lit("day"), "run_day", F.lit(upload_id))
    matched = join_weights_as_of(
        rides, build_weight_intervals(daily_weigh_ins), day_end
    ).withColumn(RUN_ID, run_id)
    point_count = ride_stats.get["points"] or 0
    samples = build_trial_samples(
        points, matched, protocol, also=[RUN_ID], point_count=point_count
    )
    store.publish(SAMPLES, samples, upload_runs, entered_by)

    sample_runs = sorted(
        {*upload_runs, *(run for run, day in day_by_run.items() if day in day_runs)}
    )
    stored_samples = store.records(SAMPLES, sample_runs).withColumn(
        RUN_ID, _extract_daily_run_id()
    )
    summary = summarise_samples(stored_samples, RUN_ID).hint("rebalance", RUN_ID)
    store.publish(SUMMARY, summary, day_runs, entered_by)


def read_daily_summaries(store: FormStore) -> DataFrame:
    """Read the summary for each `run_day`, with its sample count and mean watts per kilogram."""
    empty_df = store.spark.createDataFrame([], _SUMMARY_SCHEMA)
    if not store.runs(LEDGER_TABLE):
        return empty_df
    join_keys = [RUN_ID, "rider", "ride_date", "user_id"]
    samples = (
        store.records(SAMPLES)
        .withColumn(RUN_ID, _extract_daily_run_id())
        .filter(F.col(RUN_ID) != "")
    )
    sample_stats = samples.groupBy(*join_keys).agg(
        F.count("*").alias("samples"), F.avg("watts_kg").alias("avg_watts_kg")
    )
    summary = null_safe_join(store.records(SUMMARY), sample_stats, join_keys, "inner")
    run_day = F.regexp_extract(RUN_ID, _DAILY_RUN_ID_PATTERN, 1).try_cast("date")
    return summary.withColumn("run_day", run_day).select(*empty_df.columns)


def _get_daily_run_ids(observation: Observation) -> set[str]:
    """Return a `day-<date>` run ID for each date in the observed `days` metric."""
    return {f"day-{day}" for day in observation.get["days"]}


def _extract_daily_run_id() -> Column:
    """Extract the `day-<date>` prefix of the run ID, or an empty string for other jobs' runs."""
    return F.regexp_extract(RUN_ID, _DAILY_RUN_ID_PATTERN, 0)
