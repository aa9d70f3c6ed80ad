"""Time trial job: load ride files from an inbox into the sample and daily summary forms."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.concurrency import run_concurrently
from pulsefold.functions.dates import format_dmy, utc_day
from pulsefold.jobs.ingest import ingest_rides
from pulsefold.operators.joins import null_safe_join
from pulsefold.plans.rides.points import RIDE_KEYS
from pulsefold.plans.rides.trials import (
    TrialProtocol,
    trial_daily_summary,
    trial_samples,
)
from pulsefold.sinks.files import move_files
from pulsefold.sinks.forms import RUN_ID, Form, FormStore
from pulsefold.sources import folders
from pulsefold.workspace import scratch_scope

SAMPLES = Form("Time Trial Raw", "ride_date", {"rider": "dancer", "ride_date": "date"})
SUMMARY = Form(
    "MAS",
    "ride_date",
    {
        **SAMPLES.labels,
        "exercise": "Exercise",
        "weight_kg": "Weight (kg)",
        "distance_m": "Distance (m)",
        "time_s": "Time (s)",
        "max_hr": "Max HR",
        "avg_hr": "Average HR",
        "avg_power_w": "Average Power (W)",
    },
)

# Records the files processed by each run. Written last, so it also marks the run as complete.
LEDGER_TABLE = "audit/published ride files"

_RUN_PREFIX = "upload-"

_DAY_SCHEMA = (
    "rider string, ride_date string, user_id bigint, exercise string, weight_kg double, "
    "distance_m double, time_s double, max_hr double, avg_hr double, avg_power_w double, "
    "samples bigint, peak_smoothed_watts double, entered_by bigint"
)


@scratch_scope()
def upload_time_trials(
    store: FormStore,
    weights: DataFrame,
    *,
    inbox: str,
    archive: str,
    entered_by: int,
    protocol: TrialProtocol = TrialProtocol(),
    only: DataFrame | None = None,
) -> str | None:
    """Publish every ride file in `inbox`, then move the files to `<archive>/<run id>`.

    `weights` holds the latest weights, and `protocol` the test duration. Returns the run ID, or
    None if the inbox is empty. IDs are derived from the number of completed runs, so a retry reuses
    the failed run's ID and overwrites its rows. Run only one upload per store at a time.

    If `only`, a DataFrame of `relative_path`, is given, all other files are left for a later run.
    """

    def publish(files: DataFrame, run_id: str) -> None:
        publish_rides(files, weights, store, run_id, entered_by, protocol)

    return process_inbox(store, inbox, archive, publish, only)


def process_inbox(
    store: FormStore,
    inbox: str,
    archive: str,
    publish: Callable[[DataFrame, str], None],
    only: DataFrame | None = None,
    is_due: Column | None = None,
) -> str | None:
    """Pass the pending files and a run ID to `publish`, record them in the ledger and archive them.

    Files that are not in `only`, or whose listing entry fails the `is_due` filter, remain pending.
    """
    filesystem.validate_target_outside_source(store.spark, inbox, archive)
    pending = folders.list_folder(store.spark, inbox)
    completed_runs = [
        run for run in store.runs(LEDGER_TABLE) if run.startswith(_RUN_PREFIX)
    ]
    if completed_runs:
        pending = _resume_archiving(store, completed_runs[-1], pending, archive)
    if only is not None:
        pending = pending.only(only)
    if is_due is not None:
        pending = replace(pending, entries=pending.entries.filter(is_due))
    if pending.entries.isEmpty():
        return None

    run_id = f"{_RUN_PREFIX}{len(completed_runs) + 1:06d}"
    files = folders.ride_files(pending.read(), run_id)
    publish(files, run_id)
    store.write(LEDGER_TABLE, files.drop("xml_text").hint("rebalance"), run_id)
    archive_rides(store, run_id, inbox, archive)
    return run_id


def publish_rides(
    files: DataFrame,
    weights: DataFrame,
    store: FormStore,
    run_id: str,
    entered_by: int,
    protocol: TrialProtocol,
) -> None:
    """Write the samples and daily summary for one run."""
    points = ingest_rides(files, store, run_id)
    ride_dates = (
        points.groupBy(*RIDE_KEYS, utc_day("point_time").alias(SAMPLES.date))
        .agg(F.count("*").alias("points"), F.min("point_seq").alias("first_point_seq"))
        .withColumn(SAMPLES.date, format_dmy(SAMPLES.date))
    )
    _, samples = run_concurrently(
        store.spark,
        lambda: store.audit_dates(SAMPLES, ride_dates, run_id),
        lambda: trial_samples(points, weights, protocol),
    )
    run_concurrently(
        store.spark,
        lambda: store.publish(SAMPLES, samples, run_id, entered_by),
        lambda: store.publish(
            SUMMARY, trial_daily_summary(points, weights), run_id, entered_by
        ),
    )


def archive_rides(store: FormStore, run_id: str, inbox: str, archive: str) -> int:
    """Archive a completed run's files, including unreadable ones, and return the number moved."""
    return move_files(store.read(LEDGER_TABLE, run_id), inbox, f"{archive}/{run_id}")


def _resume_archiving(
    store: FormStore, run_id: str, pending: folders.Listing, archive: str
) -> folders.Listing:
    """Finish any interrupted archiving of a completed run and return the files still pending.

    A new file that reuses the name of one of the run's files is not part of it and stays pending.
    """
    unarchived = pending.only(
        store.read(LEDGER_TABLE, run_id).select(*folders.FILE_VERSION_COLUMNS)
    ).entries
    if unarchived.isEmpty():
        return pending
    move_files(unarchived, pending.root, f"{archive}/{run_id}")
    return pending.without(unarchived)


def read_published_summary(store: FormStore) -> DataFrame:
    """Read the published summary, adding each row's sample count and peak smoothed power."""
    empty_df = store.spark.createDataFrame([], _DAY_SCHEMA)
    if not store.runs(LEDGER_TABLE):
        return empty_df
    join_keys = [RUN_ID, "rider", "ride_date", "user_id"]
    sample_stats = (
        store.records(SAMPLES)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("samples"),
            F.max("smoothed_watts").alias("peak_smoothed_watts"),
        )
    )
    return null_safe_join(
        store.records(SUMMARY), sample_stats, join_keys, "left"
    ).select(*empty_df.columns)
