"""Queries on bookings and appointments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.jobs.appointments import (
    publish_calendar,
    publish_feeds,
    read_published_extra_columns,
)
from pulsefold.jobs.ingest import ingest_feeds
from pulsefold.jobs.merges import Bookings
from pulsefold.models.demand import forecast_demand
from pulsefold.operators.ordered import first_per_key
from pulsefold.plans.appointments import calendar, feeds, reach, resolve
from pulsefold.queries.defaults import (
    DEFAULT_RUN_ID,
    DEFAULT_UPLOADER_ID,
    resolve_output_folder,
    get_output_store,
)
from pulsefold.queries.inputs import Inputs
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.workspace import materialize


def booking_file_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read booking files with differing headers into one table, quarantining invalid files."""
    valid_files = ingest_feeds(
        Inputs(spark, data_dir)["booking_files"],
        get_output_store(spark, out_dir),
        DEFAULT_RUN_ID,
    )
    return feeds.parse_file_slots(valid_files).drop("extra_fields")


def feed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feeds that are missing, early or too late for the weekly run, per site and week."""
    return feeds.check_feed_deliveries(Inputs(spark, data_dir)["booking_files"])


def appointments_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve slots from the six standard feeds to distinct appointments with person ids."""
    inputs = Inputs(spark, data_dir)
    return resolve.resolve_standard_appointments(
        inputs["booking_slots"], inputs.directory
    )


def rehab_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the rehab-planning files into distinct appointments with person ids."""
    inputs = Inputs(spark, data_dir)
    slots = feeds.parse_file_slots(feeds.filter_valid_files(inputs["booking_files"]))
    return resolve.resolve_rehab_appointments(slots, inputs.directory)


def appointments_reissue_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each feed's first version, merge the reissues, and return each booking's status."""
    files = Inputs(spark, data_dir)["booking_files"]
    bookings = Bookings(spark, resolve_output_folder(spark, out_dir))
    valid_files = feeds.extract_file_metadata(files).filter(
        F.col(PROBLEM_COLUMN).isNull()
    )
    first_versions = materialize(
        first_per_key(valid_files, feeds.FEED_WEEK_KEYS, ["arrived_at", "file_id"])
    )
    bookings.merge(feeds.chosen_files(files, first_versions))
    bookings.merge(files)
    return bookings.read()


def appointment_extra_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feeds in two batches split by site, and read back the notes and room columns."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, out_dir)
    in_first_batch = F.hash("site_id") < 0
    for site_filter in (in_first_batch, ~in_first_batch):
        files = inputs["booking_files"].filter(site_filter)
        reload_files = partial(feeds.chosen_files, files)
        publish_feeds(
            store,
            inputs["people"],
            files,
            reload_files,
            DEFAULT_RUN_ID,
            DEFAULT_UPLOADER_ID,
        )
    column_mapping = {"Notes": "notes", "Room": "room"}
    return read_published_extra_columns(store, list(column_mapping)).withColumnsRenamed(
        column_mapping
    )


def appointment_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed calendar of the standard feeds, quarantining slots with invalid times."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return publish_calendar(
        store, inputs["booking_slots"], inputs["people"], DEFAULT_RUN_ID
    )


def appointment_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments that overlap another booking for the same person."""
    return calendar.appointment_clashes(Inputs(spark, data_dir).calendar)


def practitioner_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practitioner's weekly workload and double booking."""
    return calendar.practitioner_weekly_load(Inputs(spark, data_dir).calendar)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's physiotherapy, doctor and soft-tissue visits into episodes of care."""
    return calendar.build_care_episodes(Inputs(spark, data_dir).calendar)


def patients_seen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct booked surnames for each service: weekly, over four weeks and to date."""
    return reach.estimate_distinct_surnames(Inputs(spark, data_dir)["booking_slots"])


def appointment_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's weekly sessions per service four weeks ahead."""
    return forecast_demand(Inputs(spark, data_dir)["booking_slots"])
