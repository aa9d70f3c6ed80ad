"""Individual stages of the appointment job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions import dates
from pulsefold.plans.appointments import feeds, resolve
from pulsefold.queries.inputs import Inputs
from pulsefold.workspace import materialize


def coming_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week a run would load by default on each booking file's arrival date."""
    default_week = dates.coming_monday(dates.utc_day("arrived_at")).alias(
        "default_week"
    )
    return Inputs(spark, data_dir)["booking_files"].select(
        "file_id", "arrived_at", default_week
    )


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List booking dates that are not valid dd/mm/yyyy, with row numbers and per-file counts."""
    slots = feeds.parse_file_slots(
        feeds.filter_valid_files(Inputs(spark, data_dir)["booking_files"])
    )
    file_window = Window.partitionBy("file_id")
    validated = slots.withColumn("problem", dates.dmy_problem("start_date")).select(
        "file_id",
        "row_seq",
        "start_date",
        "problem",
        F.count("problem").over(file_window).alias("bad_rows"),
        F.count("*").over(file_window).alias("total_rows"),
    )
    return validated.dropna(subset=["problem"])


def filter_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to standard-feed slots with a non-blank practitioner."""
    return Inputs(spark, data_dir)["booking_slots"].filter(
        resolve.is_standard_booking()
    )


def filter_rehab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rehab feed to dancers' rehab-planning bookings."""
    slots = feeds.parse_file_slots(
        feeds.filter_valid_files(Inputs(spark, data_dir)["booking_files"])
    )
    return slots.filter(resolve.is_rehab_booking()).drop("extra_fields")


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each booked slot with its form, and copy physiotherapist names to a second column."""
    return resolve.with_form(filter_nonblank(spark, data_dir))


def resolve_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booked slot to every person with a matching surname, without deduplicating."""
    return resolve.match_surnames(
        filter_nonblank(spark, data_dir), Inputs(spark, data_dir).directory
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate slots after resolving surnames to person ids."""
    return resolve_surname(spark, data_dir).distinct()


def appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments from the latest file per site, feed and week, without publishing."""
    inputs = Inputs(spark, data_dir)
    files = inputs["booking_files"]
    latest_versions = materialize(
        feeds.get_latest_file_versions(feeds.extract_file_metadata(files))
    )
    slots = feeds.parse_file_slots(
        feeds.filter_valid_files(feeds.chosen_files(files, latest_versions))
    )
    return (
        resolve.resolve_file_appointments(slots, inputs.directory)
        .drop("extra_fields")
        .distinct()
    )
