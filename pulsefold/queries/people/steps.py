"""Individual steps for storing, parsing and filtering person and weigh-in records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions import dates, text
from pulsefold.jobs.records import PEOPLE, WEIGH_INS, load_form
from pulsefold.operators.groups import GroupPartitioner, group_aggregate
from pulsefold.plans.weights import (
    WEIGH_IN_DATE_RANGE,
    filter_eligible_weigh_ins,
    get_latest_weigh_ins,
)
from pulsefold.queries.defaults import (
    DEFAULT_RUN_ID,
    DEFAULT_UPLOADER_ID,
    get_output_store,
)
from pulsefold.queries.inputs import Inputs


def form_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the person records to their form table and read them back."""
    store = get_output_store(spark, out_dir)
    store.publish(
        PEOPLE, Inputs(spark, data_dir)["people"], DEFAULT_RUN_ID, DEFAULT_UPLOADER_ID
    )
    return store.records(PEOPLE, DEFAULT_RUN_ID)


def form_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the weigh-ins into their form table and read back those in the season's date range."""
    store = get_output_store(spark, out_dir)
    weigh_ins = Inputs(spark, data_dir)["weigh_ins"]
    load_form(
        store,
        WEIGH_INS,
        weigh_ins,
        run_id=DEFAULT_RUN_ID,
        entered_by=DEFAULT_UPLOADER_ID,
    )
    return store.scan(WEIGH_INS, *WEIGH_IN_DATE_RANGE).select(
        *weigh_ins.columns, "event_date"
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person record's start date and date of birth, both raw and parsed."""
    return Inputs(spark, data_dir)["people"].select(
        "record_id",
        "start_date",
        dates.parse_dmy("start_date").alias("dated"),
        "date_of_birth",
        dates.parse_dmy("date_of_birth", "-").alias("born"),
    )


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised join key for each person record's surname."""
    people = Inputs(spark, data_dir)["people"]
    return people.select(
        "record_id", "surname", text.name_key("surname").alias("surname_key")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two person columns used to match bookings."""
    return Inputs(spark, data_dir).directory


def filter_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the season's weigh-ins above the minimum weight, excluding force plate misreads."""
    return filter_eligible_weigh_ins(Inputs(spark, data_dir)["weigh_ins"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plausible weigh-ins from each person's latest weigh-in date."""
    partitioner = GroupPartitioner.measure(
        Inputs(spark, data_dir)["weigh_ins"], ["user_id"]
    )
    with_last_day = partitioner.attach(
        filter_plausible(spark, data_dir), last_day=group_aggregate(F.max, "weighed_on")
    )
    return with_last_day.filter(F.col("weighed_on") == F.col("last_day")).drop(
        "last_day"
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weigh-in used as each person's weight: the first entry on their latest date."""
    return get_latest_weigh_ins(filter_plausible(spark, data_dir))
