"""Queries on person and weight records."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.concurrency import run_concurrently
from pulsefold.jobs.merges import LatestWeights
from pulsefold.jobs.records import PEOPLE, WEIGH_INS, load_form
from pulsefold.plans import people, validation, weights
from pulsefold.queries.defaults import (
    DEFAULT_RUN_ID,
    DEFAULT_UPLOADER_ID,
    resolve_output_folder,
    get_output_store,
)
from pulsefold.sources.tables import InputTables


def latest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's most recent plausible body weight."""
    return weights.latest_weights(InputTables(spark, data_dir)["weigh_ins"])


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's daily weight with 28-day rolling statistics."""
    return weights.weight_trend(InputTables(spark, data_dir)["weigh_ins"])


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weigh-ins that pass validation but are far from the person's median weight."""
    return weights.weight_outliers(InputTables(spark, data_dir)["weigh_ins"])


def weights_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Load the weights entered before `since`, upsert the later entries, and return the changes."""
    weigh_ins = InputTables(spark, data_dir)["weigh_ins"]
    weights_table = LatestWeights(spark, resolve_output_folder(spark, out_dir))
    weights_table.merge(weigh_ins.filter(F.col("entered_at") < since))
    previous_snapshot = weights_table.read()
    weights_table.merge(weigh_ins.filter(F.col("entered_at") >= since))
    return weights_table.changes_since(previous_snapshot)


def people_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each person's name and birth date, with validity periods."""
    store = get_output_store(spark, out_dir)
    table_name = "People History"
    store.write(
        table_name,
        people.build_people_history(InputTables(spark, data_dir)["people"]),
        DEFAULT_RUN_ID,
    )
    return store.read(table_name, DEFAULT_RUN_ID)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the user ids that belong to the same person."""
    return people.identity_clusters(InputTables(spark, data_dir)["people"])


def form_store_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load people and weigh-ins into their forms, and read back the date ranges the jobs use."""
    tables = InputTables(spark, data_dir)
    store = get_output_store(spark, out_dir)
    load = partial(
        load_form, store, run_id=DEFAULT_RUN_ID, entered_by=DEFAULT_UPLOADER_ID
    )
    run_concurrently(
        spark,
        lambda: load(PEOPLE, tables["people"]),
        lambda: load(WEIGH_INS, tables["weigh_ins"]),
    )
    scans = {
        "appointment_people": store.scan(PEOPLE, *people.APPOINTMENT_WINDOW),
        "lab_people": store.scan(PEOPLE, *people.LAB_WINDOW),
        "weights": store.scan(WEIGH_INS, *weights.WEIGH_IN_DATE_RANGE),
    }
    scan_dfs = [
        scan.withColumnRenamed("entry_id", "record_id").select(
            F.lit(name).alias("scan_name"),
            "record_id",
            "user_id",
            "about",
            "event_date",
            "entered_by",
        )
        for name, scan in scans.items()
    ]
    return reduce(DataFrame.union, scan_dfs)


def form_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the person and weight records whose date is not exactly dd/mm/yyyy."""
    tables = InputTables(spark, data_dir)
    return validation.find_invalid_dates(
        {
            "people": tables["people"].select("record_id", "start_date"),
            "weigh_ins": tables["weigh_ins"].select("entry_id", "start_date"),
        }
    )
