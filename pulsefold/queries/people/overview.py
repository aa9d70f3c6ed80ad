"""Per-person queries that combine rides, blood results and appointments."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.concurrency import run_concurrently
from pulsefold.jobs.reconciliation import (
    build_booking_audit,
    build_lab_audit,
    reconcile,
    build_ride_audit,
)
from pulsefold.plans import association, names, overview
from pulsefold.plans.labs.amendments import merge_amended_results
from pulsefold.plans.labs.patients import get_roster_users
from pulsefold.plans.rides.power import score_trials
from pulsefold.plans.rides.trials import trial_daily_summary
from pulsefold.queries.defaults import DEFAULT_RUN_ID, get_output_store
from pulsefold.queries.inputs import Inputs
from pulsefold.workspace import scratch_scope


def athlete_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person summarising weight, time trials, blood results and appointments."""
    inputs = Inputs(spark, data_dir)
    daily_trials = trial_daily_summary(inputs["trackpoints"], inputs.weights)
    return overview.athlete_profile(
        inputs["people"],
        inputs.weights,
        daily_trials,
        inputs.days_tested,
        inputs.calendar,
    )


def lab_doctor_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether people with a low or high blood result saw a doctor within four weeks."""
    inputs = Inputs(spark, data_dir)
    return overview.check_doctor_followup(inputs.days_tested, inputs.calendar)


def blood_power_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each blood marker's association with time-trial W/kg near the test date."""
    inputs = Inputs(spark, data_dir)
    return association.blood_power_association(
        merge_amended_results(inputs["lab_panels"]),
        get_roster_users(inputs["lab_roster"], inputs["people"]),
        score_trials(inputs["trackpoints"]),
        inputs.weights,
    )


@scratch_scope()
def upload_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how many records would be published from each raw ride, workbook and feed file."""
    inputs = Inputs(spark, data_dir)
    audits = run_concurrently(
        spark,
        lambda: build_ride_audit(inputs["ride_files"], inputs.weights),
        lambda: build_lab_audit(
            inputs["lab_workbooks"], inputs.patients, inputs["lab_ranges"]
        ),
        lambda: build_booking_audit(inputs["booking_files"], inputs.directory),
    )
    return reconcile(get_output_store(spark, out_dir), audits, DEFAULT_RUN_ID)


def name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names that are unmatched or match multiple people in the jobs' joins."""
    inputs = Inputs(spark, data_dir)
    return names.name_match_audit(
        inputs["booking_slots"],
        inputs["lab_roster"],
        inputs["trackpoints"],
        inputs["people"],
        inputs.weights,
    )


def surname_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for booked surnames that are unmatched because of a typo."""
    inputs = Inputs(spark, data_dir)
    return names.suggest_surnames(inputs["booking_slots"], inputs["people"])
