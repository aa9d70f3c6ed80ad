"""Identify lab patients by joining the lab roster to people and cycle survey responses."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import age_at, format_dmy, parse_dmy, utc_day
from pulsefold.functions.text import full_name_key, name_key
from pulsefold.plans.labs.values import drop_missing_reg_no
from pulsefold.plans.people import LAB_WINDOW, build_surname_lookup

# Columns that distinguish patients who share a lab number.
PATIENT_COLUMNS = [
    "first_name",
    "last_name",
    "sex",
    "user_id",
    "date_of_birth",
    "contraception",
    "cycle_start",
]


def recode_sex(code_col: str) -> Column:
    """Map the roster's sex code: exactly `M` to `male`, any other non-null value to `female`."""
    return F.when(F.col(code_col) == "M", "male").when(
        F.col(code_col).isNotNull(), "female"
    )


def get_roster_sexes(roster: DataFrame) -> DataFrame:
    """Return the distinct `reg_no` and `sex` pairs on the roster."""
    return roster.select(
        F.col("lab_id").alias("reg_no"), recode_sex("sex").alias("sex")
    ).distinct()


def match_roster_to_people(
    roster: DataFrame, people: DataFrame, window: tuple[dt.date, dt.date] = LAB_WINDOW
) -> DataFrame:
    """Left join roster entries to people by surname, adding each match's `user_id` and birth date."""
    surname_lookup = build_surname_lookup(people, window)
    return (
        _get_roster_entries(roster)
        .join(surname_lookup, "surname_key", "left")
        .drop("surname_key")
    )


def get_roster_users(roster: DataFrame, people: DataFrame) -> DataFrame:
    """Return the distinct `reg_no`, `sex` and `user_id` from `match_roster_to_people`."""
    return (
        match_roster_to_people(roster, people)
        .select("reg_no", "sex", "user_id")
        .distinct()
    )


def get_roster_cycles(roster: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the distinct `reg_no`, `sex` and `cycle_start` from matching survey responses."""
    responses = (
        _parse_survey_answers(surveys)
        .dropna(subset=["cycle_start"])
        .drop("contraception")
        .distinct()
    )
    joined = _get_roster_entries(roster).join(responses, "full_name_key")
    return joined.select("reg_no", "sex", "cycle_start").distinct()


def build_lab_patients(
    roster: DataFrame,
    people: DataFrame,
    surveys: DataFrame,
    window: tuple[dt.date, dt.date] = LAB_WINDOW,
) -> DataFrame:
    """Return distinct patients per `reg_no`, one row per matching person and survey response."""
    responses = _parse_survey_answers(surveys).distinct()
    joined = match_roster_to_people(roster, people, window).join(
        responses, "full_name_key", "left"
    )
    return joined.select("reg_no", *PATIENT_COLUMNS).distinct()


def with_patients(samples: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join patients on `reg_no` and derive the test date, age and cycle day from `test_day`."""
    derived_columns = {
        "test_date": format_dmy("test_day"),
        "age": age_at("test_day", "date_of_birth"),
        "day_of_cycle": F.datediff("test_day", "cycle_start"),
    }
    return samples.join(patients, "reg_no", "left").withColumns(derived_columns)


def prepare_panels(panels: DataFrame) -> DataFrame:
    """Drop panels without a lab number and add `test_day`, the UTC date of receipt."""
    return drop_missing_reg_no(panels).withColumn(
        "test_day", utc_day("date_time_received")
    )


def enrich_panels(panels: DataFrame, patients: DataFrame) -> DataFrame:
    """Add roster details, user ID, age and cycle survey responses to each panel."""
    return with_patients(prepare_panels(panels), patients).select(
        "panel_id",
        "reg_no",
        "first_name",
        "last_name",
        "sex",
        "user_id",
        "date_of_birth",
        "test_day",
        "age",
        "contraception",
        "cycle_start",
        "day_of_cycle",
    )


def _get_roster_entries(roster: DataFrame) -> DataFrame:
    entries = roster.select(
        F.col("lab_id").alias("reg_no"),
        "first_name",
        "last_name",
        recode_sex("sex").alias("sex"),
        name_key("store_surname").alias("surname_key"),
        full_name_key("first_name", "store_surname").alias("full_name_key"),
    )
    return drop_missing_reg_no(entries).distinct()


def _parse_survey_answers(surveys: DataFrame) -> DataFrame:
    return surveys.select(
        name_key("about").alias("full_name_key"),
        "contraception",
        parse_dmy("cycle_start", "-").alias("cycle_start"),
    )
