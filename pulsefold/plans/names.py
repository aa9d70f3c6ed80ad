"""Audit the name matching that every job relies on to link records to the right person."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.text import name_key
from pulsefold.operators.spelling import one_edit_candidates
from pulsefold.plans.appointments.resolve import has_practitioner
from pulsefold.plans.people import LAB_WINDOW, get_bookable_people
from pulsefold.plans.rides.points import RIDE_KEYS, rider_key


def name_match_audit(
    slots: DataFrame,
    roster: DataFrame,
    points: DataFrame,
    people: DataFrame,
    weights: DataFrame,
) -> DataFrame:
    """Return the unmatched and ambiguous names in bookings, the lab roster and rides."""
    audits = [
        _audit_name_matches(
            "booking",
            slots.filter(has_practitioner()).select(name_key("surname")),
            get_bookable_people(people),
        ),
        _audit_name_matches(
            "roster",
            roster.select(name_key("store_surname")),
            get_bookable_people(people, LAB_WINDOW),
        ),
        _audit_name_matches(
            "ride",
            points.select(*RIDE_KEYS).distinct().select(rider_key()),
            weights.select("about", "user_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def suggest_surnames(slots: DataFrame, people: DataFrame) -> DataFrame:
    """Suggest a known surname at edit distance 1 for each unmatched booking name."""
    known_surnames = (
        get_bookable_people(people)
        .select(F.col("surname_key").alias("name_key"))
        .distinct()
    )
    unmatched = (
        slots.dropna(subset=["surname"])
        .groupBy(name_key("surname").alias("name_key"))
        .agg(F.count("*").alias("slots"))
        .join(known_surnames, "name_key", "anti")
    )
    candidates = one_edit_candidates(unmatched, known_surnames, "name_key")
    return unmatched.join(candidates, "name_key", "left").fillna(0, ["candidates"])


def _audit_name_matches(
    source: str, names: DataFrame, user_lookup: DataFrame
) -> DataFrame:
    """Return the names that do not match exactly one user, aggregating both sides before the join.

    `names` has a single column. `user_lookup` holds distinct (name, user ID) pairs.
    """
    name_counts = (
        names.toDF("name_key")
        .dropna()
        .groupBy("name_key")
        .agg(F.count("*").alias("uses"))
    )
    matches = (
        user_lookup.toDF("name_key", "user_id")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("candidates"),
            F.min("user_id").alias("lowest_user_id"),
            F.max("user_id").alias("highest_user_id"),
        )
    )
    candidate_count = F.col("candidates")
    return (
        name_counts.join(matches, "name_key", "left")
        .fillna(0, ["candidates"])
        .filter(candidate_count != 1)
        .select(
            F.lit(source).alias("source"),
            "name_key",
            F.when(candidate_count == 0, "unmatched")
            .otherwise("ambiguous")
            .alias("problem"),
            "candidates",
            "uses",
            "lowest_user_id",
            "highest_user_id",
        )
    )
