"""Resolve booked slots into appointments by matching surnames to user IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.text import lookup, name_key
from pulsefold.operators.joins import lookup_join
from pulsefold.plans.appointments.feeds import (
    FEEDS,
    FEED_WEEK_KEYS,
    PHYSIO_FEED,
    REHAB_FEED,
    SLOT_TIME_COLUMNS,
    STANDARD_FEEDS,
)


def has_practitioner() -> Column:
    """Check whether a slot has a practitioner. Values are not trimmed, so whitespace counts."""
    return F.col("practitioner") != ""


def is_standard_booking() -> Column:
    """Check whether a slot is booked in one of the six standard feeds."""
    return (
        F.col("feed").isin(*[feed.name for feed in STANDARD_FEEDS]) & has_practitioner()
    )


def is_rehab_booking() -> Column:
    """Check whether a slot is a dancer's rehab planning; that feed also lists other meetings."""
    is_planning = F.col("practitioner") == REHAB_FEED.practitioner_label
    return (F.col("feed") == REHAB_FEED.name) & is_planning & F.col("is_dancer")


def is_booking() -> Column:
    """Check whether a slot from any of the seven feeds qualifies as an appointment."""
    return is_standard_booking() | is_rehab_booking()


def match_surnames(slots: DataFrame, directory: DataFrame) -> DataFrame:
    """Join slots to `directory`, replacing `surname` with one row per matching `user_id`.

    `directory` is the output of `get_bookable_people`. Unmatched slots are kept with a null ID.
    """
    keyed_slots = slots.withColumn("surname_key", name_key("surname")).drop("surname")
    salt_columns = ["site_id", "practitioner", "start_date", "start_time"]
    return lookup_join(keyed_slots, directory, "surname_key", salt_columns).drop(
        "surname_key"
    )


def with_form(slots: DataFrame) -> DataFrame:
    """Add the feed's `form`, and `physio`, a copy of `practitioner` that the physio form needs."""
    form = lookup("feed", {feed.name: feed.form for feed in FEEDS})
    physio = F.when(F.col("feed") == PHYSIO_FEED.name, F.col("practitioner"))
    return slots.withColumns({"form": form, "physio": physio})


def resolve_standard_appointments(slots: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the distinct appointments in the six standard feeds, with user IDs."""
    detail_columns = ["user_id", "practitioner", *SLOT_TIME_COLUMNS, "notes"]
    matched = match_surnames(slots.filter(is_standard_booking()), directory)
    return with_form(
        matched.select(*FEED_WEEK_KEYS, *detail_columns).distinct()
    ).select(
        *FEED_WEEK_KEYS,
        "form",
        "user_id",
        "practitioner",
        "physio",
        *SLOT_TIME_COLUMNS,
        "notes"
    )


def resolve_rehab_appointments(
    file_slots: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return the distinct appointments in the rehab-planning feed, with person ids."""
    matched = with_form(
        match_surnames(file_slots.filter(is_rehab_booking()), directory)
    )
    return matched.select(
        "site_id", "week_start", "form", "user_id", "practitioner", *SLOT_TIME_COLUMNS
    ).distinct()


def resolve_file_appointments(file_slots: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the distinct appointments in all seven feeds.

    `extras` and `extra_fields` are kept for the standard feeds and are null for the rehab feed.
    """
    bookings = file_slots.filter(is_booking())
    is_standard = F.col("feed") != REHAB_FEED.name
    extra_columns = {
        name: F.when(is_standard, F.col(name)) for name in ("extras", "extra_fields")
    }
    matched = match_surnames(bookings.withColumns(extra_columns), directory)
    detail_columns = ["user_id", "practitioner", *SLOT_TIME_COLUMNS, *extra_columns]
    return with_form(matched.select(*FEED_WEEK_KEYS, *detail_columns).distinct())
