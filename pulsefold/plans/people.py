"""Name lookups, change history and entity resolution for personal-details records."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import parse_dmy
from pulsefold.functions.text import name_key
from pulsefold.operators.components import connected_components
from pulsefold.operators.groups import GroupPartitioner, group_aggregate
from pulsefold.operators.ordered import first_per_key

# Date ranges of the personal-details records that bookings and blood results are matched against.
APPOINTMENT_WINDOW = (dt.date(2014, 1, 1), dt.date(2030, 3, 20))
LAB_WINDOW = (dt.date(2010, 1, 1), dt.date(2040, 1, 1))

_DETAIL_COLUMNS = ["about", "first_name", "surname", "date_of_birth"]


class AmbiguousNameError(ValueError):
    """Raised when a name matches several people, who would all be assigned its health data."""


def build_surname_lookup(
    people: DataFrame, date_range: tuple[dt.date, dt.date]
) -> DataFrame:
    """Return the distinct `surname_key`, `user_id` and `date_of_birth` within `date_range`."""
    return (
        people.filter(
            F.col("surname").isNotNull() & parse_dmy("start_date").between(*date_range)
        )
        .select(
            name_key("surname").alias("surname_key"),
            "user_id",
            parse_dmy("date_of_birth", "-").alias("date_of_birth"),
        )
        .distinct()
    )


def get_bookable_people(
    people: DataFrame, date_range: tuple[dt.date, dt.date] = APPOINTMENT_WINDOW
) -> DataFrame:
    """Return the distinct `surname_key` and `user_id` that bookings are matched against."""
    return (
        build_surname_lookup(people, date_range)
        .select("surname_key", "user_id")
        .distinct()
    )


def require_unambiguous(df: DataFrame, lookup: DataFrame, key: str) -> None:
    """Raise `AmbiguousNameError` if a `key` in `df` maps to several `user_id`s in `lookup`."""
    user_counts = lookup.groupBy(key).agg(F.count_distinct("user_id").alias("people"))
    ambiguous_keys = user_counts.filter("people > 1").join(
        df.select(key).distinct(), key, "semi"
    )
    if example := ambiguous_keys.orderBy(key).first():
        raise AmbiguousNameError(f"{example[key]!r} matches {example.people} people")


def build_people_history(people: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's details, with a validity period per version.

    Only the last record entered for each day is kept, which limits a person to one row per day.
    """
    records = people.select(
        "user_id",
        "record_id",
        *_DETAIL_COLUMNS,
        parse_dmy("start_date").alias("valid_from"),
    )
    latest_per_day = first_per_key(
        records.dropna(subset=["valid_from"]),
        ["user_id", "valid_from"],
        [F.bitwise_not("record_id")],
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    details = F.struct(*_DETAIL_COLUMNS)
    flagged = latest_per_day.withColumn(
        "changed", ~details.eqNullSafe(F.lag(details).over(user_window))
    )
    versions = flagged.filter("changed").select(
        "user_id",
        F.row_number().over(user_window).alias("version_no"),
        *_DETAIL_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(user_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def identity_clusters(people: DataFrame) -> DataFrame:
    """Cluster the user ids that are connected by records with the same full name and birth date.

    Each id gets an edge only to the lowest id with that name and birth date, which yields the same
    connected components as linking all pairs.
    """
    identities = people.select(
        "user_id",
        name_key("about").alias("name"),
        parse_dmy("date_of_birth", "-").alias("born"),
    ).dropna()
    identity_partitioner = GroupPartitioner.measure(identities, ["name", "born"])
    edges = identity_partitioner.attach(
        identities, lowest=group_aggregate(F.min, "user_id")
    )
    components = connected_components(edges, "user_id", "lowest")
    members = (
        people.select("user_id")
        .distinct()
        .join(components, F.col("user_id") == F.col("node"), "left")
        .select("user_id", F.coalesce("component", "user_id").alias("cluster_id"))
    )
    cluster_partitioner = GroupPartitioner.measure(
        components.select(F.col("component").alias("cluster_id")), ["cluster_id"]
    )
    return cluster_partitioner.attach(
        members, cluster_size=group_aggregate(F.sum, F.lit(1))
    )
