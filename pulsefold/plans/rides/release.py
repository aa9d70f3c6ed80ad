"""Point-in-time weight lookups that determine when a ride can first be published."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import utc_day
from pulsefold.operators.groups import GroupPartitioner, earlier, nearest
from pulsefold.operators.ordered import asof_join
from pulsefold.plans.rides.points import RIDE_KEYS
from pulsefold.plans.weights import filter_eligible_weigh_ins, latest_first_order
from pulsefold.workspace import materialize

_END_OF_TIME = 2**63 - 1


def select_end_of_day_weigh_ins(
    weigh_ins: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Select the weigh-ins that determine end-of-day weights over an inclusive UTC date range.

    For each person, keep the top-ranked weigh-in entered on or before `first_day`, plus the
    top-ranked one of each later day. Weigh-ins with a null `entered_at` form a separate group.
    """
    entered_on = utc_day("entered_at")
    known_weigh_ins = weigh_ins.filter(
        F.isnull("entered_at") | (entered_on <= last_day)
    )
    effective_day = F.when(entered_on < first_day, first_day).otherwise(entered_on)
    extra_cols = ["entered_at", "start_date"]
    return (
        filter_eligible_weigh_ins(known_weigh_ins, also=extra_cols)
        .groupBy("user_id", effective_day)
        .agg(
            F.min(
                F.struct(*latest_first_order(), "about", "weight", *extra_cols)
            ).alias("best")
        )
        .select("user_id", "best.*")
        .select(
            "entry_id",
            "user_id",
            "about",
            F.col("weight").alias("weight_kg"),
            *extra_cols
        )
    )


def build_weight_intervals(weigh_ins: DataFrame) -> DataFrame:
    """Return the validity intervals during which a weigh-in was a person's latest known weight.

    Each interval has `user_id`, `about` and `weight`, and runs from `known_from` (inclusive) to
    `superseded_us` (exclusive, in epoch microseconds).
    """
    return GroupPartitioner.measure(weigh_ins, ["user_id"]).apart(
        weigh_ins, _build_intervals
    )


def _build_intervals(people: GroupPartitioner, weigh_ins: DataFrame) -> DataFrame:
    eligible = people.colocate(
        filter_eligible_weigh_ins(weigh_ins, also=["entered_at"])
    )
    entries = eligible.groupBy("user_id", "entered_at").agg(
        F.min(F.struct(*latest_first_order(), "about", "weight")).alias("best")
    )
    with_previous_best = people.attach(
        entries, ["entered_at"], so_far=earlier(F.min, "best")
    )
    changes = with_previous_best.filter(
        F.isnull("so_far") | (F.col("best") < F.col("so_far"))
    )
    entered_us = F.unix_micros("entered_at")
    return people.attach(
        changes, [-entered_us], next_us=earlier(nearest, entered_us)
    ).select(
        "user_id",
        "best.about",
        "best.weight",
        F.col("entered_at").alias("known_from"),
        F.coalesce("next_us", F.lit(_END_OF_TIME)).alias("superseded_us"),
    )


def join_weights_as_of(
    rides: DataFrame, intervals: DataFrame, as_of: Column
) -> DataFrame:
    """Add the `user_id` and `weight` of everyone who matched a ride's `about` just before `as_of`.

    Unmatched rides are dropped. Lookup keys are deduplicated first, so each name is joined to its
    intervals once per distinct timestamp rather than once per ride.
    """
    join_keys = ["about", "before_us"]
    before_us = F.col("before_us")
    keyed_rides = rides.withColumn("before_us", F.unix_micros(as_of))
    in_interval = (F.unix_micros("known_from") < before_us) & (
        before_us <= F.col("superseded_us")
    )
    matches = (
        keyed_rides.select(*join_keys)
        .distinct()
        .join(intervals, "about")
        .filter(in_interval)
    )
    weight_lookup = materialize(matches.select(*join_keys, "user_id", "weight"))
    return keyed_rides.join(weight_lookup, join_keys).drop("before_us")


def match_earliest_weights(rides: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each ride to the earliest weights valid for its `about` at or after `arrived_at`.

    Adds the time of that match as `published_at`, plus the `user_id` and `weight` of everyone with
    that name at the time. Rides that never match are dropped.
    """
    person_keys = ["about", "user_id"]
    candidates = materialize(
        rides.join(intervals.select(*person_keys).distinct(), "about")
    )
    # Negate the timestamps so the as-of join finds a person's first interval ending after arrival.
    with_interval = asof_join(
        GroupPartitioner.measure(candidates, person_keys),
        candidates.withColumn("asked", -F.unix_micros("arrived_at") - 1),
        intervals.dropna(subset=["about"]).withColumn("ended", -F.col("superseded_us")),
        "asked",
        "ended",
    )
    matches = with_interval.dropna(subset=["known_from"]).withColumn(
        "published_at", F.greatest("arrived_at", "known_from")
    )
    publish_rank = F.rank().over(Window.partitionBy(*RIDE_KEYS).orderBy("published_at"))
    earliest_matches = matches.withColumn("soonest", publish_rank).filter("soonest = 1")
    return earliest_matches.select(*rides.columns, "published_at", "user_id", "weight")
