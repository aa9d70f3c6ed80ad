"""Build a typed appointment calendar and derive overlaps, workload and care episodes from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import (
    timestamp_from_minutes,
    parse_clock,
    parse_dmy,
    utc_day,
    week_start,
)
from pulsefold.operators.groups import GroupPartitioner, earlier
from pulsefold.operators.tuning import with_columns_no_inline, spread
from pulsefold.plans.appointments.resolve import is_standard_booking, match_surnames
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.workspace import materialize

# A session is one time interval of a practitioner, regardless of who is booked into it.
SESSION_KEYS = ["site_id", "feed", "practitioner", "starts_at", "ends_at"]

CARE_FEEDS = ("physio", "doctor", "soft-tissue")
EPISODE_GAP_DAYS = 14


def filter_valid_time_slots(slots: DataFrame) -> DataFrame:
    """Return the booked slots whose timestamps parse and have `starts_at` before `ends_at`."""
    return _with_timestamps(slots).filter(F.col("starts_at") < F.col("ends_at"))


def find_invalid_time_slots(slots: DataFrame) -> DataFrame:
    """Return the booked slots rejected by `filter_valid_time_slots`, with a `problem` column."""
    problem = (
        F.when(F.col("starts_at").isNull(), "unreadable start")
        .when(F.col("ends_at").isNull(), "unreadable end")
        .when(F.col("ends_at") <= F.col("starts_at"), "does not end after its start")
    )
    return (
        _with_timestamps(slots)
        .withColumn(PROBLEM_COLUMN, problem)
        .dropna(subset=[PROBLEM_COLUMN])
    )


def appointment_calendar(slots: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per session and person, deduplicating repeats and spelling variants."""
    matched = match_surnames(filter_valid_time_slots(slots), directory)
    deduplicated = matched.select(
        "site_id", "feed", "practitioner", "user_id", "starts_at", "ends_at"
    ).distinct()
    return deduplicated.withColumns(
        {
            "duration_mins": _minutes_between(F.col("starts_at"), F.col("ends_at")),
            "week_start": week_start(utc_day("starts_at")),
        }
    )


def appointment_clashes(calendar: DataFrame) -> DataFrame:
    """Return the appointments that overlap others of the same person, with the overlap count.

    Uses a sweep line instead of a self-join. An appointment overlaps all that start before its end,
    minus those ended by its start. Both are running counts over the person's start and end events.
    """
    appointments = materialize(
        calendar.dropna(subset=["user_id"]).select("user_id", *SESSION_KEYS)
    )
    is_start = F.col("change") > 0
    running_counts = GroupPartitioner.measure(appointments, ["user_id"]).attach(
        appointments.select("*", _session_boundary_events()),
        ["at", "change", *SESSION_KEYS],
        started=earlier(F.sum, is_start.cast("int")),
        ended=earlier(F.sum, (~is_start).cast("int")),
    )
    overlap_count = F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("started")))
    clashes = running_counts.groupBy("user_id", *SESSION_KEYS).agg(
        (overlap_count - 1).alias("clashes")
    )
    return clashes.filter(F.col("clashes") > 0)


def practitioner_weekly_load(calendar: DataFrame) -> DataFrame:
    """Compute each practitioner's weekly sessions, booked and busy minutes, and peak concurrency.

    Events are aggregated per distinct minute before sorting, which bounds each window partition.
    """
    week_keys = ["site_id", "feed", "practitioner", "week_start"]
    appointments = materialize(calendar.drop("duration_mins"))
    appointments = GroupPartitioner.measure(appointments, week_keys).colocate(
        appointments
    )
    week_window = Window.partitionBy(*week_keys).orderBy("at")
    intervals = (
        appointments.select(*week_keys, "starts_at", "ends_at")
        .distinct()
        .select(*week_keys, _session_boundary_events())
        .groupBy(*week_keys, "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("parallel", F.sum("change").over(week_window))
        .withColumn(
            "minutes", _minutes_between(F.col("at"), F.lead("at").over(week_window))
        )
    )
    workload = intervals.groupBy(*week_keys).agg(
        F.sum("starts").alias("sessions"),
        F.sum(F.col("minutes") * F.col("parallel")).alias("booked_mins"),
        F.sum(F.when(F.col("parallel") > 0, F.col("minutes"))).alias("busy_mins"),
        F.max("parallel").alias("peak_parallel"),
    )
    people_counts = appointments.groupBy(*week_keys).agg(
        F.count_distinct("user_id").alias("people_seen")
    )
    return workload.join(people_counts, week_keys)


def build_care_episodes(calendar: DataFrame) -> DataFrame:
    """Sessionize each person's treatment into episodes, splitting on gaps of over two weeks.

    Appointments are aggregated per day first, so a person has at most one row per calendar day.
    """
    sum_columns = ("appointments", "doctor_visits", "total_mins")
    daily_totals = (
        calendar.filter(F.col("user_id").isNotNull() & F.col("feed").isin(*CARE_FEEDS))
        .groupBy("user_id", utc_day("starts_at").alias("day"))
        .agg(
            F.count("*").alias("appointments"),
            F.count_if(F.col("feed") == "doctor").alias("doctor_visits"),
            F.sum("duration_mins").alias("total_mins"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_same_episode = (
        F.datediff("day", F.lag("day").over(user_window)) <= EPISODE_GAP_DAYS
    )
    return (
        daily_totals.withColumn("opens", F.when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("opens").over(user_window).cast("int"))
        .groupBy("user_id", "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )


def _with_timestamps(slots: DataFrame) -> DataFrame:
    bookings = spread(slots.filter(is_standard_booking()))
    start_day = F.col("start_day")
    end_date = F.col("end_date")
    end_day = F.when(end_date != F.col("start_date"), parse_dmy(end_date)).otherwise(
        start_day
    )
    timestamped = with_columns_no_inline(
        bookings.withColumn("start_day", parse_dmy("start_date")),
        starts_at=timestamp_from_minutes(start_day, parse_clock("start_time")),
        ends_at=timestamp_from_minutes(end_day, parse_clock("end_time")),
    )
    return timestamped.drop("start_day")


def _session_boundary_events() -> Column:
    """Explode a session into start and end events, with time `at` and a `change` of +1 or -1."""
    events = [
        F.struct(F.col(name).alias("at"), F.lit(delta).alias("change"))
        for name, delta in (("starts_at", 1), ("ends_at", -1))
    ]
    return F.inline(F.array(*events))


def _minutes_between(start: Column, end: Column) -> Column:
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 60).cast("bigint")
