"""Per-person views that combine rides, blood test results and appointments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import parse_dmy, utc_day
from pulsefold.operators.groups import GroupPartitioner
from pulsefold.operators.ordered import asof_join

FOLLOW_UP_DAYS = 28


def check_doctor_followup(days_tested: DataFrame, calendar: DataFrame) -> DataFrame:
    """Check whether each day with an abnormal result had a doctor's visit within four weeks."""
    abnormal_days = days_tested.filter(F.col("abnormal_tests") > 0)
    visits = (
        calendar.filter((F.col("feed") == "doctor") & F.col("user_id").isNotNull())
        .groupBy("user_id", utc_day("starts_at").alias("visit_day"))
        .agg(F.min("starts_at").alias("starts_at"))
    )
    # Negate the dates to get a forward as-of join. Both sides have one row per person and day, so
    # there are no skewed keys to split.
    with_next_visit = asof_join(
        GroupPartitioner(["user_id"], split=False),
        abnormal_days.withColumn("tested", -F.unix_date("test_day")),
        visits.withColumn("visited", -F.unix_date("visit_day")),
        "tested",
        "visited",
    )
    wait_days = F.datediff("visit_day", "test_day")
    followed_up = F.coalesce(wait_days <= FOLLOW_UP_DAYS, F.lit(False))
    return with_next_visit.select(
        "user_id",
        "test_day",
        "abnormal_tests",
        F.when(followed_up, F.col("starts_at")).alias("doctor_at"),
        F.when(followed_up, wait_days).alias("wait_days"),
        followed_up.alias("followed_up"),
    )


def athlete_profile(
    people: DataFrame,
    weights: DataFrame,
    daily_summary: DataFrame,
    days_tested: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build one profile row per person. Each source is aggregated by person before the joins."""
    ride_day = parse_dmy("ride_date")
    ride_stats = (
        daily_summary.dropna(subset=["ride_date"])
        .groupBy("user_id")
        .agg(
            F.count_distinct("ride_date").alias("ride_days"),
            F.max(ride_day).alias("last_ride_day"),
            F.max("avg_power_w").alias("best_avg_power"),
        )
    )
    lab_stats = days_tested.groupBy("user_id").agg(
        F.max("test_day").alias("last_test_day"),
        F.max_by("abnormal_tests", "test_day").alias("abnormal_tests"),
    )
    appointment_stats = calendar.groupBy("user_id").agg(
        F.count("*").alias("appointments"), F.max("starts_at").alias("last_appointment")
    )
    profile = people.groupBy("user_id").agg(
        F.max_by("about", "record_id").alias("about")
    )
    for source in (
        weights.select("user_id", "weight"),
        ride_stats,
        lab_stats,
        appointment_stats,
    ):
        profile = profile.join(source, "user_id", "left")
    return profile.fillna(0, ["ride_days", "abnormal_tests", "appointments"])
