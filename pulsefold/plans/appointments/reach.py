"""Approximate distinct counts of the people each service sees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.text import name_key
from pulsefold.plans.appointments.resolve import has_practitioner

# Theta sketches of 2^14 entries are exact up to that many names, and within about 1% beyond.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_surnames(slots: DataFrame) -> DataFrame:
    """Estimate the distinct surnames booked per feed: weekly, rolling four-week and cumulative.

    The feed `all` is a rollup of every feed. Slots are scanned once to build a sketch per feed
    and week, and longer periods are unions of those sketches.
    """
    # Hash the surname because sketches ignore empty strings.
    surname_hash = F.xxhash64(name_key("surname"))
    weekly_sketches = (
        slots.filter(F.col("surname").isNotNull() & has_practitioner())
        .groupBy("feed", "week_start")
        .agg(
            F.count("*").alias("slots"),
            F.theta_sketch_agg(surname_hash, _HLL_LG_CONFIG_K).alias("names"),
        )
        .withColumn("feed", F.explode(F.array_distinct(F.array("feed", F.lit("all")))))
        .groupBy("feed", "week_start")
        .agg(
            F.sum("slots").alias("slots"),
            F.theta_union_agg("names", _HLL_LG_CONFIG_K).alias("names"),
        )
        .withColumn("day_no", F.unix_date("week_start"))
    )

    def rolling_distinct_count(start_offset: int) -> Column:
        window = (
            Window.partitionBy("feed").orderBy("day_no").rangeBetween(start_offset, 0)
        )
        return F.theta_sketch_estimate(
            F.theta_union_agg("names", _HLL_LG_CONFIG_K).over(window)
        )

    return weekly_sketches.select(
        "feed",
        "week_start",
        "slots",
        F.theta_sketch_estimate("names").alias("names_week"),
        rolling_distinct_count(-21).alias("names_4_weeks"),
        rolling_distinct_count(Window.unboundedPreceding).alias("names_to_date"),
    )
