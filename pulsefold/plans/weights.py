"""Body weight: weigh-in validation, latest weight per person, trends and outliers."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.dates import parse_dmy
from pulsefold.functions.numbers import finite
from pulsefold.functions.text import name_key
from pulsefold.operators.groups import GroupPartitioner, group_aggregate
from pulsefold.operators.ordered import first_per_key, with_quantiles
from pulsefold.operators.tuning import with_columns_no_inline

# Exclude weigh-ins before the start of the season, and low values caused by a misread plate.
WEIGH_IN_DATE_RANGE = (dt.date(2023, 6, 1), dt.date(3000, 1, 1))
MIN_WEIGHT_KG = 35

TREND_WINDOW_DAYS = 28
WEIGHT_RATIO_BOUNDS = (0.8, 1.2)


def filter_eligible_weigh_ins(
    weigh_ins: DataFrame,
    date_range: tuple[dt.date, dt.date] = WEIGH_IN_DATE_RANGE,
    floor_kg: float = MIN_WEIGHT_KG,
    also: Sequence[str] = (),
) -> DataFrame:
    """Filter to weigh-ins above `floor_kg` within `date_range`, normalising `about` to a name key.

    `also` lists additional columns to include in the output.
    """
    is_plausible = (F.col("weight_kg") > floor_kg) & finite("weight_kg").isNotNull()
    parsed = with_columns_no_inline(
        weigh_ins.filter(is_plausible), weighed_on=parse_dmy("start_date")
    )
    return parsed.filter(F.col("weighed_on").between(*date_range)).select(
        "user_id",
        "entry_id",
        name_key("about").alias("about"),
        F.col("weight_kg").alias("weight"),
        "weighed_on",
        *also,
    )


def latest_first_order() -> list[Column]:
    """Return sort keys for eligible weigh-ins: date descending, then `entry_id` ascending."""
    return [-F.unix_date("weighed_on"), F.col("entry_id")]


def get_latest_weigh_ins(eligible_weigh_ins: DataFrame) -> DataFrame:
    """Return the latest weigh-in for each person, breaking ties by lowest `entry_id`."""
    return first_per_key(eligible_weigh_ins, ["user_id"], latest_first_order())


def latest_weights(
    weigh_ins: DataFrame,
    date_range: tuple[dt.date, dt.date] = WEIGH_IN_DATE_RANGE,
    floor_kg: float = MIN_WEIGHT_KG,
) -> DataFrame:
    """Return each person's most recent plausible `weight`, with `about` and `weighed_on`."""
    return get_latest_weigh_ins(
        filter_eligible_weigh_ins(weigh_ins, date_range, floor_kg)
    ).drop("entry_id")


def get_daily_weights(weigh_ins: DataFrame) -> DataFrame:
    """Return the first plausible `weight` per person and day.

    The output has at most one row per person and day, so a window partitioned by person is safe
    from skew.
    """
    eligible = filter_eligible_weigh_ins(weigh_ins)
    return eligible.groupBy("user_id", "weighed_on").agg(
        F.min_by("weight", "entry_id").alias("weight")
    )


def weight_trend(weigh_ins: DataFrame) -> DataFrame:
    """Return each person's daily weight with 28-day rolling statistics and the previous weight."""
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    rolling_window = user_window.rangeBetween(1 - TREND_WINDOW_DAYS, 0)
    daily_weights = get_daily_weights(weigh_ins).withColumn(
        "day_no", F.unix_date("weighed_on")
    )
    return daily_weights.select(
        "user_id",
        "weighed_on",
        "weight",
        F.count("*").over(rolling_window).alias("days_28"),
        F.avg("weight").over(rolling_window).alias("mean_28"),
        F.min("weight").over(rolling_window).alias("min_28"),
        F.max("weight").over(rolling_window).alias("max_28"),
        F.lag("weight").over(user_window).alias("previous_weight"),
        (F.col("day_no") - F.lag("day_no").over(user_window)).alias(
            "days_since_previous"
        ),
    )


def weight_outliers(weigh_ins: DataFrame) -> DataFrame:
    """Find weigh-ins more than 20% from the person's median, such as those entered in pounds.

    `is_latest` flags the outliers that currently distort the person's power per kilogram.
    """
    return GroupPartitioner.measure(weigh_ins, ["user_id"]).apart(
        weigh_ins, _find_outliers
    )


def _find_outliers(people: GroupPartitioner, weigh_ins: DataFrame) -> DataFrame:
    entries = people.colocate(
        filter_eligible_weigh_ins(weigh_ins).drop("about")
    ).distinct()
    entries = people.attach(
        entries, newest=group_aggregate(F.min, F.struct(*latest_first_order()))
    )
    entries = with_quantiles(
        people, entries, "weight", {"median_kg": 0.5}, tiebreak=["entry_id"]
    )
    ratio = F.round(F.col("weight") / F.col("median_kg"), 6)
    return entries.filter(~ratio.between(*WEIGHT_RATIO_BOUNDS)).select(
        "entry_id",
        "user_id",
        "weighed_on",
        F.col("weight").alias("weight_kg"),
        "median_kg",
        (F.col("entry_id") == F.col("newest.entry_id")).alias("is_latest"),
    )
