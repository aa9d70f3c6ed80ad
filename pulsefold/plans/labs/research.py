"""Blood results for research: under pseudonyms, without names or dates, and in groups."""

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import age_at, utc_day
from pulsefold.operators.groups import GroupPartitioner, earlier
from pulsefold.plans.labs.amendments import SAMPLE_KEYS
from pulsefold.plans.labs.patients import match_roster_to_people

MIN_GROUP_SIZE = 5
AGE_BAND_YEARS = 5

_QUASI_IDENTIFIERS = ["sex", "age_band"]


def select_research_subjects(
    results: DataFrame, roster: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the lab numbers in `results` that lead to exactly one person and sex.

    Each has that `sex`, its `first_day` of sampling, and the `age_band` of its lowest age then.
    """
    identity = F.struct("user_id", "sex")
    candidates = (
        match_roster_to_people(roster, people)
        .groupBy("reg_no")
        .agg(
            F.min(identity).alias("one"),
            F.max(identity).alias("other"),
            F.max("date_of_birth").alias("born"),
        )
    )
    known = candidates.filter("one = other").select("reg_no", "one.*", "born")
    sampled = results.groupBy("reg_no").agg(
        utc_day(F.min("date_time_received")).alias("first_day")
    )
    band = (
        F.floor(age_at("first_day", "born") / AGE_BAND_YEARS).cast("int")
        * AGE_BAND_YEARS
    )
    subjects = sampled.join(known.dropna(subset=["user_id", "sex"]), "reg_no")
    return subjects.select("reg_no", "first_day", "sex", band.alias("age_band"))


def enforce_k_anonymity(
    subjects: DataFrame, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Blank the age band of small groups, and mark as `withheld` those that are still small."""
    blanked = _with_group_size(subjects).withColumn(
        "age_band", F.when(F.col("group_size") >= min_group, F.col("age_band"))
    )
    regrouped = _with_group_size(blanked.drop("group_size"))
    return regrouped.withColumn("withheld", F.col("group_size") < min_group).drop(
        "group_size"
    )


def pseudonymize(reg_no: Column, secret: bytes) -> Column:
    """Return the HMAC-SHA-256 of a lab number.

    It is worked out in Python, because a secret in an expression would show in plans and logs.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")

    @F.arrow_udf("string")
    def sign(numbers: pa.Array) -> pa.Array:
        codes = (
            hmac.digest(secret, number, "sha256").hex()
            for number in numbers.to_pylist()
        )
        return pa.array(codes, pa.string())

    return sign(reg_no.cast("binary"))


def research_extract(results: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the results of coded `subjects`, with times only as counts from their first sample."""
    samples = results.select(*SAMPLE_KEYS).distinct()
    numbered = GroupPartitioner.measure(samples, ["reg_no"]).attach(
        samples, ["date_time_received"], before=earlier(F.sum, F.lit(1))
    )
    sign = F.substring("result", 1, 1)
    described = results.join(numbered, SAMPLE_KEYS).join(subjects, "reg_no")
    return described.select(
        "subject_code",
        *_QUASI_IDENTIFIERS,
        (F.coalesce("before", F.lit(0)) + 1).cast("int").alias("sample_no"),
        F.datediff(utc_day("date_time_received"), "first_day").alias("study_day"),
        "test",
        "result_numeric",
        F.when(sign.isin("<", ">"), sign).alias("censor"),
    )


def _with_group_size(subjects: DataFrame) -> DataFrame:
    # Two sexes and the calendar's few thousand bands bound these counts.
    grouped = subjects.withColumn("group", F.concat_ws(" ", *_QUASI_IDENTIFIERS))
    sizes = grouped.groupBy("group").agg(F.count("*").alias("group_size"))
    return grouped.join(F.broadcast(sizes), "group").drop("group")
