"""Date validation for form records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.dates import dmy_problem


def find_invalid_dates(forms: Mapping[str, DataFrame]) -> DataFrame:
    """Return the records without a valid date in strict dd/mm/yyyy format, with the `problem`.

    `forms` maps each form name to a two-column DataFrame of record id and date string. Records are
    deduplicated. Each row also includes its form's `bad_rows` and `total_rows` counts.
    """
    form_dfs = [
        records.toDF("record_id", "date_text").select(F.lit(name).alias("form"), "*")
        for name, records in forms.items()
    ]
    validated = (
        reduce(DataFrame.union, form_dfs)
        .distinct()
        .withColumn("problem", dmy_problem("date_text"))
    )
    form_counts = validated.groupBy("form").agg(
        F.count("problem").alias("bad_rows"), F.count("*").alias("total_rows")
    )
    return validated.dropna(subset=["problem"]).join(F.broadcast(form_counts), "form")
