"""Build the three clinician reports from the published results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.functions.numbers import number_text
from pulsefold.operators.ordered import with_global_rank
from pulsefold.plans.labs.patients import PATIENT_COLUMNS
from pulsefold.plans.labs.ranges import LIMIT_COLUMNS
from pulsefold.plans.labs.results import is_out_of_range

# Column headers shown to clinicians.
COLUMN_LABELS = {
    "first_name": "First Name",
    "last_name": "Last Name",
    "sex": "SEX",
    "test_date": "Date",
    "cycle_start": "first_day_current_cycle",
    "test": "Test",
    "value_text": "Value",
    "units": "Units",
    "abnormal": "Abnormal",
    "reference_range": "Reference Range",
}
_REPORT_LABELS = {
    **COLUMN_LABELS,
    "value_numeric": "value",
    "low_mid_cycle": "low_mid.cycle",
    "high_mid_cycle": "high_mid.cycle",
}
_INTERNAL_COLUMNS = ["report_rank", "line_no", "test_seq", "range_scope"]

_MISSING_VALUE_PLACEHOLDER = "-"


@dataclass(frozen=True)
class Report:
    """A report with its `name`, clinician-facing `title` and sorted `rows`."""

    name: str
    title: str
    rows: DataFrame

    def for_clinicians(self, panel_key: Sequence[str]) -> tuple[DataFrame, list[str]]:
        """Return the rows without the internal sort columns, along with the display headers."""
        display_df = self.rows.drop(*panel_key, *_INTERNAL_COLUMNS)
        return display_df, [
            _REPORT_LABELS.get(name, name) for name in display_df.columns
        ]


def build_flags_report(
    results: DataFrame, panel_key: Sequence[str] = ("panel_id",)
) -> Report:
    """Report all flagged results sorted by last name, with each row's position as `report_rank`."""
    flagged = results.dropna(subset=["abnormal"])
    ranked = with_global_rank(
        flagged, [*last_name_sort_keys(panel_key), "test_seq"], "report_rank"
    )
    return Report("flags", "flags", ranked.select("report_rank", *results.columns))


def low_high_report(
    results: DataFrame,
    panel_key: Sequence[str] = ("panel_id",),
    is_ordered: bool = False,
) -> Report:
    """Report the low and high results by last name, leaving out the phase-specific ones.

    The rows of the `flags_report` hold them all in that order, and with `is_ordered` need no sort.
    """
    out_of_range = results.filter(is_out_of_range())
    if not is_ordered:
        out_of_range = out_of_range.orderBy(*last_name_sort_keys(panel_key), "test_seq")
    return Report("low_high", "flags_wo_phase", out_of_range)


def build_full_report(
    results: DataFrame, panel_key: Sequence[str] = ("panel_id",)
) -> Report:
    """Report all results in panel order. Input range-partitioned by `panel_key` is not shuffled."""
    lines = number_report_lines(results, panel_key).orderBy(
        *panel_key, "patient", "line_no"
    )
    return Report("full", "all_data", lines.drop("patient"))


def number_report_lines(
    results: DataFrame, panel_key: Sequence[str] = ("panel_id",)
) -> DataFrame:
    """Number the results per panel and `patient`, showing patient details on the first line only."""
    partition_cols = [*panel_key, "patient"]
    sort_keys = ["test_seq", F.asc_nulls_last("range_scope"), F.asc_nulls_last("units")]
    window = Window.partitionBy(*partition_cols).orderBy(*sort_keys)

    def first_line_only(name: str) -> Column:
        return F.when(F.col("line_no") == 1, F.col(name).cast("string")).otherwise("")

    display_columns = {
        **{
            name: first_line_only(name)
            for name in ("first_name", "last_name", "sex", "age")
        },
        **{
            name: F.coalesce(first_line_only(name), F.lit(""))
            for name in ("contraception", "day_of_cycle")
        },
        **{name: F.col(name) for name in ("test_date", "test", "value_text", "units")},
        "abnormal": F.coalesce("abnormal", F.lit(_MISSING_VALUE_PLACEHOLDER)),
        **{
            name: F.coalesce(number_text(name), F.lit(_MISSING_VALUE_PLACEHOLDER))
            for name in LIMIT_COLUMNS
        },
        "value_numeric": F.col("value_numeric"),
    }
    return (
        results.withColumn("patient", F.struct(*PATIENT_COLUMNS))
        .withColumn("line_no", F.row_number().over(window))
        .withColumns(display_columns)
        .select(*partition_cols, "line_no", *display_columns)
    )


def last_name_sort_keys(panel_key: Sequence[str] = ("panel_id",)) -> list[ColumnLike]:
    """Return sort keys that order panels by last name (nulls last), then in the lab's order."""
    return [F.col("last_name").isNull(), "last_name", *panel_key]
