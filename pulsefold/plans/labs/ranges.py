"""Parse the reference range sheet into limits per test, sex and cycle phase.

The sheet is maintained manually, with a few rows per test. It does not grow with the data, so it
is the only table here that is sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.numbers import finite, number_text
from pulsefold.functions.text import concat_label
from pulsefold.operators.groups import GroupPartitioner
from pulsefold.operators.ordered import forward_fill

UNKNOWN_SEX = "unknown"

# Column suffix for each phase that has its own limits.
PHASE_SUFFIXES = {
    "follicular": "_follicular",
    "luteal": "_luteal",
    "mid-cycle": "_mid_cycle",
}

_BASE_LIMIT_SOURCES = {"low": "lower_ref_limit", "high": "upper_ref_limit"}
_LIMIT_SOURCES = {
    f"{bound}{suffix}": (source_col, phase)
    for bound, source_col in _BASE_LIMIT_SOURCES.items()
    for phase, suffix in {None: "", **PHASE_SUFFIXES}.items()
}

LIMIT_COLUMNS = list(_LIMIT_SOURCES)
PHASE_LIMIT_COLUMNS = [
    name for name in LIMIT_COLUMNS if name not in _BASE_LIMIT_SOURCES
]

_RANGE_KEYS = ["test", "sex", "range_scope", "units"]


def forward_fill_ranges(ranges: DataFrame) -> DataFrame:
    """Forward-fill blank tests and units, and normalize test names to match the results.

    The two columns are filled independently, so a test without a unit inherits the previous test's.
    """
    filled = forward_fill(
        GroupPartitioner([], split=False), ranges, ["row_seq"], ["test", "units"]
    )
    limits = {name: finite(name) for name in _BASE_LIMIT_SOURCES.values()}
    normalized_columns = {"test": F.translate(F.lower("test"), " ", "_"), **limits}
    return filled.withColumns(normalized_columns).dropna(subset=["test"])


def get_limits_by_sex(ranges: DataFrame) -> DataFrame:
    """Return the limits per test, sex, scope and unit, with an `applies` flag.

    Inapplicable ranges are kept only when the test has no applicable range for that sex. They
    distinguish a test with no range for that sex from a test that is missing from the sheet.
    """
    limits = [
        F.max(F.when(F.col("phase").eqNullSafe(phase), F.col(source_col))).alias(name)
        for name, (source_col, phase) in _LIMIT_SOURCES.items()
    ]
    any_applies = F.bool_or("applies").over(Window.partitionBy("test", "sex"))
    ranges_by_sex = _explode_ranges_by_sex(ranges).withColumn(
        "needed", F.col("applies") == any_applies
    )
    return ranges_by_sex.filter("needed").groupBy(*_RANGE_KEYS, "applies").agg(*limits)


def get_applicable_limits(ranges: DataFrame) -> DataFrame:
    """Return the base and phase limits that apply to each test and sex.

    If the sheet defines a limit more than once, the maximum is used.
    """
    return get_limits_by_sex(ranges).filter("applies").drop("applies")


def find_range_conflicts(ranges: DataFrame) -> DataFrame:
    """Return the ranges that have conflicting limits, with their sheet row numbers."""
    min_max_aggs = [
        agg_fn(source_col).alias(f"{prefix}_{bound}")
        for bound, source_col in _BASE_LIMIT_SOURCES.items()
        for prefix, agg_fn in (("least", F.min), ("greatest", F.max))
    ]
    return (
        _explode_ranges_by_sex(ranges)
        .filter("applies")
        .groupBy(*_RANGE_KEYS, "phase")
        .agg(F.sort_array(F.collect_list("row_seq")).alias("sheet_rows"), *min_max_aggs)
        .filter("least_low < greatest_low OR least_high < greatest_high")
    )


def format_range(low: Column, high: Column) -> Column:
    """Format a range as `18 - 160`, with `NA` for a missing limit."""
    return concat_label(number_text(low), F.lit("-"), number_text(high))


def _explode_ranges_by_sex(ranges: DataFrame) -> DataFrame:
    """Explode each sheet row into one row per sex and mark whether the range `applies`.

    A row without a comment applies to males and females. A comment that names a sex restricts the
    row to that sex. With any other comment, the row applies to everyone, including unknown sex.
    """
    comments, sex = F.col("comments"), F.col("sex")
    applies = (
        F.when(comments.isNull(), sex != UNKNOWN_SEX)
        .when(comments.isin("male", "female"), sex == comments)
        .otherwise(True)
    )
    return (
        forward_fill_ranges(ranges)
        .withColumn("sex", F.explode(F.lit(["male", "female", UNKNOWN_SEX])))
        .withColumns({"applies": applies, "range_scope": F.coalesce(comments, sex)})
    )
