"""Unpivot wide panels to one row per test and parse numeric values from the result text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.functions.numbers import (
    parse_censored_decimal,
    format_censored_decimal,
    extract_numeric,
)
from pulsefold.functions.text import lookup
from pulsefold.operators.tuning import with_columns_no_inline, spread
from pulsefold.sources.tables import PANEL_TESTS

# Maps lab test names to range sheet names where the two differ.
TEST_ALIASES = {"testosterone_ia": "testosterone"}


def canonical_test_name(
    column_name: ColumnLike, aliases: Mapping[str, str] = TEST_ALIASES
) -> Column:
    """Return the test name used to publish a result column and look up its reference range."""
    return F.coalesce(lookup(column_name, aliases), column_name)


def column_range(columns: Sequence[str], first: str, last: str) -> list[str]:
    """Return the slice of `columns` from `first` to `last`, inclusive."""
    if missing := [name for name in (first, last) if name not in columns]:
        raise ValueError(f"missing column: {', '.join(missing)}")
    start = columns.index(first)
    end = columns.index(last)
    return list(
        columns[start : end + 1] if start <= end else columns[end : start + 1][::-1]
    )


def unpivot_tests(
    wide_df: DataFrame, tests: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot the `tests` columns into rows of `test`, one-based `test_seq` and `value_col`.

    Nulls are kept. This multiplies the row count, so run per-panel joins and aggregations first.
    """
    id_cols = [name for name in wide_df.columns if name not in tests]
    test_names = F.lit([TEST_ALIASES.get(test, test) for test in tests])
    long_df = wide_df.select(
        *id_cols, F.posexplode(F.array(*tests)).alias("position", value_col)
    )
    position = F.col("position")
    return long_df.select(
        *id_cols,
        test_names[position].alias("test"),
        (position + 1).alias("test_seq"),
        value_col,
    )


def unpivot_numeric_results(
    wide_df: DataFrame, tests: Sequence[str] = PANEL_TESTS
) -> DataFrame:
    """Unpivot the `tests` columns, keeping only rows with a non-null `result_numeric`."""
    results = unpivot_tests(wide_df, tests, "result")
    parsed = with_columns_no_inline(results, result_numeric=extract_numeric("result"))
    return parsed.drop("result").dropna(subset=["result_numeric"])


def with_parsed_values(results: DataFrame) -> DataFrame:
    """Parse each `result` into three columns.

    `result_numeric` is the number compared with the limits, ignoring any surrounding annotation.
    `value_numeric` is a plain or censored number rounded to two decimal places. `value_text` is
    that number with its `<` or `>` prefix, or the unchanged text for any other result.
    """
    parsed_columns = {
        "result_numeric": extract_numeric("result"),
        "value_numeric": F.col("rounded").cast("double"),
        "value_text": format_censored_decimal("result", "rounded"),
    }
    return (
        results.withColumn("rounded", parse_censored_decimal("result"))
        .withColumns(parsed_columns)
        .drop("rounded")
    )


def drop_missing_reg_no(panels: DataFrame) -> DataFrame:
    """Drop rows without a lab number, such as report footers."""
    return panels.filter(F.col("reg_no").isNotNull())


def lab_values(panels: DataFrame, tests: Sequence[str] = PANEL_TESTS) -> DataFrame:
    """Return one row per panel and test, with the raw result text and its parsed values."""
    return with_parsed_values(
        unpivot_tests(drop_missing_reg_no(spread(panels)), tests, "result")
    ).select(
        "panel_id",
        "test",
        "test_seq",
        "reg_no",
        "result",
        "result_numeric",
        "value_numeric",
        "value_text",
    )
