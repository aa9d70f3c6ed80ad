import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.functions import dates, numbers, text
from tests.builders import day, make_df, collect_tuples, parse_utc


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [
            result for (result,) in collect_tuples(input_df, column_fn(F.col("value")))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_finite_nulls_only_nan_and_infinity(check):
    unchanged_cases = {value: value for value in (0.0, -1.5, 1e308, 5e-324, None)}
    check(
        numbers.finite,
        {**unchanged_cases, math.nan: None, math.inf: None, -math.inf: None},
        "double",
    )


def test_parse_number_is_stricter_than_a_cast(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "NA", "n/a", "5d", "0x1p3", "Infinity", "", ".", "1e999", "5\n", None]
    )
    check(
        numbers.parse_number,
        {" 5 ": 5, "+1.": 1, "-.5": -0.5, "2E-3": 0.002, **invalid_cases},
    )


def test_extract_numeric_ignores_annotations(check):
    cases = {
        "<0.4": 0.4,
        ">90": 90,
        "101 *": 101,
        "1,200": 1200,
        "-3": -3,
        "7.123456": 7.123456,
    }
    check(
        numbers.extract_numeric,
        {**cases, **dict.fromkeys(["1-2", "haemolysed", "see note.", None])},
    )


def shown(result):
    return numbers.format_censored_decimal(
        result, numbers.parse_censored_decimal(result)
    )


def test_censored_values_preserve_comparator_and_round_half_even(check):
    check(
        shown,
        {
            "<0.404": "<0.4",
            "> 90 ": ">90",
            "100.00": "100",
            "0.545": "0.54",
            "0.535": "0.54",
            "0.0050000000000000000001": "0.01",
            "-0.001": "0",
            "<abc": "<abc",
            "101 *": "101 *",
            " <5": " <5",
            None: None,
        },
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.from_regex(r"-?[0-9]{1,18}\.[059]{0,7}", fullmatch=True), min_size=30)
)
def test_censored_values_match_decimal_arithmetic(check, results):
    def format_expected(result: str) -> str:
        rounded = Decimal(result).quantize(Decimal("0.01"), ROUND_HALF_EVEN) + 0
        return re.sub(r"\.00$|0$", "", str(rounded))

    check(shown, {result: format_expected(result) for result in results})


def test_number_text_has_no_trailing_zeros_or_exponent(check):
    cases = {
        5.0: "5",
        100.0: "100",
        2.18: "2.18",
        0.0005: "0.0005",
        1.5e10: "15000000000",
    }
    check(numbers.number_text, {**cases, -0.0: "0", -2.5: "-2.5", None: None}, "double")


def test_parse_dmy_parses_valid_date_prefix(check):
    valid_inputs = [
        "04/10/2023",
        "4/10/2023",
        "04/10/2023 09:30",
        "4/10/20239",
        "4/10/2023\nmore",
    ]
    invalid_inputs = [
        "31/02/2023",
        "2023-10-04",
        "04/10/23",
        " 04/10/2023",
        "04-10-2023",
        "1/1/0000",
        None,
    ]
    check(
        dates.parse_dmy,
        dict.fromkeys(valid_inputs, day("2023-10-04")) | dict.fromkeys(invalid_inputs),
    )
    check(
        lambda value: dates.parse_dmy(value, "-"),
        {"29-2-2024": day("2024-02-29"), "1/1/2024": None},
    )


def test_parse_iso_date(check):
    check(
        dates.parse_iso_date,
        {"2024-07-29 x": day("2024-07-29"), "2024-13-01": None, "2024": None},
    )


def test_parse_timestamp_defaults_to_utc(check):
    check(
        dates.parse_timestamp,
        {
            "2023-10-04T09:00:00": parse_utc("2023-10-04 09:00"),
            "2023-10-04T09:00:00.25Z": parse_utc("2023-10-04 09:00:00.25"),
            "2023-10-04T00:30:00+01:00": parse_utc("2023-10-03 23:30"),
            "2023-10-04T09:00:00-0530": parse_utc("2023-10-04 14:30"),
            "2023-10-04T25:00:00Z": None,
            "2023": None,
            "now": None,
        },
    )


def test_parse_clock(check):
    valid_cases = {
        "12:00 AM": 0,
        "12:30 pm": 750,
        "09:05 am": 545,
        "1:30 PM": 810,
        "0:15": 15,
        "23:59": 1439,
    }
    invalid_inputs = [
        "13:00 PM",
        "0:30 AM",
        "24:00",
        "9:60",
        "9:00AM",
        "9:00 ",
        "TBC",
        None,
    ]
    check(dates.parse_clock, valid_cases | dict.fromkeys(invalid_inputs))


def test_serial_date_truncates_time_and_nulls_out_of_range_values(check):
    check(
        dates.serial_date,
        {45203.99: day("2023-10-04"), 1e300: None, None: None},
        "double",
    )


def test_utc_day_uses_utc_day_boundaries(check):
    timestamps = [
        "2023-10-04 23:59:59.999999",
        "2023-10-05 00:00",
        "1969-12-31 23:59:59.5",
    ]
    check(
        dates.utc_day, {parse_utc(ts): day(ts[:10]) for ts in timestamps}, "timestamp"
    )


def test_coming_monday_returns_monday_on_or_after_date(check):
    monday = day("2023-10-09")
    cases = {
        day("2023-10-03"): monday,
        monday: monday,
        day("2023-10-10"): day("2023-10-16"),
    }
    check(dates.coming_monday, cases, "date")


def test_age_is_rounded_to_nearest_year(check):
    birth_date = F.lit(day("2000-01-01"))
    cases = {day("2020-06-01"): 20, day("2020-08-01"): 21, None: None}
    check(lambda value: dates.age_at(value, birth_date), cases, "date")


def test_dmy_problem(check):
    bad_format_cases = dict.fromkeys(
        ["4/10/2023", "2023-10-04", "04/10/2023 ", "04/10/2023\n"], "layout"
    )
    check(
        dates.dmy_problem,
        {
            "04/10/2023": None,
            "31/02/2023": "impossible",
            None: "missing",
            **bad_format_cases,
        },
    )


def test_rider_name_uses_third_token_or_falls_back_to_first(check):
    check(
        text.rider_name,
        {
            "tt_1_Ada Vale.tcx": "Ada Vale",
            "tt_1_Ada_Vale.tcx": "Ada",
            "Ada Vale_copy.tcx": "Ada Vale",
            "Ada.tcx.tcx": "Ada",
            "tt_1_.tcx": "",
        },
    )


def test_split_name_preserves_accents_and_empty_tokens(check):
    cases = {
        "élo o'neil": ["élo", "o"],
        "ada": ["ada", None],
        " ada": ["", "ada"],
        "ada ": ["ada", ""],
    }
    check(lambda value: F.array(*text.split_name(value)), cases)


def test_full_name_key_is_null_when_a_part_is_null(check):
    check(
        lambda value: text.full_name_key(value, F.lit("VALE")),
        {"ØSA": "øsa vale", None: None},
    )


def test_snake_case(check):
    check(
        text.snake_case,
        {
            "coachNote": "coach_note",
            "% 1RM": "percent_1rm",
            "2nd Sensor #": "x2nd_sensor_number",
            "Accel 3 (m/s^2)": "accel_3_m_s_2",
            "é": "x",
            None: "x",
        },
    )
