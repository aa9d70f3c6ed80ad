"""Example-based tests for weights, identity resolution and name matching."""

import math

from pulsefold.plans import people, weights
from pulsefold.plans.names import suggest_surnames
from tests.builders import PEOPLE, WEIGH_INS, day, rows, slot, table


def test_latest_weight_is_first_valid_entry_on_latest_date(spark):
    invalid_records = [
        (8, 1, "Ada Vale", "2023-12-01", 60),
        (9, 1, "Ada Vale", "01/12/2023", math.nan),
    ]
    assert rows(
        weights.latest_weights(
            table(spark, "weigh_ins", [*invalid_records, *WEIGH_INS[::-1]] * 2)
        )
    ) == [
        (1, "ada vale", 50, day("2023-09-01")),
        (2, "ben ross", 80, day("2023-10-10")),
    ]


def test_date_range_and_minimum_weight_are_configurable(spark):
    date_range = day("2023-01-01"), day("2023-09-30")
    latest_df = weights.latest_weights(
        table(spark, "weigh_ins", WEIGH_INS), date_range, floor_kg=30
    )
    assert rows(latest_df, "user_id", "weight") == [(1, 35), (3, 60)]


def test_weight_in_pounds_is_an_outlier_despite_duplicates(spark):
    records_in_pounds = [(10, 1, "Ada Vale", "01/10/2023", 112)] * 5
    assert rows(
        weights.weight_outliers(
            table(spark, "weigh_ins", [*WEIGH_INS, *records_in_pounds])
        )
    ) == [(10, 1, day("2023-10-01"), 112, 51.5, True)]


def test_weight_trend_uses_28_calendar_day_rolling_window(spark):
    records = [
        (1, 1, "A", "01/07/2023", 50),
        (2, 1, "A", "28/07/2023", 52),
        (3, 1, "A", "29/07/2023", 56),
    ]
    trend_df = weights.weight_trend(table(spark, "weigh_ins", records))
    assert rows(trend_df, "weight", "days_28", "mean_28", "days_since_previous") == [
        (50, 1, 50, None),
        (52, 2, 51, 27),
        (56, 2, 54, 1),
    ]


def test_reverting_to_previous_name_creates_new_version(spark):
    names = [
        ("Vale", "2020"),
        ("Vale", "2021"),
        ("Vale", "2023"),
        ("Typo", "2022"),
        ("Ross", "2022"),
    ]
    records = [
        (i, 1, None, "Ada", name, None, f"01/01/{year}")
        for i, (name, year) in enumerate(names)
    ]
    history_df = people.build_people_history(table(spark, "people", records))
    assert rows(history_df, "version_no", "surname", "valid_to", "is_current") == [
        (1, "Vale", day("2022-01-01"), False),
        (2, "Ross", day("2023-01-01"), False),
        (3, "Vale", None, True),
    ]


def test_identity_clusters_link_users_across_name_changes(spark):
    identities = [
        (30, "Ada Vale", "1-3-1995"),
        (20, "ADA VALE", "01-03-1995"),
        (20, "Ada Ross", "01-03-1995"),
        (10, "Ada Ross", "01-03-1995"),
        (40, "Ada Ross", None),
        (50, "Ada Ross", None),
    ]
    records = [
        (i, user_id, name, None, None, dob)
        for i, (user_id, name, dob) in enumerate(identities)
    ]
    clusters_df = people.identity_clusters(table(spark, "people", records))
    assert rows(clusters_df) == [
        (10, 10, 3),
        (20, 10, 3),
        (30, 10, 3),
        (40, 40, 1),
        (50, 50, 1),
    ]


def test_suggests_surnames_for_single_character_typos(spark):
    slots_df = table(
        spark,
        "booking_slots",
        map(slot, ["Ros", "ros", "Vale ", "Mor", "VALE", "Xyz", None]),
    )
    assert rows(suggest_surnames(slots_df, table(spark, "people", PEOPLE))) == [
        ("mor", 1, 1, "moor"),
        ("ros", 2, 1, "ross"),
        ("vale ", 1, 1, "vale"),
        ("xyz", 1, 0, None),
    ]
