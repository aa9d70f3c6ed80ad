"""Example-based tests for parsing and analysing encoder exports of strength sets."""

import pytest

from pulsefold.plans import encoder
from tests.builders import START_TIME, make_encoder_export, rows, table


def make_exports_df(spark, *contents, name="squat_40kg_Ada Vale.csv"):
    return table(
        spark,
        "encoder_files",
        [(i, name, START_TIME, text) for i, text in enumerate(contents)],
    )


def make_lift_export(*speeds_and_forces) -> str:
    cells = "".join(f",1,1,{speed},0,{force},5" for speed, force in speeds_and_forces)
    return make_encoder_export(f"1{cells}", reps=len(speeds_and_forces))


def test_reps_are_concatenated_without_padding(spark):
    lines = [
        "1,1,1,0.1,2,500,50,2,2,0.2,3,600,120",
        "2,1,2,0.2,2,510,102,2,4,,NA",
        "3,2,4,0.3,1,490,147,,NA",
    ]
    assert rows(
        encoder.build_continuous_series(
            make_exports_df(spark, make_encoder_export(*lines, reps=2))
        )
    ) == [
        (0, 1, 1, 1, 1, 1, 0.1, 2, 500, 50),
        (0, 2, 2, 1, 1, 2, 0.2, 2, 510, 102),
        (0, 3, 3, 1, 2, 4, 0.3, 1, 490, 147),
        (0, 4, 1, 2, 2, 2, 0.2, 3, 600, 120),
        (0, 5, 2, 2, 2, 4, None, None, None, None),
    ]


def test_files_of_different_widths_are_sorted_numerically_per_file(spark):
    unsorted_export = make_encoder_export("?,1", "10,2", "9,3", "9,4")
    series_df = encoder.build_continuous_series(
        make_exports_df(spark, make_lift_export(*[(1, 1)] * 11), unsorted_export)
    )
    assert rows(series_df.filter("file_id = 0"), "time_index", "rep") == [
        (n, n) for n in range(1, 12)
    ]
    assert rows(series_df.filter("file_id = 1"), "time_index", "dist_mm") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]


def test_duplicate_measure_columns_resolve_to_leftmost(spark):
    csv_text = (
        "Force 1 (N),X,Force 01 (N),DIST.1..MM.,DIST.1....MM.\n"
        + "note\n" * 5
        + "500,7,1,2,3\n"
    )
    series_df = encoder.build_continuous_series(make_exports_df(spark, csv_text))
    assert rows(series_df, "time_in_rep", "force_n", "dist_mm", "dist_mm2") == [
        (7, 500, 2, 3)
    ]


def test_conversion_log_distinguishes_empty_and_rejected_files(spark):
    valid_export = make_lift_export((1, 1), (1, 1))
    files_df = make_exports_df(
        spark, valid_export, make_encoder_export(), valid_export.replace(",", ";"), None
    )
    log_df = encoder.build_conversion_log(
        files_df, encoder.build_continuous_series(files_df)
    )
    assert rows(log_df, "file_id", "status", "row_count", "reps") == [
        (0, "converted", 2, 2),
        (1, "empty", 0, 0),
        (2, "rejected", 0, 0),
        (3, "rejected", 0, 0),
    ]


def test_rep_at_exactly_80_percent_of_best_velocity_is_not_slow(spark):
    files_df = make_exports_df(
        spark, make_lift_export((0.9, 1), (1.0, 1), (0.8, 1), (0, 1), (0.75, 1))
    )
    loss_df = encoder.velocity_loss(
        encoder.summarise_reps(encoder.build_continuous_series(files_df))
    )
    assert rows(loss_df) == [(0, 4, 1.0, 0.75, 0.25, 5)]


def test_force_velocity_fit_estimates_maxima(spark):
    files_df = make_exports_df(
        spark, make_lift_export((0.5, 750), (1.0, 500)), make_lift_export((1.5, 250))
    )
    profile_df = encoder.fit_force_velocity_profile(
        encoder.summarise_reps(encoder.build_continuous_series(files_df)), files_df
    )
    ((lifter, exercise, *metrics),) = rows(profile_df)
    assert (lifter, exercise) == ("ada vale", "squat")
    assert metrics == pytest.approx([2, 3, 1000, -500, 0, 2, 500], abs=1e-4)
