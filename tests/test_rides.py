"""Example-based tests for the time trial transformations."""

import math

import pytest
from pyspark.sql import functions as F

from pulsefold.operators.smoothing import MAX_SERIES_ROWS_CONF
from pulsefold.plans.rides import power, quality, riders
from pulsefold.plans.rides.trials import (
    TrialProtocol,
    trial_daily_summary,
    trial_samples,
)
from pulsefold.plans.weights import get_daily_weights, latest_weights
from pulsefold.queries.rides.results import ride_file_points
from pulsefold.queries.rides.steps import flatten_struct
from tests.builders import WEIGH_INS, day, ride, rows, table, parse_utc

ADA = "tt_1_Ada Vale.tcx"
BEN = "tt_2_Ben Ross.tcx"
CAI = "tt_3_Cai Moor.tcx"
SECONDS = range(181)


@pytest.fixture(scope="module")
def weights(spark):
    return latest_weights(table(spark, "weigh_ins", WEIGH_INS))


@pytest.fixture(scope="module")
def trials(spark):
    ada_points = ride(
        ADA,
        SECONDS,
        distance_meters=[10 * i for i in SECONDS],
        watts=[200 + i for i in SECONDS],
        heart_rate=[None, *[150, 160] * 90],
    )
    ben_points = ride(
        BEN, SECONDS, distance_meters=[11 * i for i in SECONDS], watts=320
    )
    return table(
        spark, "trackpoints", [*ada_points, *ben_points, *ride(CAI, SECONDS, watts=180)]
    )


def test_samples_of_matched_riders_are_enriched(trials, weights):
    samples_df = trial_samples(trials, weights)
    assert rows(samples_df.groupBy("rider").count()) == [
        ("Ada Vale", 181),
        ("Ben Ross", 181),
    ]
    midpoint = samples_df.filter("user_id = 1 AND time_secs = 90").first()
    assert (midpoint.mean_watts, midpoint.watts_kg, midpoint.test_pct) == (
        290,
        5.8,
        0.5,
    )
    assert (midpoint.firstname, midpoint.surname, midpoint.ride_date) == (
        "ada",
        "vale",
        "04/10/2023",
    )
    assert midpoint.smoothed_watts == pytest.approx(290)


def test_protocol_sets_duration_and_season(trials, weights):
    last_samples_df = trial_samples(
        trials, weights, TrialProtocol(60, "2024-25")
    ).filter("time_secs = 180")
    assert (
        rows(last_samples_df, "test_type", "test_pct", "profiling")
        == [("TT 60 s", 3, "2024-25")] * 2
    )


def test_summary_uses_latest_weight_even_if_recorded_after_ride(trials, weights):
    assert rows(trial_daily_summary(trials, weights)) == [
        ("Ada Vale", "04/10/2023", 1, "Bike", 50, 1800, 180, 160, 155, 290),
        ("Ben Ross", "04/10/2023", 2, "Bike", 80, 1980, 180, None, None, 320),
    ]


def test_summary_splits_ride_at_midnight_and_keeps_null_timestamps(spark, weights):
    overnight_points = ride(
        ADA,
        [0, 2, None],
        start=parse_utc("2023-10-04 23:59:59"),
        watts=[100, math.nan, 300],
    )
    summary_df = trial_daily_summary(
        table(spark, "trackpoints", overnight_points), weights
    )
    assert rows(summary_df, "ride_date", "time_s", "avg_power_w") == [
        (None, None, 300),
        ("04/10/2023", 0, 100),
        ("05/10/2023", 2, None),
    ]


@pytest.mark.parametrize("max_series_rows", [1000, 100], ids=["in task", "tiled"])
def test_riders_with_same_name_each_match_all_samples(
    spark, configure, trials, max_series_rows
):
    configure({MAX_SERIES_ROWS_CONF: max_series_rows})
    same_name_weigh_ins = [
        (1, 1, "Ada Vale", "01/09/2023", 50),
        (2, 9, "ADA VALE", "01/09/2023", 58),
    ]
    samples_df = trial_samples(
        trials, latest_weights(table(spark, "weigh_ins", same_name_weigh_ins))
    )
    max_error = F.max(F.round(F.abs(F.col("smoothed_watts") - F.col("watts")), 6))
    assert rows(
        samples_df.groupBy("user_id").agg(F.count("smoothed_watts"), max_error)
    ) == [
        (1, 181, 0),
        (9, 181, 0),
    ]


def test_quality_audit_counts_timestamp_anomalies(spark):
    faulty_points = ride(ADA, [0, 5, None, 4, 4, 6.5], watts=[1, 1, 1, math.inf, 1, 1])
    assert rows(
        quality.ride_quality_audit(table(spark, "trackpoints", faulty_points))
    ) == [(1, ADA, 6, 1, 1, 6, 1, 1, 1, 4, False)]


def test_duplicate_rides_require_same_values_order_and_columns(spark):
    renumbered_points = [
        {**p, "point_seq": p["point_seq"] * 10}
        for p in ride("zz", [0, 1], watts=[5, math.nan])
    ]
    other_points = [
        *ride("a copy", [0, 1], watts=[5, None]),
        *ride("reversed", [1, 0], watts=[None, 5]),
        *ride("other column", [0, 1], speed=[5, None]),
    ]
    duplicates_df = quality.duplicate_rides(
        table(spark, "trackpoints", [*renumbered_points, *other_points])
    )
    assert rows(duplicates_df) == [
        (1, "a copy", 1, "zz", False, 2, 2),
        (1, "zz", 1, "zz", True, 2, 2),
    ]


def test_power_curve_spans_hour_boundary_and_breaks_ties_by_earliest_window(spark):
    seconds = range(3700)
    watts = [400.1 if 3590 <= second < 3620 else 200.1 for second in seconds]
    curve_df = power.power_curve(
        table(spark, "trackpoints", ride(ADA, seconds, watts=watts))
    )
    assert rows(curve_df, "duration_secs", F.round("best_watts", 3), "end_secs") == [
        (5, 400.1, 3594),
        (15, 400.1, 3604),
        (30, 400.1, 3619),
        (60, 300.1, 3619),
        (180, 233.433, 3619),
    ]


def test_score_trials_computes_end_power_and_work(trials):
    scores_df = power.score_trials(
        trials.filter((F.col("file_name") == ADA) | (F.col("point_seq") < 181))
    )
    assert rows(
        scores_df, "file_name", "avg_power", "peak_power", "end_power", "work_j"
    ) == [(ADA, 290, 380, 365.5, 290 * 180)]


def test_resampling_interpolates_only_short_gaps(spark):
    points_with_gaps = ride(
        ADA, [0, 0.5, 2.5, 2.5, 13, 13.2], watts=[None, 100, 200, 400, 50, 60]
    )
    resampled_df = power.ride_resample(table(spark, "trackpoints", points_with_gaps))
    assert rows(resampled_df, "elapsed_sec", "watts", "filled") == [
        (1, 150, True),
        (2, 250, True),
        (13, 50, False),
    ]


def test_heart_rate_zone_lower_bound_is_inclusive(spark, weights):
    points = ride(ADA, [0, 10, 11, 30, 31], heart_rate=[119, 120, 180, 0, 200])
    zones_df = riders.heart_rate_zones(table(spark, "trackpoints", points), weights)
    assert rows(zones_df, "hr_zone", "points", "zone_secs") == [
        (1, 1, 10),
        (2, 1, 1),
        (5, 2, 0),
    ]


def test_asof_weight_ignores_later_weigh_ins(spark, trials, weights):
    daily_weights_df = get_daily_weights(table(spark, "weigh_ins", WEIGH_INS))
    asof_df = riders.trial_weight_asof(trials, weights, daily_weights_df)
    assert rows(
        asof_df, "user_id", "weighed_on", "watts_kg_then", "watts_kg_latest"
    ) == [
        (1, day("2023-09-01"), 5.8, 5.8),
        (2, None, None, 4),
    ]


def test_every_flattened_row_is_a_trackpoint_or_quarantined_file(
    spark, data_dir, store
):
    flattened_df = flatten_struct(spark, data_dir)
    points_df = ride_file_points(spark, data_dir, store.root)
    assert rows(flattened_df.filter("problem IS NULL"), *points_df.columns) == rows(
        points_df
    )
    quarantine_columns = ["upload_id", "file_name", "problem"]
    unreadable_files = rows(
        flattened_df.dropna(subset=["problem"]), *quarantine_columns
    )
    assert (
        rows(store.read("quarantine/ride files"), *quarantine_columns)
        == unreadable_files
    )
