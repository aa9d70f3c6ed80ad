"""Data skew tests: a hot key must not change how other keys are processed."""

import pytest

from pulsefold import workspace
from pulsefold.operators.groups import MAX_GROUP_ROWS_CONF
from pulsefold.operators.smoothing import MAX_SERIES_ROWS_CONF
from pulsefold.plans.rides.power import ride_resample
from pulsefold.plans.rides.quality import ride_quality_audit
from pulsefold.plans.rides.smoothing import smoothed_power
from pulsefold.plans.rides.trials import trial_samples
from pulsefold.plans.weights import latest_weights, weight_outliers
from tests.builders import WEIGH_INS, ride, rows, table
from tests.comparison import assert_same_table

HOT_KEY_FILE_NAME = "tt_1_Ada Vale.tcx"


@pytest.fixture
def scratch_tables(monkeypatch) -> list:
    """Capture every scratch table written during the test."""
    written_dfs, original_store = [], workspace._store

    def spy(*args):
        written_dfs.append(original_store(*args))
        return written_dfs[-1]

    monkeypatch.setattr(workspace, "_store", spy)
    return written_dfs


def samples(points):
    return trial_samples(
        points, latest_weights(table(points.sparkSession, "weigh_ins", WEIGH_INS))
    )


@pytest.mark.parametrize(
    "work", [smoothed_power, samples, ride_quality_audit, ride_resample]
)
def test_only_hot_key_trackpoints_are_written_to_scratch(
    spark, configure, scratch_tables, work
):
    point_counts = {
        HOT_KEY_FILE_NAME: 150,
        "tt_2_Ben Ross.tcx": 100,
        "tt_3_Ben Ross.tcx": 60,
    }
    watts = [second**2 % 97 for second in range(150)]
    rides = [
        ride(name, range(count), watts=watts) for name, count in point_counts.items()
    ]
    points_df = table(
        spark, "trackpoints", [point for ride_points in rides for point in ride_points]
    )
    expected = work(points_df).toArrow()
    configure({MAX_GROUP_ROWS_CONF: 100, MAX_SERIES_ROWS_CONF: 100})
    assert_same_table(work(points_df).toArrow(), expected)
    trackpoint_dfs = [
        df for df in scratch_tables if {"file_name", "point_time"} <= set(df.columns)
    ]
    assert {name for df in trackpoint_dfs for name in rows(df, "file_name")} == {
        (HOT_KEY_FILE_NAME,)
    }


def test_only_hot_key_weigh_ins_are_written_to_scratch(
    spark, configure, scratch_tables
):
    hot_key_rows = [
        (100 + n, 9, "Guest", "01/09/2023", 60 if n else 132) for n in range(20)
    ]
    configure({MAX_GROUP_ROWS_CONF: 10})
    outliers_df = weight_outliers(
        table(spark, "weigh_ins", [*WEIGH_INS, *hot_key_rows])
    )
    assert rows(outliers_df, "entry_id", "median_kg") == [(100, 60)]
    assert {user_id for df in scratch_tables for user_id in rows(df, "user_id")} == {
        (9,)
    }
