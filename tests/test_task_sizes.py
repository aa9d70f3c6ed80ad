"""Tests that the number of rows per sort task stays roughly constant as the input grows."""

import pytest
from pyspark.sql import functions as F

from pulsefold import workspace
from pulsefold.jobs.held_rides import PendingRideStore
from pulsefold.operators import tuning
from pulsefold.operators.groups import MAX_GROUP_ROWS_CONF
from pulsefold.operators.smoothing import MAX_SERIES_ROWS_CONF
from pulsefold.plans import association
from pulsefold.plans.rides import power, quality, reliability, riders, smoothing, trials
from pulsefold.plans.weights import latest_weights
from pulsefold.queries.labs.results import lab_full_report
from pulsefold.sinks.forms import FormStore
from pulsefold.sinks.reports import read_report_records, write_report
from tests.builders import WEIGH_INS, after, ride, rows, table
from tests.comparison import assert_same_table

TASK_ROWS_CONF = "spark.pulsefold.taskRows"
RIDES, RIDE_POINTS = 48, 190


@pytest.fixture(autouse=True)
def small_tasks(configure):
    """Configure too few shuffle partitions and a target task size of four rides."""
    configure({"spark.sql.shuffle.partitions": 2, TASK_ROWS_CONF: 4 * RIDE_POINTS})


@pytest.fixture(scope="module")
def points(spark):
    """Return synthetic trackpoints for one rider's full-length time trials."""
    records = []
    for ride_index in range(RIDES):
        watts = [200.0 + ride_index + second**2 % 97 for second in range(RIDE_POINTS)]
        file_name = f"tt_{ride_index}_Ada Vale.tcx"
        records += ride(
            file_name, range(RIDE_POINTS), watts=watts, arrived_at=after(3600)
        )
    return table(spark, "trackpoints", records)


@pytest.fixture
def weights(spark):
    return latest_weights(table(spark, "weigh_ins", WEIGH_INS))


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture the source DataFrame of every scratch table written during the test."""
    captured_dfs = []
    original_store = workspace._store

    def spy(df, directory):
        captured_dfs.append(df)
        return original_store(df, directory)

    monkeypatch.setattr(workspace, "_store", spy)
    return captured_dfs


def assert_tasks_balanced(df) -> None:
    """Assert that no task in the final stage produces more than a third of the rows."""
    partition_sizes = [
        size for (size,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def assert_balanced_and_unchanged(configure, build_df) -> None:
    result_df = build_df().localCheckpoint()
    assert_tasks_balanced(result_df)
    configure({TASK_ROWS_CONF: 10**9})
    assert_same_table(result_df.toArrow(), build_df().toArrow())


def assert_twelve_partition_shuffles(dfs: list, shuffles: int = 1) -> None:
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert plans.count(", 12), REPARTITION_BY_NUM") == shuffles


def test_power_curve_partitions_scale_with_input(configure, points):
    assert_balanced_and_unchanged(configure, lambda: power.power_curve(points))


def test_per_ride_steps_share_one_shuffle(points):
    assert_twelve_partition_shuffles([power.power_curve(points)])


def test_resampling_partitions_scale_with_skewed_input(spark, configure, points):
    hot_ride_df = table(
        spark, "trackpoints", ride("tt_1_Guest.tcx", range(300), watts=150.0)
    )
    configure({MAX_GROUP_ROWS_CONF: 200})
    assert_balanced_and_unchanged(
        configure, lambda: power.ride_resample(points.union(hot_ride_df))
    )


def test_end_power_partitions_scale_with_input(configure, points):
    assert_balanced_and_unchanged(configure, lambda: power.score_trials(points))


def test_reliability_repartitions_for_scoring_and_duplicate_detection(points, stored):
    assert rows(reliability.trial_reliability(points), "rides") == [(RIDES,)] * 5
    assert_twelve_partition_shuffles(stored, shuffles=2)


def test_leaderboard_partitions_scale_with_input(points, weights, stored):
    assert set(rows(riders.trial_leaderboard(points, weights), "trials")) == {(RIDES,)}
    assert_twelve_partition_shuffles(stored)


def test_progression_partitions_scale_with_input(points, weights, stored):
    assert max(rows(riders.trial_progression(points, weights), "trial_no")) == (RIDES,)
    assert_twelve_partition_shuffles(stored)


def test_blood_result_matching_partitions_scale_with_input(spark, configure):
    people_df = (
        spark.range(600).toDF("user_id").withColumn("day", F.lit(after(0).date()))
    )
    result_col = F.struct(
        "day", F.lit("male").alias("sex"), (F.col("user_id") / 2).alias("value")
    )
    ride_days_df = people_df.withColumn("power", F.lit(4.0))
    lab_results_df = people_df.withColumns(
        {"test": F.lit("ferritin"), "result": result_col}
    )
    assert_balanced_and_unchanged(
        configure,
        lambda: association._match_nearest_results(ride_days_df, lab_results_df),
    )


def test_full_report_partitions_scale_with_result_count(
    spark, configure, small_data_dir
):
    configure({TASK_ROWS_CONF: 100})
    report_df = lab_full_report(spark, small_data_dir)
    assert report_df.rdd.getNumPartitions() >= report_df.count() / 100
    configure({TASK_ROWS_CONF: 10**9})
    assert report_df.collect() == lab_full_report(spark, small_data_dir).collect()


def test_release_partitions_scale_with_input(
    spark, configure, monkeypatch, store, points
):
    published_dfs = []
    original_publish = FormStore.publish

    def spy(self, form, samples_df, *args):
        published_dfs.append(samples_df.localCheckpoint())
        return original_publish(self, form, published_dfs[-1], *args)

    monkeypatch.setattr(FormStore, "publish", spy)
    monkeypatch.setattr(tuning, "_FEW_ROWS", 0)
    monkeypatch.setattr(tuning, "_SMALL_BYTES_PER_CORE", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ride_without_weight = ride(
        "tt_1_Guest.tcx", range(5), watts=150.0, arrived_at=after(3600)
    )
    input_df = points.union(table(spark, "trackpoints", ride_without_weight))
    weigh_ins_df = table(
        spark, "weigh_ins", [(1, 1, "Ada Vale", "01/09/2023", 60.0, after(0))]
    )
    for _ in range(2):
        PendingRideStore(store).release(input_df, weigh_ins_df, entered_by=7)
    assert_tasks_balanced(published_dfs[0])
    outcomes = rows(PendingRideStore(store).outcomes(), "status", "samples")
    assert outcomes == [("held", 0), *[("on_arrival", RIDE_POINTS)] * RIDES]


def test_audit_partitions_scale_with_input(configure, points):
    assert_balanced_and_unchanged(configure, lambda: quality.ride_quality_audit(points))


def test_smoothing_partitions_scale_with_input(configure, points):
    assert_balanced_and_unchanged(configure, lambda: smoothing.smoothed_power(points))


def test_interpolation_partitions_scale_with_skewed_input(spark, configure, points):
    long_ride_df = table(
        spark, "trackpoints", ride("tt_1_Guest.tcx", range(300), watts=150.0)
    )
    configure({MAX_SERIES_ROWS_CONF: 200})
    assert_balanced_and_unchanged(
        configure,
        lambda: smoothing.smoothed_power(
            points.union(long_ride_df), method="interpolated"
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_trial_sample_partitions_scale_with_input(
    configure, monkeypatch, points, weights, broadcast_bytes
):
    monkeypatch.setattr(tuning, "_SMALL_BYTES_PER_CORE", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    assert_balanced_and_unchanged(
        configure, lambda: trials.trial_samples(points, weights)
    )


def test_read_report_records_splits_text_once(spark, tmp_path):
    notes_df = spark.createDataFrame(
        [("two\nlines",), ('a "word"',), (None,)], "note string"
    )
    records_df = read_report_records(
        spark, write_report(notes_df, str(tmp_path), "notes")
    )
    assert (
        records_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )
    assert rows(records_df) == [
        (0, '"note"'),
        (1, '"two\nlines"'),
        (2, '"a ""word"""'),
        (3, "NA"),
    ]
