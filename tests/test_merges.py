"""Tests that merges are order-independent, idempotent and safe to retry after a failure."""

import re

import pytest

from pulsefold.jobs.merges import Bookings, CurrentResults, DailySummary, LatestWeights
from pulsefold.plans.labs.amendments import merge_amended_results
from pulsefold.plans.weights import latest_weights
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.streaming.runner import drain, stream_table
from pulsefold.streaming.telemetry import RiderSessions
from tests.builders import WEIGH_INS, after, make_panel, ride, rows, stop, table

ADA = "tt_1_Ada Vale.tcx"
BEN = "tt_2_Ben Ross.tcx"
SECONDS_PER_DAY = 86_400


def test_late_weigh_in_overwrites_only_if_it_takes_precedence(spark, tmp_path):
    weights_table = LatestWeights(spark, str(tmp_path))
    weights_table.merge(table(spark, "weigh_ins", [WEIGH_INS[2], WEIGH_INS[4]]))
    snapshot_df = weights_table.read()
    late_records = [
        WEIGH_INS[1],
        (20, 2, "Ben Ross", "01/08/2023", 70),
        (21, 3, "Cai Moor", "01/08/2023", 60),
    ]
    for _ in range(2):
        weights_table.merge(table(spark, "weigh_ins", late_records))
        assert rows(
            weights_table.changes_since(snapshot_df),
            "user_id",
            "weight",
            "action",
            "previous_weight",
        ) == [
            (1, 50, "updated", 51),
            (2, 80, "unchanged", 80),
            (3, 60, "inserted", None),
        ]


def test_re_exported_ride_replaces_its_daily_rows_after_partial_failure(
    spark, tmp_path
):
    weights_df = latest_weights(table(spark, "weigh_ins", WEIGH_INS))
    summary = DailySummary(spark, str(tmp_path))
    initial_points = [
        *ride(ADA, [0, SECONDS_PER_DAY, None], watts=100),
        *ride(ADA, [9], 2, watts=200),
        *ride(BEN, [0], watts=50),
    ]
    summary.start(table(spark, "trackpoints", initial_points), weights_df)

    updates_df = table(
        spark, "trackpoints", ride(ADA, [0, 2 * SECONDS_PER_DAY], watts=400)
    )
    with stop(KeyedTable, "upsert", after_calls=1):
        summary.merge(updates_df, weights_df)
    for _ in range(2):
        summary.merge(updates_df, weights_df)
        assert rows(
            summary.read(), "user_id", "ride_date", "avg_power_w", "from_inbox"
        ) == [
            (1, "04/10/2023", 300, True),
            (1, "06/10/2023", 400, True),
            (2, "04/10/2023", 50, False),
        ]


def test_feed_versions_can_be_merged_in_any_order(spark, tmp_path):
    def make_feed_version(file_id: int, arrival_seconds: int, *surnames: str):
        text = "user_id,Coach\n" + "".join(f"{surname},Lee\n" for surname in surnames)
        return file_id, 1, "coach_appts_2023-10-09.csv", after(arrival_seconds), text

    files = [
        make_feed_version(7, 0, "Vale", "Ross"),
        make_feed_version(5, 1, "Ross"),
        make_feed_version(6, 1, "VALE", "NA"),
    ]
    bookings = Bookings(spark, str(tmp_path))
    bookings.merge(table(spark, "booking_files", files[1:2]))
    with stop(KeyedTable, "upsert", after_calls=1):
        bookings.merge(table(spark, "booking_files", files))
    for _ in range(2):
        bookings.merge(table(spark, "booking_files", files))
        assert rows(
            bookings.read(), "surname_key", "status", "first_file_id", "last_file_id"
        ) == [
            (None, "added", 6, 6),
            ("ross", "cancelled", 7, 5),
            ("vale", "kept", 7, 6),
        ]


def test_lab_results_merge_handles_late_and_replayed_batches(spark, store):
    panels = [
        make_panel(1, "R1", crp="9", lh="4"),
        make_panel(2, "R1", crp="0.9"),
        make_panel(3, "R2", lh="5"),
        make_panel(4, None),
    ]
    current_results = CurrentResults(spark, store.root)
    for run_id, batch in [
        ("first", panels[1:]),
        ("late", panels[:1]),
        ("first", panels[1:]),
    ]:
        current_results.merge(table(spark, "lab_panels", batch), run_id)
    assert rows(current_results.read()) == rows(
        merge_amended_results(table(spark, "lab_panels", panels))
    )
    assert rows(store.read("quarantine/panels"), "panel_id") == [(4,)]


def load_weights(spark, folder: str, numbers) -> None:
    records = [(n, n, f"Person {n}", "01/09/2023", 60) for n in numbers]
    LatestWeights(spark, folder).merge(table(spark, "weigh_ins", records))


def load_summary(spark, folder: str, numbers) -> None:
    summary = DailySummary(spark, folder)
    points = [ride(ADA, [n * SECONDS_PER_DAY], n)[0] for n in numbers]
    load_fn = summary.merge if summary.is_started() else summary.start
    load_fn(
        table(spark, "trackpoints", points),
        latest_weights(table(spark, "weigh_ins", WEIGH_INS)),
    )


def load_bookings(spark, folder: str, numbers) -> None:
    text = "user_id,Coach\nVale,Lee"
    base_file_id = 100 * len(numbers)
    names = {n: f"coach_appts_{after(7 * n * SECONDS_PER_DAY):%F}.csv" for n in numbers}
    files = [(base_file_id + n, 1, name, after(0), text) for n, name in names.items()]
    Bookings(spark, folder).merge(table(spark, "booking_files", files))


def load_results(spark, folder: str, numbers) -> None:
    panels = [make_panel(n, "R1", after(n * SECONDS_PER_DAY), crp="1") for n in numbers]
    CurrentResults(spark, folder).merge(table(spark, "lab_panels", panels), "run")


def load_sessions(spark, folder: str, numbers) -> None:
    points_df = table(
        spark, "trackpoints", [ride(f"Rider {n}.tcx", [0])[0] for n in numbers]
    )
    points_df.write.parquet(f"{folder}/points", "append")
    stream_df = stream_table(spark, "trackpoints", f"{folder}/points")
    writer = RiderSessions(spark, f"{folder}/sessions").follow(stream_df)
    drain(spark, writer, f"{folder}/checkpoint")


@pytest.mark.parametrize(
    "load", [load_weights, load_summary, load_bookings, load_results, load_sessions]
)
def test_single_key_merge_reads_one_partition_per_table(
    spark, tmp_path, monkeypatch, load
):
    load(spark, str(tmp_path), range(24))
    partitions_read = set()
    original_read = KeyedTable._read

    def spy_read(*args):
        df = original_read(*args)
        partitions_read.update(
            re.findall(r"(\w+)/[^/]+/_part=(\d+)", " ".join(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(KeyedTable, "_read", spy_read)
    load(spark, str(tmp_path), [5])
    assert len(list(tmp_path.glob("*/000001*/_part=*"))) > 4
    assert partitions_read and len(partitions_read) == len(dict(partitions_read))
