"""Streaming tests that restart queries between inputs and replay micro-batches."""

import os
import time
from pathlib import Path

import pytest

from pulsefold.jobs import time_trials
from pulsefold.jobs.encoder import (
    AUDIT_TABLE,
    get_conversion_log,
    read_latest_file_status,
    read_converted,
)
from pulsefold.jobs.time_trials import LEDGER_TABLE, read_published_summary
from pulsefold.operators import tuning
from pulsefold.plans.weights import latest_weights
from pulsefold.session import DEFAULT_SPARK_CONF
from pulsefold.streaming import inboxes
from pulsefold.streaming.records import AppointmentCounts, LabAlerts, LiveWeights
from pulsefold.streaming.runner import drain, stream_table
from pulsefold.streaming.telemetry import (
    RiderSessions,
    TelemetryWindows,
    RideDaysWithWeight,
)
from tests.builders import (
    PEOPLE,
    RANGES,
    ROSTER,
    WEIGH_INS,
    after,
    day,
    make_encoder_export,
    list_data_files,
    make_panel,
    write_test_files,
    ride,
    rows,
    slot,
    stop,
    table,
    tcx,
)

ADA = "tt_1_Ada Vale.tcx"
BEN = "é+9%_2_Ben Ross.tcx"


class StreamHarness:
    """Manages the source directories and checkpoint for the stream under test."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.checkpoint = str(root / "checkpoint")

    def stream(self, name: str):
        return stream_table(self.spark, name, write_test_files(self.root / name, {}))

    def run(self, writer, **tables) -> None:
        """Append and process rows, then replay the last micro-batch to simulate crash recovery."""
        for name, records in tables.items():
            table(self.spark, name, records).write.mode("append").parquet(
                str(self.root / name)
            )
        self._drain(writer)
        # Delete the commit marker to simulate a crash just after the batch was written.
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(name) for name in list_data_files(commits_dir))
        for marker in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / marker).unlink()
        self._drain(writer)

    def _drain(self, writer) -> None:
        if isinstance(writer, inboxes.InboxStream):
            writer.drain(self.checkpoint)
        else:
            drain(self.spark, writer, self.checkpoint)


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ride_files_are_published_exactly_once(spark, store, tmp_path, deliveries):
    inbox = write_test_files(
        tmp_path / "inbox", {f"upload_id=1/{ADA}": tcx([200] * 4), "bad.tcx": "<"}
    )
    weights_df = latest_weights(table(spark, "weigh_ins", WEIGH_INS))
    archive = str(tmp_path / "archive")
    writer = inboxes.ride_inbox(
        store, weights_df, inbox=inbox, archive=archive, entered_by=7
    )
    with stop(time_trials, "publish_rides"):
        writer.drain(deliveries.checkpoint)
    with stop(time_trials, "archive_rides"):
        writer.drain(deliveries.checkpoint)
    assert len(list_data_files(inbox)) == 2
    deliveries.run(writer)

    write_test_files(
        Path(inbox), {f"upload_id=2/{ADA}": tcx([100] * 2), BEN: tcx([300] * 3)}
    )
    os.utime(Path(inbox, BEN), (1e9, 1e9))
    deliveries.run(writer)
    writer.drain(deliveries.checkpoint)

    assert rows(read_published_summary(store), "user_id", "samples", "avg_power_w") == [
        (1, 2, 100),
        (1, 4, 200),
        (2, 3, 300),
    ]
    assert rows(store.read("quarantine/ride files"), "file_name") == [("bad.tcx",)]
    assert (
        store.read(LEDGER_TABLE).count(),
        len(list_data_files(inbox)),
        len(list_data_files(archive)),
    ) == (4, 0, 4)


def test_reused_archived_file_name_is_ingested_as_new_ride(
    spark, store, tmp_path, deliveries
):
    inbox = write_test_files(tmp_path / "inbox", {ADA: tcx([200] * 4)})
    archive = str(tmp_path / "archive")
    weights_df = latest_weights(table(spark, "weigh_ins", WEIGH_INS))
    stream = inboxes.ride_inbox(
        store, weights_df, inbox=inbox, archive=archive, entered_by=7
    )
    stream.drain(deliveries.checkpoint)
    write_test_files(
        Path(inbox),
        {ADA: tcx([100] * 4), "_2_Ben Ross.tcx": tcx([300]), "empty.tcx": ""},
    )
    with stop(time_trials, "archive_rides"):
        stream.drain(deliveries.checkpoint)
    write_test_files(Path(inbox), {"tt_09:30_Ben Ross.tcx": tcx([400])})
    stream.drain(deliveries.checkpoint)

    rides_df = (
        store.read("Time Trial Raw").groupBy("upload_id", "file_name").avg("watts")
    )
    assert rows(rides_df, "avg(watts)") == [(100,), (200,), (300,), (400,)]
    assert rows(read_published_summary(store), "samples") == [(1,), (1,), (4,), (4,)]
    assert rows(store.read("quarantine/ride files"), "file_name") == [("empty.tcx",)]
    assert (len(list_data_files(inbox)), len(list_data_files(archive))) == (0, 5)


def test_running_stream_handles_reused_names_and_hidden_and_empty_files(
    spark, store, tmp_path
):
    inbox = write_test_files(tmp_path / "inbox", {ADA: tcx([200])})
    archive = str(tmp_path / "archive")
    write_test_files(Path(inbox), {"_2_Ben Ross.tcx": tcx([300]), "empty.tcx": ""})
    staged_file = Path(write_test_files(tmp_path / "later", {ADA: tcx([100])}), ADA)
    weights_df = latest_weights(table(spark, "weigh_ins", WEIGH_INS))
    query = inboxes.ride_inbox(
        store, weights_df, inbox=inbox, archive=archive, entered_by=7
    ).follow(1)

    def wait_until_archived() -> None:
        deadline = time.monotonic() + 120
        while os.listdir(inbox):
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        wait_until_archived()
        staged_file.rename(Path(inbox, ADA))
        wait_until_archived()
    finally:
        query.stop()
    assert rows(read_published_summary(store), "avg_power_w") == [
        (100,),
        (200,),
        (300,),
    ]
    assert rows(store.read("quarantine/ride files"), "file_name") == [("empty.tcx",)]


def test_running_stream_picks_up_first_weigh_in_of_new_rider(spark, store, tmp_path):
    def append_weigh_ins(records: list) -> None:
        table(spark, "weigh_ins", records).write.mode("append").parquet(
            str(tmp_path / "scale")
        )

    def upload_ride_and_wait(name: str) -> None:
        Path(write_test_files(tmp_path / "later", {name: tcx([200])}), name).rename(
            Path(inbox, name)
        )
        deadline = time.monotonic() + 120
        while os.listdir(inbox):
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    append_weigh_ins(WEIGH_INS[:1])
    inbox = write_test_files(tmp_path / "inbox", {})
    archive = str(tmp_path / "archive")
    weights_df = latest_weights(spark.read.parquet(str(tmp_path / "scale")))
    query = inboxes.ride_inbox(
        store, weights_df, inbox=inbox, archive=archive, entered_by=7
    ).follow(1)
    try:
        upload_ride_and_wait(ADA)
        append_weigh_ins(WEIGH_INS[1:])
        upload_ride_and_wait(BEN)
    finally:
        query.stop()
    assert rows(read_published_summary(store), "user_id", "weight_kg") == [
        (1, 52),
        (2, 80),
    ]


def test_output_is_removed_when_export_is_empty_invalid_or_missing(
    spark, tmp_path, deliveries
):
    exports = {
        f"file_id={n}/set.csv": make_encoder_export(f"1,{n}") for n in (1, 2, 3, 4)
    }
    source = write_test_files(tmp_path / "in", exports)
    target = str(tmp_path / "out")
    stream = inboxes.build_encoder_inbox(spark, source, target, withdraw_missing=True)

    def drain_and_collect() -> tuple[list, list]:
        stream.drain(deliveries.checkpoint)
        status_by_file = dict(
            rows(read_latest_file_status(spark, target), "file_id", "status")
        )
        return list(status_by_file.values()), rows(
            read_converted(spark, target), "dist_mm"
        )

    stream.drain(deliveries.checkpoint)
    write_test_files(
        Path(source),
        {"file_id=1/set.csv": make_encoder_export(), "file_id=2/set.csv": "a;b"},
    )
    moved_file = Path(source, "file_id=3/set.csv").rename(tmp_path / "away.csv")
    assert drain_and_collect() == (
        ["empty", "rejected", "withdrawn", "converted"],
        [(4,)],
    )
    moved_file.rename(Path(source, "file_id=3/set.csv"))
    assert drain_and_collect() == (
        ["empty", "rejected", "converted", "converted"],
        [(3,), (4,)],
    )


def test_exports_are_converted_exactly_once(spark, tmp_path, deliveries):
    source = write_test_files(
        tmp_path / "in",
        {"file_id=1/a.csv": make_encoder_export("1,5"), "file_id=2/b.csv": "a;b"},
    )
    target = str(tmp_path / "out")
    writer = inboxes.build_encoder_inbox(spark, source, target)
    deliveries.run(writer)
    write_test_files(
        Path(source),
        {
            "file_id=3/_a.csv": make_encoder_export("1,6"),
            "file_id=4/09:30.csv": make_encoder_export(),
            "file_id=5/empty.csv": "",
        },
    )
    writer.drain(deliveries.checkpoint)

    audit_df = get_conversion_log(spark, target).read(AUDIT_TABLE)
    assert rows(audit_df, "file_id", "status") == list(
        enumerate(["converted", "rejected", "converted", "empty", "rejected"], 1)
    )
    assert rows(read_converted(spark, target), "file_id", "dist_mm") == [(1, 5), (3, 6)]


def test_live_weights_persist_state_in_rocksdb(spark, tmp_path, deliveries, configure):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: DEFAULT_SPARK_CONF[provider_key]})
    weights = LiveWeights(spark, str(tmp_path / "weights"))
    writer = weights.follow(deliveries.stream("weigh_ins"))
    deliveries.run(writer, weigh_ins=WEIGH_INS[2:])
    assert rows(weights.read(), "user_id", "weight") == [(1, 51), (2, 80)]
    deliveries.run(writer, weigh_ins=WEIGH_INS[:3])
    assert rows(
        weights.read(), "entry_id", "weight", "lowest_weight", "highest_weight"
    ) == [
        (2, 50, 50, 52),
        (5, 80, 80, 80),
    ]


def test_late_trackpoint_is_counted_in_its_window(spark, tmp_path, deliveries):
    windows = TelemetryWindows(spark, str(tmp_path / "windows"))
    writer = windows.follow(deliveries.stream("trackpoints"))
    points = ride(ADA, [0, 30, 10**7, 29.9, 1, None], watts=[100, 1, 2, 300, None, 9])
    deliveries.run(writer, trackpoints=points[:3])
    deliveries.run(writer, trackpoints=points[3:])
    assert rows(
        windows.read(),
        "window_start",
        "points",
        "avg_watts",
        "max_watts",
        "avg_heart_rate",
    ) == [
        (after(0), 3, 200, 300, None),
        (after(30), 1, 1, 1, None),
        (after(10**7 - 10), 1, 2, 2, None),
    ]


def test_single_day_batch_writes_one_partition(spark, tmp_path, deliveries):
    points_df, weigh_ins_df, slots_df = map(
        deliveries.stream, ("trackpoints", "weigh_ins", "booking_slots")
    )
    people_df = table(spark, "people", PEOPLE)
    writers = {
        "windows": TelemetryWindows(spark, str(tmp_path / "windows")).follow(points_df),
        "days": RideDaysWithWeight(spark, str(tmp_path / "days")).follow(
            points_df, weigh_ins_df
        ),
        "counts": AppointmentCounts(spark, str(tmp_path / "counts")).follow(
            slots_df, people_df
        ),
    }
    records_by_table = {
        "trackpoints": [
            point for n in range(30) for point in ride(f"tt_1_R{n}.tcx", [60 * n])
        ],
        "booking_slots": [slot("Vale", site_id=n) for n in range(30)],
    }
    for name, records in records_by_table.items():
        table(spark, name, records).write.mode("append").parquet(str(tmp_path / name))
    for name, writer in writers.items():
        drain(spark, writer, f"{deliveries.checkpoint}/{name}")
        assert len(list(tmp_path.glob(f"{name}/*/_part=*"))) == 1


def test_late_trackpoint_merges_two_sessions(spark, tmp_path, deliveries):
    sessions = RiderSessions(spark, str(tmp_path / "sessions"))
    writer = sessions.follow(deliveries.stream("trackpoints"))
    deliveries.run(
        writer, trackpoints=ride(ADA, [-0.5, 0.25, 3600.25, 5400.250001], watts=100)
    )
    assert sessions.read().count() == 3
    deliveries.run(
        writer,
        trackpoints=ride(ADA.upper().replace("TCX", "tcx"), [1800.25], watts=500),
    )
    assert rows(
        sessions.read(), "about", "session_start", "session_end", "points", "avg_watts"
    ) == [
        ("ada vale", after(-0.5), after(3600.25), 4, 200),
        ("ada vale", after(5400.250001), after(5400.250001), 1, 100),
    ]


def test_rides_join_weigh_ins_regardless_of_arrival_order(spark, tmp_path, deliveries):
    ride_days = RideDaysWithWeight(spark, str(tmp_path / "days"))
    writer = ride_days.follow(
        deliveries.stream("trackpoints"), deliveries.stream("weigh_ins")
    )
    first_weigh_ins = [(9, 2, "Ben Ross", "04/10/2023", 100)]
    deliveries.run(
        writer, trackpoints=ride(ADA, [0], watts=200), weigh_ins=first_weigh_ins
    )
    assert rows(ride_days.read(), "about", "watts_kg") == [("ada vale", None)]
    second_weigh_ins = [
        (7, 1, "ADA VALE", "4/10/2023", 50),
        (8, 2, "Ben Ross", "04/10/2023", 80),
    ]
    deliveries.run(
        writer, trackpoints=ride(BEN, [0], watts=400), weigh_ins=second_weigh_ins
    )
    assert rows(ride_days.read(), "about", "points", "watts_kg") == [
        ("ada vale", 1, 4),
        ("ben ross", 1, 5),
    ]


def test_appointment_counts_deduplicate_resent_slots(
    spark, tmp_path, deliveries, monkeypatch
):
    # Simulate a people table that is too large to broadcast.
    monkeypatch.setattr(tuning, "_FEW_ROWS", 0)
    counts = AppointmentCounts(spark, str(tmp_path / "counts"))
    writer = counts.follow(
        deliveries.stream("booking_slots"), table(spark, "people", PEOPLE)
    )
    deliveries.run(
        writer, booking_slots=[slot("Vale"), slot("Nobody"), slot("Ross", date="soon")]
    )
    deliveries.run(
        writer,
        booking_slots=[slot("VALE", date="9/10/2023"), slot("TBC"), slot("Moor")],
    )
    assert rows(counts.read()) == [(1, "physio", day("2023-10-09"), 4, 1)]


def test_lab_alerts_deduplicate_resent_reports(spark, tmp_path, deliveries):
    alerts = LabAlerts(spark, str(tmp_path / "alerts"))
    static_tables = {"lab_roster": ROSTER, "people": PEOPLE, "lab_ranges": RANGES}
    writer = alerts.follow(
        deliveries.stream("lab_panels"),
        *[table(spark, *entry) for entry in static_tables.items()],
    )
    deliveries.run(
        writer,
        lab_panels=[
            make_panel(1, "R1", ferritin="9"),
            make_panel(2, "R2", ferritin="90"),
        ],
    )
    deliveries.run(
        writer,
        lab_panels=[
            make_panel(3, "R1", ferritin="9.0"),
            make_panel(4, "R1", ferritin="12"),
        ],
    )
    assert rows(alerts.read(), "user_id", "value_text", "abnormal") == [
        (1, "12", "Low"),
        (1, "9", "Low"),
    ]
