"""Tests for the daily time-trial job, which publishes one run per day."""

import datetime as dt
from pathlib import Path
from unittest.mock import Mock

from pyspark.sql import functions as F

from pulsefold.functions.dates import timestamp_from_minutes
from pulsefold.jobs import daily_rides
from pulsefold.jobs.daily_rides import read_daily_summaries, upload_daily_rides
from pulsefold.plans.rides import trials
from pulsefold.plans.rides.release import (
    select_end_of_day_weigh_ins,
    join_weights_as_of,
    build_weight_intervals,
)
from tests.builders import (
    day,
    list_data_files,
    make_df,
    write_test_files,
    rows,
    stop,
    table,
    tcx,
    parse_utc,
)

WEIGH_INS = [
    (1, 1, "Ada Vale", "01/09/2023", 50, parse_utc("2023-10-04T23:59:59.999999")),
    (2, 1, "Ada Vale", "02/09/2023", 40, parse_utc("2023-10-05T00:00")),
    (3, 2, "Ben Ross", "01/09/2023", 80, parse_utc("2023-10-05T20:00")),
    (4, 1, "Ada Moor", "03/09/2023", 45, parse_utc("2023-10-06T08:00")),
]


def make_arrival_path(arrived_at: str, upload_id: int, rider: str) -> str:
    micros = int(parse_utc(arrived_at).timestamp()) * 10**6
    return f"upload_id={upload_id}/arrived_us={micros}/tt_1_{rider}.tcx"


def test_each_day_uses_point_in_time_weights_regardless_of_batching(
    spark, store, tmp_path
):
    def upload(files: dict, last_day: dt.date | None = None) -> None:
        inbox = write_test_files(tmp_path / "inbox", files)
        archive = str(tmp_path / "archive")
        weigh_ins_df = table(spark, "weigh_ins", WEIGH_INS * 2)
        upload_daily_rides(
            store,
            weigh_ins_df,
            inbox=inbox,
            archive=archive,
            entered_by=7,
            last_day=last_day,
        )

    assert rows(read_daily_summaries(store)) == []
    renamed_rider_path = make_arrival_path("2023-10-06T07:00", 3, "Ada Vale")
    files = {
        make_arrival_path("2023-10-04T10:00", 1, "Ada Vale"): tcx([200] * 2),
        make_arrival_path("2023-10-04T10:00", 1, "Ben Ross"): tcx([999]),
        make_arrival_path("2023-10-05T00:00", 2, "Ada Vale"): tcx([200]),
        make_arrival_path("2023-10-05T10:00", 2, "Ben Ross"): tcx([160]),
        # Intentionally truncated.
        make_arrival_path("2023-10-03T10:00", 2, "Cut"): "<",
        renamed_rider_path: tcx([999]),
    }
    upload(files, last_day=day("2023-10-05"))
    assert list_data_files(tmp_path / "inbox") == [renamed_rider_path]
    with stop(daily_rides, "summarise_samples"):
        upload({make_arrival_path("2023-10-04T23:00", 4, "Ada Vale"): tcx([500])})
    upload({})

    assert rows(
        read_daily_summaries(store), "run_day", "user_id", "samples", "avg_watts_kg"
    ) == [
        (day("2023-10-04"), 1, 3, 6),
        (day("2023-10-05"), 1, 1, 5),
        (day("2023-10-05"), 2, 1, 2),
    ]
    assert rows(store.read("MAS"), "Average Power (W)") == [(160,), (200,), (300,)]
    assert rows(store.read("quarantine/ride files"), "file_name") == [("tt_1_Cut.tcx",)]
    assert (
        len(list_data_files(tmp_path / "inbox")),
        len(list_data_files(tmp_path / "archive")),
    ) == (0, 7)


def test_retry_drops_withdrawn_files_without_reading_other_days(spark, store, tmp_path):
    def upload(inbox_name: str, arrived_at: str) -> None:
        inbox = write_test_files(
            tmp_path / inbox_name,
            {make_arrival_path(arrived_at, 1, "Ada Vale"): tcx([200])},
        )
        weigh_ins_df = table(spark, "weigh_ins", WEIGH_INS[:1])
        archive = str(tmp_path / "archive")
        upload_daily_rides(
            store, weigh_ins_df, inbox=inbox, archive=archive, entered_by=7
        )

    upload("first", "2023-10-04T10:00")
    with stop(daily_rides, "summarise_samples"):
        upload("withdrawn", "2023-10-05T10:00")
    first_day_files = Path(store.root, "Time Trial Raw").glob(
        "run_id=day-2023-10-04*/*/*.parquet"
    )
    original_contents = {path: path.read_bytes() for path in first_day_files}
    # Corrupt these files so the upload fails if it opens any, even just to read the footer.
    for path in original_contents:
        path.write_bytes(b"spoilt")
    upload("retry", "2023-10-06T10:00")
    for path, content in original_contents.items():
        path.write_bytes(content)

    run_ids = [run_id for (run_id,) in rows(store.read("Time Trial Raw"), "run_id")]
    assert original_contents and run_ids == [
        "day-2023-10-04-upload-000001",
        "day-2023-10-06-upload-000002",
    ]
    assert rows(read_daily_summaries(store), "run_day") == [
        (day("2023-10-04"),),
        (day("2023-10-06"),),
    ]


def test_files_without_rides_do_not_reprocess_summarised_day(spark, store, tmp_path):
    def upload(files: dict, weigh_ins_df) -> None:
        inbox = write_test_files(tmp_path / "inbox", files)
        archive = str(tmp_path / "archive")
        upload_daily_rides(
            store, weigh_ins_df, inbox=inbox, archive=archive, entered_by=7
        )

    # The truncated and empty files are intentional. A day with only such files is published empty.
    weigh_ins_df = table(spark, "weigh_ins", WEIGH_INS * 2)
    upload({make_arrival_path("2023-10-03T10:00", 1, "Cut"): "<"}, weigh_ins_df)
    assert rows(read_daily_summaries(store)) == [] and store.runs("MAS") == [
        "day-2023-10-03"
    ]
    upload(
        {make_arrival_path("2023-10-04T10:00", 2, "Ada Vale"): tcx([200, None])},
        weigh_ins_df,
    )
    published_rows = rows(read_daily_summaries(store))
    summary_files = list_data_files(Path(store.root, "MAS"))

    unreadable_df = weigh_ins_df.filter(
        F.raise_error(F.lit("the weigh-ins were read")).isNull()
    )
    upload({make_arrival_path("2023-10-04T11:00", 3, "Ada Vale"): ""}, unreadable_df)
    assert list_data_files(Path(store.root, "MAS")) == summary_files
    assert (
        len(published_rows) == 1 and rows(read_daily_summaries(store)) == published_rows
    )
    assert rows(store.read("quarantine/ride files"), "upload_id") == [(1,), (3,)]
    assert (
        len(list_data_files(tmp_path / "inbox")),
        len(list_data_files(tmp_path / "archive")),
    ) == (0, 3)


def test_smoothing_is_sized_from_all_points_without_count_action(
    spark, store, tmp_path, monkeypatch
):
    files = {
        make_arrival_path("2023-10-04T10:00", 1, "Ada Vale"): tcx([200] * 2),
        make_arrival_path("2023-10-04T10:00", 1, "Never Weighed"): tcx([200] * 3),
    }
    inbox = write_test_files(tmp_path / "inbox", files)
    archive = str(tmp_path / "archive")
    weigh_ins_df = table(spark, "weigh_ins", WEIGH_INS)
    with monkeypatch.context() as patch:
        patch.setattr(trials, "Sizes", sizes_spy := Mock(wraps=trials.Sizes))
        patch.setattr(type(weigh_ins_df), "count", Mock(side_effect=AssertionError))
        upload_daily_rides(
            store, weigh_ins_df, inbox=inbox, archive=archive, entered_by=7
        )
    assert sizes_spy.call_args.args[2:] == (2, 5)
    assert rows(read_daily_summaries(store), "user_id", "samples") == [(1, 2)]


def test_upload_scans_weigh_in_history_once(spark, store, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_df = table(spark, "weigh_ins", WEIGH_INS)
    files = {make_arrival_path("2023-10-05T10:00", 1, "Ada Vale"): tcx([200])}
    inbox = write_test_files(tmp_path / "inbox", files)
    archive = str(tmp_path / "archive")
    weigh_ins_df = history_df.mapInArrow(count_rows, history_df.schema)
    upload_daily_rides(store, weigh_ins_df, inbox=inbox, archive=archive, entered_by=7)
    assert rows_read.value == len(WEIGH_INS)
    assert rows(read_daily_summaries(store), "weight_kg") == [(40,)]


def test_end_of_day_weigh_ins_give_same_weights_as_full_history(spark):
    edge_cases = [
        (5, 1, "Ada Vale", "31/08/2023", 51, parse_utc("2023-09-01T10:00")),
        (6, 1, "Ada Vale", "09/09/2023", 52, parse_utc("2023-10-07T00:00")),
        (7, None, "Ben Ross", "01/09/2023", 70, parse_utc("2023-09-01T10:00")),
        (8, 2, None, "02/09/2023", 81, parse_utc("2023-10-06T10:00")),
        (9, 3, "Cy Lund", "05/09/2023", 60, None),
        (10, 3, "Cy Lund", "04/09/2023", 61, parse_utc("2023-10-04T10:00")),
        (11, 3, "Cy Lund", "06/09/2023", 62, parse_utc("2023-10-06T10:00")),
        (11, 3, "Cy Lund", "06/09/2023", 63, parse_utc("2023-10-06T09:00")),
        (12, 3, "Cy Lund", None, 64, parse_utc("2023-10-05T10:00")),
        (13, 3, "Cy Lund", "07/09/2023", None, parse_utc("2023-10-05T10:00")),
    ]
    history_df = table(spark, "weigh_ins", (WEIGH_INS + edge_cases) * 2)
    days = [day(f"2023-10-0{day_of_month}") for day_of_month in (4, 5, 6)]
    names = ["ada vale", "ada moor", "ben ross", "cy lund", None]
    rides_df = make_df(
        spark, "about string, run_day date", [(n, d) for n in names for d in days]
    )

    def collect_weights(weigh_ins_df) -> list:
        day_end = timestamp_from_minutes(F.date_add("run_day", 1), F.lit(0))
        return rows(
            join_weights_as_of(rides_df, build_weight_intervals(weigh_ins_df), day_end)
        )

    end_of_day_df = select_end_of_day_weigh_ins(history_df, days[0], days[-1])
    assert sorted(entry_id for (entry_id,) in rows(end_of_day_df, "entry_id")) == [
        1,
        2,
        3,
        4,
        7,
        8,
        9,
        10,
        11,
    ]
    assert collect_weights(end_of_day_df) == collect_weights(history_df) != []
