"""End-to-end tests for the batch jobs, from input folders to tables, including failure recovery."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.jobs import time_trials
from pulsefold.jobs.appointments import (
    get_next_week_start,
    read_published_appointments,
    read_published_extra_columns,
    upload_appointments,
)
from pulsefold.jobs.encoder import (
    get_conversion_log,
    convert_encoder_folder,
    read_converted,
)
from pulsefold.jobs.labs import RESULTS, LabInputs, upload_lab_results
from pulsefold.jobs.records import load_form
from pulsefold.jobs.records import WEIGH_INS as WEIGH_IN_FORM
from pulsefold.jobs.time_trials import read_published_summary, upload_time_trials
from pulsefold.plans.people import AmbiguousNameError
from pulsefold.plans.weights import latest_weights
from pulsefold.workspace import get_shared_folder
from tests.builders import (
    EDGE_CASE_PATHS,
    PEOPLE,
    WEIGH_INS,
    day,
    make_encoder_export,
    list_data_files,
    collect_tuples,
    write_lab_inputs,
    sort_nulls_first,
    write_test_files,
    rows,
    stop,
    table,
    tcx,
    xlsx,
)

ADA = "tt_1_Ada Vale.tcx"
BEN = "a+9%_2_BEN ROSS.tcx"


@pytest.fixture
def upload_rides(spark, store, tmp_path):
    """Return a function that writes files to the inbox and runs the time-trial job."""
    weights_df = latest_weights(table(spark, "weigh_ins", WEIGH_INS))

    def run_job(files: dict):
        inbox = write_test_files(tmp_path / "inbox", files)
        archive = str(tmp_path / "archive")
        return upload_time_trials(
            store, weights_df, inbox=inbox, archive=archive, entered_by=7
        )

    return run_job


def test_empty_inbox_writes_nothing(upload_rides, store):
    assert upload_rides({}) is None
    assert not Path(store.root).exists() and rows(read_published_summary(store)) == []


def test_rides_are_published_once_and_archived(upload_rides, store, tmp_path):
    # One file is deliberately truncated and another has an invalid timestamp.
    invalid_time_tcx = tcx([300] * 60).replace("2023-10-04T09:00:59Z", "unset")
    files = {
        ADA: tcx([200] * 60),
        BEN: invalid_time_tcx,
        "tt_3_Nobody.tcx": tcx([1]),
        "cut.tcx": tcx([1])[:-9],
    }
    run_id = upload_rides(files)
    assert upload_rides({}) is None

    summary_df = read_published_summary(store)
    assert rows(
        summary_df,
        "user_id",
        "ride_date",
        "samples",
        F.round("peak_smoothed_watts"),
        "entered_by",
    ) == [
        (1, "04/10/2023", 60, 200, 7),
        (2, None, 1, None, 7),
        (2, "04/10/2023", 59, 300, 7),
    ]
    assert "Average Power (W)" in store.read("MAS").columns
    assert rows(store.read("quarantine/ride files"), "file_name") == [("cut.tcx",)]
    assert rows(
        store.read("audit/Time Trial Raw dates"), "file_name", "first_point_seq"
    ) == [(BEN, 60)]
    assert list_data_files(tmp_path / "inbox") == []
    assert list_data_files(tmp_path / "archive" / run_id) == sorted(files)


def test_ride_upload_handles_edge_case_paths_and_empty_files(
    spark, upload_rides, store, tmp_path
):
    names = [
        "_3_Ada Vale.tcx",
        ".tt_4_Ada Vale.tcx",
        "tt_09:30_Ada Vale.tcx",
        f"_new/{ADA}",
    ]
    temp_paths_before = filesystem.glob(spark, get_shared_folder(spark), "pulsefold-*")
    run_id = upload_rides({**dict.fromkeys(names, tcx([200])), "empty.tcx": ""})
    assert store.read("Time Trial Raw").count() == len(names)
    assert rows(store.read("quarantine/ride files"), "file_name") == [("empty.tcx",)]
    assert list_data_files(tmp_path / "archive" / run_id) == sorted(
        [*names, "empty.tcx"]
    )
    assert (
        filesystem.glob(spark, get_shared_folder(spark), "pulsefold-*")
        == temp_paths_before
    )


def test_failed_write_keeps_inbox_files_and_retry_adds_no_duplicates(
    upload_rides, store, tmp_path
):
    with stop(time_trials, "trial_daily_summary"):
        upload_rides({ADA: tcx([200] * 5)})
    assert list_data_files(tmp_path / "inbox") == [ADA]
    upload_rides({BEN: tcx([300] * 3)})
    assert rows(store.read("Time Trial Raw").groupBy("user_id").count()) == [
        (1, 5),
        (2, 3),
    ]


def test_run_that_fails_during_archiving_is_not_republished(
    upload_rides, store, tmp_path
):
    with stop(time_trials, "archive_rides"):
        upload_rides({ADA: tcx([200] * 5)})
    upload_rides({BEN: tcx([300] * 3)})
    assert rows(read_published_summary(store), "user_id", "samples") == [(1, 5), (2, 3)]
    assert list_data_files(tmp_path / "archive") == [
        f"upload-000001/{ADA}",
        f"upload-000002/{BEN}",
    ]


def test_lab_upload_writes_results_and_reports(spark, store, tmp_path):
    inputs = LabInputs(**write_lab_inputs(tmp_path))
    people_df = table(spark, "people", PEOPLE)
    reports_dir = tmp_path / "reports"
    for _ in range(2):
        count = upload_lab_results(
            store,
            people_df,
            inputs,
            reports=str(reports_dir),
            run_id="oct",
            entered_by=7,
        )
    assert count == 6
    assert rows(
        store.read(RESULTS.name),
        "row_seq",
        "test_seq",
        "Test",
        "Value",
        "Abnormal",
        "day_of_cycle",
    ) == [
        (1, 1, "ferritin", "13", "Low", 10),
        (1, 2, "testosterone", "<0.4", "Low", 10),
        (1, 3, "gfr", ">90", "phase-specific", 10),
        (2, 1, "ferritin", "400", "High", None),
        (2, 2, "testosterone", None, None, None),
        (2, 3, "gfr", "75", "phase-specific", None),
    ]
    assert rows(store.read("quarantine/unreadable workbooks"), "file_name") == [
        ("cut.xlsx",)
    ]
    assert rows(
        store.read("quarantine/incomplete workbooks"), "file_name", "problem"
    ) == [("narrow.xlsx", "missing column: date_time_received, gfr")]
    assert rows(store.read("audit/Lab Results dates"), "row_seq", "problem") == [
        (2, "missing")
    ]

    def read_report_column(report: str, column: str) -> list[str]:
        parts = sorted(reports_dir.glob(f"run_id=oct/report={report}/*.csv"))
        return [
            row[column]
            for part in parts
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    assert read_report_column("low_high", "value_text") == ["400", "13", "<0.4"]
    assert read_report_column("flags", "low") == ["30", "NA", "13", "0.5", "NA"]
    assert read_report_column("full", "first_name") == ["Ada", "", "", "Ben", "", ""]


def test_lab_upload_handles_edge_case_paths_and_empty_files(spark, store, tmp_path):
    inputs = LabInputs(**write_lab_inputs(tmp_path))
    workbook = Path(inputs.results, "october.xlsx").read_bytes()
    copies = {f"{prefix}copy.xlsx": workbook for prefix in EDGE_CASE_PATHS}
    write_test_files(
        Path(inputs.results), {**copies, "empty.xlsx": "", "blank.xlsx": xlsx([])}
    )
    options = {"reports": str(tmp_path / "reports"), "run_id": "oct", "entered_by": 7}
    people_df = table(spark, "people", PEOPLE)
    count = upload_lab_results(store, people_df, inputs, labelled=True, **options)
    assert count == 6 * (len(copies) + 1)
    assert rows(store.read("quarantine/unreadable workbooks"), "file_name")[1] == (
        "empty.xlsx",
    )
    assert rows(store.read("quarantine/incomplete workbooks"), "file_name")[0] == (
        "blank.xlsx",
    )
    report = min(tmp_path.glob("reports/run_id=oct/report=all_data/*.csv")).read_text()
    assert report.startswith('"First Name","Last Name","SEX"')


def test_strict_names_rejects_ambiguous_lab_patient(spark, store, tmp_path):
    people_df = table(
        spark,
        "people",
        [*PEOPLE, (9, 9, "Eve Vale", "Eve", "Vale", None, "01/09/2020")],
    )
    inputs = LabInputs(**write_lab_inputs(tmp_path))
    options = {"run_id": "oct", "entered_by": 7}
    with pytest.raises(AmbiguousNameError, match="'R1' matches 2 people"):
        upload_lab_results(
            store,
            people_df,
            inputs,
            reports=str(tmp_path),
            strict_names=True,
            **options,
        )
    assert store.runs(RESULTS.name) == []


@pytest.fixture
def upload_feeds(spark, store, tmp_path):
    """Return a function that writes files to the feed folder and runs the appointment job."""

    def run_job(files: dict, **options):
        people_df = table(spark, "people", PEOPLE)
        folder = write_test_files(tmp_path / "feeds", files)
        return upload_appointments(
            store, people_df, folder=folder, entered_by=7, **options
        )

    return run_job


def test_weekly_upload_routes_each_feed_to_its_form(upload_feeds, store):
    files = {
        "pilates_appts_2023-10-09.csv": (
            "user_id,Pilates,start_date,Room,Room\nVale,Kim,09/10/2023,2,3\n"
        ),
        "coach_appts_09-10-2023.csv": (
            "user_id,Coach,start_date\nMoor,Lee,10/10/2023\nRoss,Lee,2023-10-10\n"
        ),
        "doctor_appts_2023-10-09.csv": "user_id,start_date\n",
        "doctor_appts_2023-10-16.csv": "user_id,Doctor,start_date\nVale,Max,16/10/2023\n",
    }
    counts, quarantined = upload_feeds(files, week=day("2023-10-09"))
    assert quarantined == 1
    assert counts == {"Pilates & Gyrotonic Appointment": 1, "Coaching Appointment": 2}
    pilates = store.read("Pilates & Gyrotonic Appointment").first()
    assert (pilates["Pilates/Gyrotonic"], pilates.Room, pilates.Room_2) == (
        "Kim",
        "2",
        "3",
    )
    assert (
        rows(store.read("Coaching Appointment"), "form") == [("Coach Appointment",)] * 2
    )
    assert rows(store.read("quarantine/booking files"), "problem") == [
        ("missing column: Doctor",)
    ]
    assert rows(store.read("quarantine/appointment dates"), "user_id", "problem") == [
        (2, "layout")
    ]


def test_empty_feed_version_clears_only_its_own_week(upload_feeds, store):
    header = "user_id,Doctor,start_date\n"
    initial_files = {
        "file_id=1/doctor_appts_2023-10-09.csv": header + "Vale,Max,09/10/2023\n",
        "file_id=2/doctor_appts_2023-10-16.csv": header + "Ross,Max,16/10/2023\n",
    }
    upload_feeds(initial_files, all_weeks=True)
    upload_feeds(
        {"file_id=3/doctor_appts_2023-10-09.csv": header}, week=day("2023-10-09")
    )
    assert upload_feeds({}, week=day("2023-10-23")) == ({}, 0)
    assert rows(read_published_appointments(store), "week_start", "user_id") == [
        (day("2023-10-16"), 2)
    ]


def test_feed_upload_handles_edge_case_paths_and_empty_files(upload_feeds, store):
    name = "doctor_appts_2023-10-09.csv"
    text = "user_id,Doctor,start_date\nVale,Max,09/10/2023\n"
    files = {
        f"_new/site_id=1/{name}": text,
        f"a:b/site_id=2/{name}": text,
        f".{name}": text,
    }
    assert upload_feeds({**files, name: ""}, all_weeks=True).published == {
        "Doctor Appointment": 2
    }
    assert rows(store.read("quarantine/booking files"), "problem") == [
        ("missing column: user_id, Doctor",),
        ("not named as a feed",),
    ]


def test_sites_load_and_clear_independently_and_extra_columns_extend_schema(
    spark, store, tmp_path
):
    def upload_site_feed(folder: str, site_id: int, headers: str, *lines: str) -> None:
        text = "\n".join([f"user_id,Doctor,start_date,{headers}", *lines])
        feed_dir = write_test_files(
            tmp_path / folder, {f"site_id={site_id}/doctor_appts_2023-10-09.csv": text}
        )
        people_df = table(spark, "people", PEOPLE)
        upload_appointments(
            store, people_df, folder=feed_dir, entered_by=7, week=day("2023-10-09")
        )

    headers = ["Notes", "notes", "site_id", "No. `1`"]
    upload_site_feed("first", 1, "notes", "Vale,Max,09/10/2023,a|b=c", "Vale,Max,soon,")
    upload_site_feed("second", 2, ",".join(headers), "Ross,Max,09/10/2023,d,,e,f")

    def read_stored_rows() -> list[tuple]:
        return sort_nulls_first(
            row[1:2] + row[-4:]
            for row in collect_tuples(read_published_extra_columns(store, headers))
        )

    assert read_stored_rows() == [
        (1, None, "a|b=c", None, None),
        (2, "d", None, "e", "f"),
    ]
    assert rows(store.read("quarantine/appointment dates"), "site_id") == [(1,)]
    upload_site_feed("third", 1, "notes")
    assert read_stored_rows() == [(2, "d", None, "e", "f")]
    assert rows(read_published_appointments(store), "user_id") == [(2,)]


def test_strict_names_rejects_ambiguous_booking_surname(upload_feeds):
    with pytest.raises(AmbiguousNameError, match="moor"):
        upload_feeds(
            {"sc_appts_2023-10-09.csv": "user_id,S&C\nMoor,Kim\n"},
            all_weeks=True,
            strict_names=True,
        )


def test_default_week_starts_on_first_monday_on_or_after_today():
    assert [get_next_week_start(day(f"2023-10-{n:02}")).day for n in (3, 8, 9, 10)] == [
        9,
        9,
        9,
        16,
    ]


def test_encoder_conversion_preserves_relative_paths(spark, tmp_path):
    files = {
        "a/squat 1.csv": make_encoder_export("2,5", "1,4,NA,0.5"),
        "b.csv": make_encoder_export("1,1"),
        "c.csv": "a;b",
    }
    source = write_test_files(tmp_path / "In", files)
    target = str(tmp_path / "Out put")
    convert_encoder_folder(spark, source, target)
    write_test_files(tmp_path / "In", {"b.csv": make_encoder_export()})
    log_df = convert_encoder_folder(spark, source, target)

    assert list_data_files(target) == list_data_files(source) == sorted(files)
    assert Path(source, "a/squat 1.csv").read_text() == files["a/squat 1.csv"]
    assert Path(target, "a/squat 1.csv").read_text().splitlines() == [
        "time_index,time_in_rep,rep,dist_mm,dist_mm2,speed_ms,accel_ms2,force_n,power_w",
        "1,1.0,1,4.0,NA,0.5,NA,NA,NA",
        "2,2.0,1,5.0,NA,NA,NA,NA,NA",
    ]
    converted_df = read_converted(spark, target).join(log_df, "file_id", "left")
    assert rows(converted_df, "file_name", "dist_mm") == [
        ("squat 1.csv", 4),
        ("squat 1.csv", 5),
    ]
    rejected_df = get_conversion_log(spark, target).read("quarantine/encoder files")
    assert rows(rejected_df, "file_name", "problem") == [("c.csv", "missing column: x")]


def test_encoder_conversion_handles_edge_case_paths_and_empty_files(spark, tmp_path):
    files = {
        f"{prefix}squat.csv": make_encoder_export("1,5") for prefix in EDGE_CASE_PATHS
    }
    source = write_test_files(tmp_path / "in", {**files, "empty.csv": ""})
    target = str(tmp_path / "out")
    log_df = convert_encoder_folder(spark, source, target)
    expected = {**dict.fromkeys(files, "converted"), "empty.csv": "rejected"}
    assert dict(rows(log_df, "relative_path", "status")) == expected
    assert read_converted(spark, target).count() == len(files)


@pytest.mark.parametrize("target", ["in", "in/", "other/../in", "in/out", "."])
def test_encoder_conversion_rejects_overlapping_input_and_output(
    spark, tmp_path, target
):
    with pytest.raises(ValueError, match="outside"):
        convert_encoder_folder(spark, f"file://{tmp_path}/in", f"{tmp_path}/{target}")


def test_load_form_deduplicates_and_quarantines_invalid_records(spark, store):
    records_df = table(
        spark, "weigh_ins", [*WEIGH_INS, (8, 1, "Ada Vale", "2023-12-01", 60)] * 2
    )
    for _ in range(2):
        assert load_form(
            store, WEIGH_IN_FORM, records_df, run_id="load", entered_by=7
        ) == len(WEIGH_INS)
    assert store.records(WEIGH_IN_FORM).count() == len(WEIGH_INS)
    assert rows(store.read("quarantine/Weigh-ins"), "entry_id") == [(8,)]
