"""End-to-end CLI tests: load the forms, then run each job against them."""

import pytest

from pulsefold.cli import main
from pulsefold.jobs.merges import LatestWeights
from pulsefold.streaming.records import LiveWeights
from tests.builders import (
    PEOPLE,
    WEIGH_INS,
    make_encoder_export,
    list_data_files,
    write_lab_inputs,
    write_test_files,
    rows,
    table,
    tcx,
)


@pytest.fixture
def upload(spark, store, tmp_path):
    def run_cli(*args) -> None:
        main([*map(str, args), "--store", store.root, "--uploader", "7"])

    for name, records in (("people", PEOPLE), ("weigh_ins", WEIGH_INS)):
        table(spark, name, records).write.parquet(str(tmp_path / name))
        run_cli("load-form", name, tmp_path / name, "--run-id", "first")
    return run_cli


def test_time_trials_command(upload, store, tmp_path):
    inbox = write_test_files(tmp_path / "inbox", {"tt_1_Ada Vale.tcx": tcx([200])})
    upload(
        "time-trials",
        "--inbox",
        inbox,
        "--archive",
        tmp_path / "archive",
        "--test-duration",
        60,
    )
    samples_df = store.read("Time Trial Raw")
    assert rows(samples_df, "dancer", "watts_kg", "test_type", "entered_by") == [
        ("Ada Vale", 4, "TT 60 s", 7)
    ]


def test_labs_command(upload, tmp_path, capsys):
    path_args = [
        f"--{name}={path}" for name, path in write_lab_inputs(tmp_path).items()
    ]
    upload(
        "labs",
        *path_args,
        "--reports",
        tmp_path / "reports",
        "--run-id",
        "oct",
        "--last-test",
        "ferritin",
    )
    assert "2 results published" in capsys.readouterr().out


def test_appointments_command(upload, tmp_path, capsys):
    feed_files = {
        "sc_appts_2023-10-09.csv": "user_id,S&C,start_date\nMoor,Kim,09/10/2023\n"
    }
    upload(
        "appointments",
        "--feeds",
        write_test_files(tmp_path / "feeds", feed_files),
        "--week",
        "2023-10-09",
    )
    assert "S&C Appointment: 2 rows" in capsys.readouterr().out


def test_encoder_command_in_streaming_mode(spark, tmp_path):
    source_dir = write_test_files(
        tmp_path / "in", {"squat.csv": make_encoder_export("1,5")}
    )
    main(
        [
            "encoder",
            source_dir,
            str(tmp_path / "out"),
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ]
    )
    assert list_data_files(tmp_path / "out") == ["squat.csv"]


def test_query_command(spark, small_data_dir, tmp_path):
    main(["query", "latest_weights", small_data_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "user_id",
        "about",
        "weight",
        "weighed_on",
    ]


def test_merge_and_stream_commands_produce_same_weights(spark, tmp_path):
    data_dir, merge_dir, stream_dir = (
        str(tmp_path / name) for name in ("data", "merged", "streamed")
    )
    for batch in (WEIGH_INS[2:], WEIGH_INS[:2]):
        table(spark, "weigh_ins", batch).write.parquet(
            f"{data_dir}/weigh_ins.parquet", "append"
        )
        main(["merge", "weights", data_dir, merge_dir, "--run-id", "today"])
        main(
            [
                "stream",
                "weights",
                data_dir,
                stream_dir,
                "--checkpoint",
                str(tmp_path / "checkpoint"),
            ]
        )
    for target in (LatestWeights(spark, merge_dir), LiveWeights(spark, stream_dir)):
        assert rows(target.read(), "user_id", "weight") == [(1, 50), (2, 80)]
