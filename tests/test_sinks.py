from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.concurrency import run_concurrently
from pulsefold.sinks import reports
from pulsefold.sinks.files import move_files, write_files
from pulsefold.sinks.forms import Form
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.sinks.reports import read_report, write_report
from pulsefold.workspace import (
    checkpoint_rows,
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.builders import day, list_data_files, make_df, write_test_files, rows

VISITS_FORM = Form("S&C Visits", "date", {"weight": "Weight (kg)"})
KEY_VALUE_SCHEMA = "key string, value long"


def make_visits_df(spark, *records):
    return make_df(spark, "date string, weight double", records)


def make_failing_df(df):
    """Return a DataFrame whose evaluation fails partway through a write."""
    # A condition the optimizer could constant-fold would fail before the write starts.
    runtime_assertion = F.assert_true(F.spark_partition_id() < 0, "interrupted")
    return df.repartition(2).filter(runtime_assertion.isNull())


def test_publish_labels_columns_and_adds_date_and_uploader(spark, store):
    assert (
        store.publish(
            VISITS_FORM,
            make_visits_df(spark, ("04/10/2023", 50), ("5/10/2023", 51)),
            "one",
            7,
        )
        == 2
    )
    assert store.read(VISITS_FORM.name).columns == [
        "date",
        "Weight (kg)",
        "event_date",
        "entered_by",
        "run_id",
    ]
    scanned_df = store.scan(VISITS_FORM, day("2023-10-05"), day("2023-10-05"))
    assert rows(scanned_df, "weight", "event_date", "entered_by") == [
        (51, day("2023-10-05"), 7)
    ]


def test_retry_overwrites_only_its_own_run_even_when_empty(spark, store):
    for run_id, weight in [("one", 1), ("two", 2), ("two", 3), ("three", 4)]:
        store.publish(
            VISITS_FORM, make_visits_df(spark, ("04/10/2023", weight)), run_id, 7
        )
    assert store.publish(VISITS_FORM, make_visits_df(spark), "three", 7) == 0
    assert rows(store.records(VISITS_FORM), "run_id", "weight") == [
        ("one", 1),
        ("two", 3),
    ]
    assert store.runs(VISITS_FORM.name) == ["one", "three", "two"]


def test_scan_prunes_month_partitions(spark, store):
    monthly_visits = [(f"15/{month}/2023", month) for month in range(1, 13)]
    for run_id in ("one", "two"):
        store.publish(
            VISITS_FORM,
            make_visits_df(spark, *monthly_visits, ("soon", 0)).coalesce(1),
            run_id,
            7,
        )
    scanned_df = store.scan(VISITS_FORM, day("2023-10-01"), day("2023-10-31"))
    assert [row.weight for row in scanned_df.collect()] == [10, 10]
    scan = scanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (scan.metrics().apply("numFiles").value(), len(scanned_df.inputFiles())) == (
        2,
        26,
    )


@pytest.mark.parametrize("months", [1, 5, 12])
def test_scan_respects_date_bounds_for_any_partition_granularity(spark, store, months):
    form = Form("Visits", "date", months=months)
    dates = [
        "01/01/0001",
        "29/06/2023",
        "30/06/2023",
        "01/02/2024",
        "02/02/2024",
        "31/12/9999",
    ]
    store.publish(form, make_visits_df(spark, *zip(dates, range(9))), "one", 7)
    assert rows(store.scan(form, day("2023-06-30"), day("2024-02-01")), "weight") == [
        (2,),
        (3,),
    ]


def test_retry_removes_stale_month_partitions(spark, store):
    store.publish(
        VISITS_FORM,
        make_visits_df(spark, ("04/10/2023", 1), ("04/11/2023", 2), (None, 3)),
        "one",
        7,
    )
    store.publish(
        VISITS_FORM,
        make_visits_df(spark, ("04/11/2023", 4), ("04/12/2023", 5)),
        "one",
        7,
    )
    assert rows(store.records(VISITS_FORM), "weight") == [(4,), (5,)]


def test_failed_retry_preserves_existing_rows(spark, store):
    store.publish(VISITS_FORM, make_visits_df(spark, ("04/10/2023", 1)), "one", 7)
    with pytest.raises(Exception, match="interrupted"):
        store.publish(
            VISITS_FORM,
            make_failing_df(make_visits_df(spark, ("04/10/2023", 2))),
            "one",
            7,
        )
    assert rows(store.records(VISITS_FORM), "weight") == [(1,)]


@pytest.mark.parametrize("run_id", ["../other", "2024", ""])
def test_publish_rejects_invalid_run_id(spark, store, run_id):
    with pytest.raises(ValueError, match="run id"):
        store.publish(VISITS_FORM, make_visits_df(spark), run_id, 7)


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    expected = {}
    batches = [
        ({"a": 1, None: 1}, []),
        ({None: 2, "b": 2}, ["a"]),
        ({"a": 3}, ["b"]),
        ({"c": 4}, []),
        ({}, [None]),
    ]
    for i, (upserts, deleted_keys) in enumerate(batches):
        delete_df = make_df(spark, "key string", [(key,) for key in deleted_keys])
        keyed_table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, upserts.items()),
            delete=delete_df,
            write_id=f"w-{i}",
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert dict(rows(keyed_table.read())) == expected
    assert (
        keyed_table.has_write("w-0")
        and keyed_table.has_write("w-4")
        and not keyed_table.has_write("w")
    )


def test_single_key_read_and_compaction_skip_other_partitions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["id"], partition_by=F.col("id"), compact_after=2
    )
    keyed_table.upsert(spark.range(80).withColumn("value", F.lit(0)))
    for value in (1, 2):
        keyed_table.upsert(spark.range(11, 12).withColumn("value", F.lit(value)))
    new_partitions = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("00000[2-9]/_part=*")
    )
    assert new_partitions == ["000002/_part=3", "000003/_part=3", "000004/_part=3"]
    pruned_df = keyed_table.read(near=spark.range(11, 12))
    assert {Path(path).parent.parent.name for path in pruned_df.inputFiles()} == {
        "000004"
    }
    assert (pruned_df.count(), keyed_table.read().count()) == (10, 80)
    assert rows(keyed_table.read().filter("value > 0")) == [(11, 2)]


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    snapshot_df = keyed_table.read()
    with pytest.raises(Exception, match="interrupted"):
        keyed_table.upsert(
            make_failing_df(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
        )
    assert rows(keyed_table.read()) == [("a", 1)]
    keyed_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 3)]))
    assert (rows(snapshot_df), rows(keyed_table.read())) == ([("a", 1)], [("a", 3)])


def test_aggregating_table_merges_rows_by_key(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], {"value": F.sum}, compact_after=2
    )
    for _ in range(4):
        keyed_table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), (None, 5)])
        )
    assert rows(keyed_table.read()) == [(None, 20), ("a", 12)]


def test_report_is_sorted_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    unrelated_file = (
        Path(write_test_files(tmp_path, {"notes.txt": "mine"})) / "notes.txt"
    )
    numbers_df = spark.range(500).select(
        (499 - F.col("id")).alias("n"), F.lit(None).cast("int").alias("none")
    )
    part_files = sorted(
        Path(write_report(numbers_df, str(tmp_path), "numbers", ["n"])).glob("*.csv")
    )
    lines_per_file = [part_file.read_text().splitlines() for part_file in part_files]
    assert len(part_files) > 1 and {lines[0] for lines in lines_per_file} == {
        '"n","none"'
    }
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        f"{n},NA" for n in range(500)
    ]
    assert unrelated_file.exists()


def test_failed_overwrite_preserves_existing_report(spark, tmp_path):
    path = write_report(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), str(tmp_path), "pairs"
    )
    with pytest.raises(Exception, match="interrupted"):
        write_report(
            make_failing_df(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)])),
            str(tmp_path),
            "pairs",
        )
    assert rows(read_report(spark, path, KEY_VALUE_SCHEMA)) == [("a", 1)]


def test_report_commit_renames_only_directories(spark, tmp_path, monkeypatch):
    is_dir_flags = []
    original_rename = filesystem.rename

    def rename_spy(session, path: str, new_path: str) -> None:
        is_dir_flags.append(Path(path).is_dir())
        original_rename(session, path, new_path)

    monkeypatch.setattr(filesystem, "rename", rename_spy)
    monkeypatch.setattr(reports, "_RECORDS_PER_FILE", 7)
    write_report(spark.range(1), str(tmp_path), "ids")
    path = write_report(spark.range(200, numPartitions=2), str(tmp_path), "ids")
    assert is_dir_flags == [True] * 3 and len(list_data_files(path)) == 30
    assert rows(reports.read_report_records(spark, path))[1:] == [
        (n + 1, str(n)) for n in range(200)
    ]
    assert [
        part_file.read_text() for part_file in tmp_path.glob("_superseded/*/*.csv")
    ] == ['"id"\n0\n']


def test_failed_commit_rolls_back_to_previous_report(spark, tmp_path, monkeypatch):
    path = write_report(spark.range(1), str(tmp_path), "ids")
    original_rename = filesystem.rename

    def fail_on_temp_rename(session, old_path: str, new_path: str) -> None:
        if filesystem.TEMP_FILE_PREFIX in old_path:
            raise OSError("stopped on purpose")
        original_rename(session, old_path, new_path)

    monkeypatch.setattr(filesystem, "rename", fail_on_temp_rename)
    with pytest.raises(OSError, match="on purpose"):
        write_report(spark.range(5), str(tmp_path), "ids")
    assert (
        rows(read_report(spark, path, "id long")) == [(0,)]
        and len(list_data_files(tmp_path)) == 1
    )


@pytest.mark.parametrize("name", ["a/../b", "09:30", ""])
def test_write_report_rejects_invalid_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="report's name"):
        write_report(make_df(spark, KEY_VALUE_SCHEMA, []), str(tmp_path), name)


def test_report_round_trips_special_characters(spark, tmp_path):
    special_strings = [' a "b",\nc ', "", "é\\", "NA", "a\r\nb\x00"]
    texts_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(None, None), *zip(special_strings, range(9))]
    )
    path = write_report(texts_df, str(tmp_path), "texts", ["value"])
    assert rows(read_report(spark, path, KEY_VALUE_SCHEMA)) == rows(texts_df)


def test_move_files_is_idempotent(spark, tmp_path):
    source_dir = write_test_files(
        tmp_path / "in 100%", {"a/x y.tcx": "1", "stays.tcx": "2"}
    )
    paths_df = make_df(spark, "relative_path string", [("a/x y.tcx",)])
    assert [
        move_files(paths_df, source_dir, str(tmp_path / "out")) for _ in range(2)
    ] == [1, 0]
    assert list_data_files(tmp_path) == ["in 100%/stays.tcx", "out/a/x y.tcx"]


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    fs, path = filesystem.resolve_filesystem(
        f"file:{write_test_files(tmp_path, {'a.csv': 'earlier'})}/a.csv"
    )
    with pytest.raises(RuntimeError), filesystem.writing(fs, path) as file:
        file.write(b"half")
        raise RuntimeError("stopped on purpose")
    assert [(entry.name, entry.read_text()) for entry in tmp_path.iterdir()] == [
        ("a.csv", "earlier")
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(spark, "relative_path string, content string", [("../x", "1")])
    with pytest.raises(Exception, match="leads out of"):
        write_files(files_df, str(tmp_path / "out"))


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert filesystem.qualify_path(spark, path).startswith(
        filesystem.qualify_path(spark, get_shared_folder(spark))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inner")
        )[0]
        assert filesystem.exists(spark, inner_dir)
    assert filesystem.exists(spark, outer_dir) and not filesystem.exists(
        spark, inner_dir
    )
    with pytest.raises(FileExistsError):
        filesystem.TemporaryDirectory(spark, outer_dir)


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    def list_scratch_paths() -> set[str]:
        return set(
            filesystem.glob(
                spark, get_shared_folder(spark), "{pulsefold-*,rdd-*,*/rdd-*}"
            )
        )

    paths_before = list_scratch_paths()
    result_df = materialize_with_cleanup(
        spark, lambda: checkpoint_rows(materialize(spark.range(3)))
    )
    assert (
        rows(result_df) == [(0,), (1,), (2,)]
        and len(list_scratch_paths() - paths_before) == 1
    )
