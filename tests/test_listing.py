"""Tests for listing folders with large numbers of files."""

import tracemalloc

import pytest
from pyarrow import fs

from pulsefold.sources import folders
from tests.builders import write_test_files, rows


def list_file_batches(filesystem: fs.FileSystem, base_path: str):
    return folders._to_record_batches(
        folders._files(filesystem, base_path, [("", None, None)], ("*",))
    )


def test_listing_memory_does_not_grow_with_file_count(tmp_path, monkeypatch):
    def measure_peak_memory(file_count: int) -> int:
        folder = write_test_files(
            tmp_path / str(file_count), dict.fromkeys(map(str, range(file_count)), "")
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, list_file_batches(fs.LocalFileSystem(), folder)))
                == file_count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(folders, "_NAMES_AT_ONCE", 100)
    assert 1.5 * measure_peak_memory(300) > measure_peak_memory(6000)


@pytest.mark.parametrize("is_local", [True, False])
def test_listing_is_consistent_across_filesystems(tmp_path, is_local):
    files = {"a": "1", "b/c": "22", "b/d/e": ""}
    folder = write_test_files(tmp_path / "top", files)
    local_fs = fs.LocalFileSystem()
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), local_fs)
    batches = (
        list_file_batches(local_fs, folder)
        if is_local
        else list_file_batches(subtree_fs, "top")
    )
    sizes = {
        row["relative_path"]: row["size"]
        for batch in batches
        for row in batch.to_pylist()
    }
    assert sizes == {name: len(content) for name, content in files.items()}


def test_flat_folder_is_fully_listed_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_NAMES_AT_ONCE", 7)
    names = sorted(f"{n}.{'csv' if n % 3 else 'txt'}" for n in range(500))
    listing = folders.list_folder(
        spark, write_test_files(tmp_path, dict.fromkeys(names, "x")), "*.csv"
    )
    assert rows(listing.entries, "relative_path", "size") == [
        (n, 1) for n in names if "csv" in n
    ]


def test_large_subfolder_metadata_lookups_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_LOOKUPS_BELOW", 20)
    names = ["a.csv", *(f"busy/{n}.csv" for n in range(100))]
    names += [f"busy/day {day}/{n}.csv" for day in range(25) for n in range(30)]
    folder = write_test_files(
        tmp_path, dict.fromkeys([*names, "busy/day 3/other.txt"], "x")
    )
    single_task_rows = [
        row
        for batch in list_file_batches(fs.LocalFileSystem(), folder)
        for row in batch.to_pylist()
    ]
    assert sum(row["size"] is not None for row in single_task_rows) <= 20
    listing = folders.list_folder(spark, folder, "*.csv")
    assert rows(listing.entries, "relative_path", "size") == [
        (name, 1) for name in sorted(names)
    ]


def test_empty_folder_has_no_entries(spark, tmp_path):
    assert rows(folders.list_folder(spark, str(tmp_path)).entries) == []
