"""Tests for loading booking forms from multiple sites, each with its own extra columns."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsefold import filesystem
from pulsefold.concurrency import run_concurrently
from pulsefold.jobs import appointments
from pulsefold.jobs.appointments import (
    form_of,
    read_published_appointments,
    read_published_extra_columns,
)
from pulsefold.plans.appointments.feeds import PHYSIO_FEED
from pulsefold.sinks import deliveries, extras
from pulsefold.sinks.extras import ExtraColumnCatalog
from tests.builders import (
    PEOPLE,
    day,
    lost_while_writing,
    write_test_files,
    rows,
    stop,
    table,
)

FORM = form_of(PHYSIO_FEED)


def feed(extra_headers: list[str], *lines: str) -> str:
    return "\n".join(
        [",".join(["user_id,Physiotherapist,start_date", *extra_headers]), *lines]
    )


@pytest.fixture
def upload(spark, store, tmp_path_factory):
    """Load one week of the physiotherapy feed for the given sites from a fresh directory."""

    def run_upload(csv_by_site: dict[int, str]) -> appointments.UploadCounts:
        files = {
            f"site_id={n}/physio_appts_2023-10-30.csv": text
            for n, text in csv_by_site.items()
        }
        feeds_dir = write_test_files(tmp_path_factory.mktemp("feeds"), files)
        return appointments.upload_appointments(
            store,
            table(spark, "people", PEOPLE),
            folder=feeds_dir,
            entered_by=7,
            all_weeks=True,
        )

    return run_upload


def list_site_files(store, site_id: int, table_name: str = "") -> list[Path]:
    return sorted(Path(store.root, table_name).rglob(f"site_id={site_id}[.,]*"))


def test_wide_file_is_stored_without_widening_other_site_schemas(upload, store):
    headers = [f"h{n}" for n in range(20_000)]
    wide_csv = feed(
        headers, ",".join(["Ross,Max,30/10/2023", *map(str.upper, headers)])
    )
    upload_counts = upload(
        {1: feed(["Notes"], "Vale,Max,30/10/2023,knee"), 2: wide_csv}
    )
    assert upload_counts.published == {FORM.name: 2}

    files = [
        path
        for site_id in (1, 2)
        for path in list_site_files(store, site_id, FORM.name)
    ]
    (narrow_row,), (wide_row,) = (
        pq.ParquetFile(path).read().to_pylist() for path in files
    )
    assert all(wide_row[header] == header.upper() for header in headers)
    assert (
        narrow_row["Notes"] == "knee"
        and "h0" not in narrow_row
        and "Notes" not in wide_row
    )
    assert rows(
        read_published_extra_columns(store, ["Notes", "h19999"]),
        "site_id",
        "Notes",
        "h19999",
    ) == [
        (1, "knee", None),
        (2, None, "H19999"),
    ]
    assert ExtraColumnCatalog(store).read().count() == 20_001


def test_loading_one_site_does_not_read_or_rewrite_other_sites(upload, store):
    lines = "Vale,Max,30/10/2023,a", "Vale,Max,01/11/2023,b", "Vale,Max,soon,c"
    upload(dict.fromkeys((1, 2), feed(["Notes"], *lines)))
    other_site_files = {path: path.read_bytes() for path in list_site_files(store, 2)}
    # Corrupt these files so the load fails if it opens any, even just to read the footer.
    for path in other_site_files:
        path.write_bytes(b"spoilt")
    upload({1: feed(["Room"], "Ross,Max,02/11/2023,4")})
    assert len(other_site_files) >= 3 and {
        path.read_bytes() for path in other_site_files
    } == {b"spoilt"}

    for path, content in other_site_files.items():
        path.write_bytes(content)
    assert rows(
        read_published_extra_columns(store, ["Notes", "Room"]),
        "site_id",
        "Notes",
        "Room",
    ) == [
        (1, None, "4"),
        (2, "a", None),
        (2, "b", None),
    ]
    assert rows(store.read("quarantine/appointment dates"), "site_id") == [(2,)]
    assert rows(store.scan(FORM, day("2023-10-01"), day("2023-10-31")), "site_id") == [
        (2,)
    ]


def test_headers_map_to_stable_unique_column_names(spark, upload, store):
    first_headers = [
        "Room",
        "Room",
        "room_2",
        "",
        "RUN_ID",
        "user_id",
        f"x_{2**63 - 1}",
        "x",
        "x",
    ]
    upload({1: feed(first_headers, "Vale,Max,30/10/2023,1,2,3,4,5,6,7,8,9")})
    upload({2: feed(["ROOM", "Room_3", "Room", "Room"], "Ross,Max,30/10/2023,a,b,c,d")})
    column_names = {
        (header, nth): name
        for _, header, nth, name in rows(ExtraColumnCatalog(store).read())
    }
    assert column_names.pop(("x", 2)).startswith("x_")
    assert column_names == {
        ("Room", 1): "Room",
        ("room_2", 1): "room_2",
        ("Room", 2): "Room_3",
        ("ROOM", 1): "ROOM_4",
        ("Room_3", 1): "Room_3_2",
        ("", 1): "_2",
        ("RUN_ID", 1): "RUN_ID_2",
        ("user_id", 2): "user_id_2",
        ("x", 1): "x",
        (first_headers[6], 1): first_headers[6],
    }
    merged_schema_df = spark.read.parquet(f"{store.root}/{FORM.name}", mergeSchema=True)
    assert rows(merged_schema_df, "Room", "Room_3", "ROOM_4", "Room_3_2", "run_id") == [
        ("1", "2", None, None, "week-2023-10-30"),
        ("c", "d", "a", "b", "week-2023-10-30"),
    ]


def test_long_file_is_streamed_and_interrupted_load_can_be_retried(
    upload, store, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr(deliveries, "_CELLS_AT_ONCE", 1)
    lines = [f"Vale,Max,30/10/2023,{n},,{n % 2 or ''}" for n in range(10, 60)]
    csv_by_site = {1: feed(["a", "b", "c", "d"], *lines, "Vale,Max,30/10/2023,9,x,,y")}
    with stop(appointments, "replace_deliveries"):
        upload(csv_by_site)
    assert rows(read_published_appointments(store)) == []
    upload(csv_by_site)
    expected = [(str(n), "1" if n % 2 else None) for n in range(10, 60)]
    assert rows(read_published_extra_columns(store, ["a", "c"]), "a", "c") == [
        *expected,
        ("9", None),
    ]
    assert rows(ExtraColumnCatalog(store).read(), "column") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_tables_stay_readable_after_task_failure(upload, store, monkeypatch):
    monkeypatch.setattr(appointments, "task_count", lambda *_: 1)
    with lost_while_writing(deliveries):
        upload({1: feed([])})
    assert list(Path(store.root, FORM.name).rglob(f"{filesystem.TEMP_FILE_PREFIX}*"))

    upload({1: feed([])})
    for table_name in (
        FORM.name,
        "quarantine/appointment dates",
        "quarantine/booking files",
    ):
        assert rows(store.read(table_name)) == []


@pytest.mark.parametrize(
    ("owner", "step"),
    [(extras, "_name_columns"), (filesystem, "rename")],
    ids=["naming", "commit"],
)
def test_load_reassigns_column_names_after_write_conflict(
    upload, store, monkeypatch, owner, step
):
    original_step = getattr(owner, step)

    def inject_competing_load(*args):
        monkeypatch.setattr(owner, step, original_step)
        upload({2: feed(["Room", "NOTES"], "Ross,Max,30/10/2023,2,hip")})
        return original_step(*args)

    monkeypatch.setattr(owner, step, inject_competing_load)
    upload({1: feed(["Room", "Notes"], "Vale,Max,30/10/2023,1,knee")})
    assert rows(ExtraColumnCatalog(store).read(), "column") == [
        ("NOTES",),
        ("Notes_2",),
        ("Room",),
    ]
    stored_rows = rows(read_published_extra_columns(store, ["Room", "Notes", "NOTES"]))
    assert [row[-3:] for row in stored_rows] == [
        ("1", "knee", None),
        ("2", None, "hip"),
    ]
    assert not list(Path(store.root).rglob(f"{filesystem.TEMP_FILE_PREFIX}*"))


def test_sites_can_be_loaded_concurrently(spark, upload, store):
    site_feeds = [
        {n: feed(["Room", f"own {n}"], f"Vale,Max,30/10/2023,{n},x")} for n in range(3)
    ]
    run_concurrently(spark, *[partial(upload, site_feed) for site_feed in site_feeds])
    assert ExtraColumnCatalog(store).read().count() == 4
    extras_df = read_published_extra_columns(store, ["Room"])
    assert rows(extras_df, "site_id", "Room") == [(n, str(n)) for n in range(3)]


def test_extra_column_read_partitions_scale_with_bytes_not_file_count(
    spark, upload, store, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    parallelism = spark.sparkContext.defaultParallelism
    duplicate_line = "Vale,Max,30/10/2023,knee"
    site_ids = range(4 * parallelism)
    csv_text = feed(
        ["Notes"],
        duplicate_line,
        duplicate_line,
        "Vale,Max,30/10/2023,",
        ",Max,01/11/2023,NA",
    )
    upload(dict.fromkeys(site_ids, csv_text) | {len(site_ids): feed(["Notes"])})

    extras_df = read_published_extra_columns(store, ["Notes", "Room"])
    assert extras_df.rdd.getNumPartitions() == parallelism
    rows_per_site = [("30/10/2023", "knee"), ("30/10/2023", None), ("01/11/2023", None)]
    expected = Counter(
        (site_id, *row, None) for site_id in site_ids for row in rows_per_site
    )
    assert (
        Counter(rows(extras_df, "site_id", "start_date", "Notes", "Room")) == expected
    )

    monkeypatch.setattr(appointments, "_TASK_BYTES", 1 << 10)
    assert (
        read_published_extra_columns(store, ["Notes"]).rdd.getNumPartitions()
        > 2 * parallelism
    )
