"""Helpers for building test inputs and collecting results. All people and values are fictional."""

import contextlib
import datetime as dt
import io
import itertools
import os
import zipfile
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsefold.sources.tables import SCHEMAS

START_TIME = dt.datetime(2023, 10, 4, 9, tzinfo=dt.UTC)


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def after(seconds: float | None, start: dt.datetime = START_TIME) -> dt.datetime | None:
    return None if seconds is None else start + dt.timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def table(spark: SparkSession, name: str, records=()) -> DataFrame:
    """Create a DataFrame with the schema of the input table `name`."""
    return make_df(spark, SCHEMAS[name], records)


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples, with None first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples."""
    return sort_nulls_first(collect_tuples(df, *columns))


def ride(
    file_name: str, seconds, upload_id: int = 1, start=START_TIME, **measures
) -> list[dict]:
    """Build a ride's trackpoints. Each measure is a list of per-point values or a constant."""
    return [
        {
            "upload_id": upload_id,
            "file_name": file_name,
            "point_seq": i + 1,
            "point_time": after(offset_secs, start),
            **{
                name: v[i] if isinstance(v, list) else v for name, v in measures.items()
            },
        }
        for i, offset_secs in enumerate(seconds)
    ]


def tcx(watts, start: dt.datetime = START_TIME) -> str:
    """Build a TCX document with one trackpoint per second."""
    points = "".join(
        f"<Trackpoint><Time>{after(i, start):%Y-%m-%dT%H:%M:%SZ}</Time>"
        f"<DistanceMeters>{10 * i}</DistanceMeters>"
        f"<Extensions><e:TPX><e:Watts>{power}</e:Watts></e:TPX></Extensions></Trackpoint>"
        for i, power in enumerate(watts)
    )
    return (
        f'<Ride xmlns="urn:ride" xmlns:e="urn:extension"><Track>{points}</Track></Ride>'
    )


def make_xlsx_from_parts(sheet_data: str, shared_strings: str | None = None) -> bytes:
    """Build an XLSX workbook whose first sheet is deliberately not `sheet1.xml`."""
    parts = {
        "workbook.xml": (
            '<workbook xmlns:r="urn:r">'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
        "worksheets/sheet1.xml": '<worksheet><row r="2"><c r="A2"><v>0</v></c></row></worksheet>',
        "worksheets/sheet2.xml": f"<worksheet><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    if shared_strings:
        parts["sharedStrings.xml"] = f"<sst>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def xlsx(sheet_rows, shared: bool = False) -> bytes:
    """Build an XLSX workbook from rows of strings, numbers and None."""
    shared_strings = []

    def render_cell(value) -> str:
        if not isinstance(value, str):
            return "<c/>" if value is None else f"<c><v>{value}</v></c>"
        if not shared:
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = "".join(
        f"<row>{''.join(map(render_cell, row))}</row>" for row in sheet_rows
    )
    return make_xlsx_from_parts(sheet_data, "".join(shared_strings))


def make_encoder_export(*sample_lines: str, reps: int = 1) -> str:
    """Build an encoder export with the standard header and five description lines."""
    rep_header = "Dist # (mm),Dist # + (mm),Speed # (m/s),Accel # (m/s^2),Force # (N),Power # (W)"
    header = ",".join(
        ["", *[rep_header.replace("#", str(rep + 1)) for rep in range(reps)]]
    )
    return "\n".join([header, *["note" + ",9" * 6 * reps] * 5, *sample_lines]) + "\n"


def write_test_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write files under `folder` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def list_data_files(folder: Path | str) -> list[str]:
    """List the files under `folder`, excluding the job log and Hadoop checksum files."""
    paths = [
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    ]
    return sorted(
        str(path) for path in paths if path.parts[0] != "_log" and path.suffix != ".crc"
    )


# Path prefixes that Spark's built-in file source skips or fails on.
EDGE_CASE_PATHS = ["_", ".", "09:30", "_drafts/", "a:b/"]


PEOPLE = [
    (1, 1, "Ada Vale", "Ada", "Vale", "15-03-1995", "01/09/2020"),
    (2, 1, "Ada Vale", "Ada", "Vale", "15-03-1995", "01/09/2022"),
    (3, 2, "Ben Ross", "Ben", "Ross", "20-11-1990", "01/09/2020"),
    (4, 3, "Cai Moor", "Cai", "Moor", "01-01-2000", "01/09/2021"),
    (5, 4, "Dee Moor", "Dee", "Moor", "02-02-1998", "01/09/2021"),
]

WEIGH_INS = [
    (1, 1, "Ada Vale", "01/07/2023", 52.0),
    (2, 1, "Ada Vale", "01/09/2023", 50.0),
    (3, 1, "Ada Vale", "01/09/2023", 51.0),
    (4, 1, "Ada Vale", "15/09/2023", 35.0),
    (5, 2, "Ben Ross", "10/10/2023", 80.0),
    (6, 2, "Ben Ross", "11/10/2023", None),
    (7, 3, "Cai Moor", "01/05/2023", 60.0),
]

ROSTER = [
    ("R1", "Ada", "Vale", "Vale", "F", 28),
    ("R2", "Ben", "Ross", "ROSS", "M", 32),
]

SURVEYS = [("Ada Vale", "No", "24-09-2023", 99)]

# Fictional reference ranges, not clinical guidance.
RANGES = [
    (1, "Ferritin", "ug/L", 30, 400, "male", None),
    (2, None, None, 13, 150, "female", None),
    (3, "Adjusted Calcium", "mmol/L", 2.2, 2.6, None, None),
    (4, "Testosterone", "nmol/L", 8, 30, "male", None),
    (5, None, None, 0.5, 1.8, "female", None),
    (6, "LH", "IU/L", 1.7, 8.6, "male", None),
    (7, None, None, 2.4, 12.6, "female", "follicular"),
    (8, None, None, 14, 95.6, "female", "mid-cycle"),
    (9, None, None, 1, 11.4, "female", "luteal"),
]


def make_panel(
    panel_id: int, reg_no: str | None, received_at=START_TIME, **results
) -> dict:
    """Build a blood panel record whose `reported_at` increases with `panel_id`."""
    id_fields = {
        "panel_id": panel_id,
        "reg_no": reg_no,
        "date_time_received": received_at,
    }
    return {**id_fields, "reported_at": after(panel_id), **results}


def slot(surname, start="9:00 AM", end="9:30 AM", date="09/10/2023", **others) -> dict:
    """Build a booking slot record, by default for physiotherapist P1."""
    defaults = {
        "site_id": 1,
        "feed": "physio",
        "week_start": day("2023-10-09"),
        "practitioner": "P1",
    }
    times = {"start_date": date, "start_time": start, "end_date": date, "end_time": end}
    return {**defaults, "surname": surname, **times, **others}


def write_lab_inputs(folder: Path) -> dict[str, str]:
    """Write the blood-result job's inputs in the clinics' formats, and return the four paths."""
    header = [
        "Lab #",
        "Reg No",
        "Date Time Received",
        "Ferritin",
        "Testosterone IA",
        "GFR",
        "Note",
    ]
    result_rows = [
        [1, "R1", 45203.4, 13, "<0.404", ">90"],
        [2, "R2", "n/a", 400, None, 75],
        ["end"],
    ]
    workbooks = {
        "october.xlsx": xlsx([header, *result_rows], shared=True),
        "narrow.xlsx": xlsx([["Reg No", "Ferritin"], ["R1", 1]]),
        # Deliberately truncated.
        "cut.xlsx": xlsx([header])[:100],
    }
    range_lines = ["Test,Units,Lower Ref Limit,Upper Ref Limit,Comments,Phase"]
    range_lines += [
        ",".join("" if cell is None else str(cell) for cell in row[1:])
        for row in RANGES
    ]
    lookups = {
        "roster.xlsx": xlsx(
            [["ID", "First Name", "Last Name", "SB Surname", "Sex", "Age"], *ROSTER]
        ),
        "ranges.csv": "\n".join(range_lines),
        "surveys.csv": (
            "About,Are you currently using any form of contraception,"
            "On which day did your current menstrual cycle start?,Day of Cycle\n"
            "Ada Vale,No,24-09-2023,99\n"
        ),
    }
    write_test_files(folder, lookups)
    paths = {Path(name).stem: str(folder / name) for name in lookups}
    return {"results": write_test_files(folder / "results", workbooks), **paths}


@contextlib.contextmanager
def stop(owner, name: str, after_calls: int = 0):
    """Patch `name` on `owner` to raise after `after_calls` calls, and expect the block to fail."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextlib.contextmanager
def lost_while_writing(module):
    """Kill the worker process mid-write, without cleanup, and expect the block to fail."""
    original = module.writing

    @contextlib.contextmanager
    def crash_during_write(storage, path: str):
        with original(storage, path) as file:
            yield file
            os._exit(1)

    with mock.patch.object(module, "writing", crash_during_write), pytest.raises(
        Exception, match="crashed"
    ):
        yield
