import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.sinks.files import write_files
from pulsefold.sources import folders
from pulsefold.sources.csv_text import parse_csv_header, parse_csv_rows
from pulsefold.sources.lookups import read_lookup
from pulsefold.sources.sheets import unpivot_sheet
from pulsefold.sources.tcx import read_trackpoints
from pulsefold.sources.xlsx import read_xlsx_rows
from tests.builders import (
    make_df,
    write_test_files,
    rows,
    tcx,
    parse_utc,
    xlsx,
    make_xlsx_from_parts,
)


def documents(spark, column_ddl: str, contents):
    return make_df(spark, f"id long, {column_ddl}", list(enumerate(contents)))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(st.text('a é,"\n\r\\', max_size=4), min_size=1)), min_size=10
    )
)
def test_csv_parser_round_trips_python_csv_output(spark, files):
    def to_csv_text(records) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        return buffer.getvalue()

    parsed_df = parse_csv_rows(
        documents(spark, "csv_text string", map(to_csv_text, files))
    )
    assert rows(parsed_df) == [
        (i, *line) for i, file in enumerate(files) for line in enumerate(file)
    ]


def test_csv_parser_tolerates_bom_blank_lines_and_unbalanced_quotes(spark):
    texts = ['\ufeff\r\n"a",b\r\n\r\n5" nail,x\n \n"open,y', "\ufeff", "", None]
    files_df = documents(spark, "csv_text string", texts)
    assert rows(parse_csv_rows(files_df)) == [
        (0, 0, ["a", "b"]),
        (0, 1, ['5" nail', "x"]),
        (0, 2, [" "]),
        (0, 3, ['"open', "y"]),
    ]
    assert rows(files_df, "id", parse_csv_header("csv_text")) == [
        (0, ["a", "b"]),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'said "rest",\n' * 50_000
    text = 'a,"' + long_field.replace('"', '""') + '"' + ",x" * 20_000
    assert rows(parse_csv_rows(documents(spark, "csv_text string", [text]))) == [
        (0, 0, ["a", long_field, *["x"] * 20_000])
    ]


def test_trackpoints_are_found_by_local_name_at_any_depth(spark):
    document = """<?xml version="1.0"?><t:Ride xmlns:t="urn:t"><Cadence>1</Cadence>
        <Lap><t:Trackpoint>
            <t:Time> 2023-10-04T10:00:00.5+01:00 </t:Time><DistanceMeters>1e1</DistanceMeters>
            <HeartRateBpm><Value><![CDATA[150]]></Value></HeartRateBpm><Cadence>90</Cadence>
            <Extensions><Other/>
            <x:TPX><x:Speed> 9.5 </x:Speed><x:Watts>201</x:Watts></x:TPX></Extensions>
        </t:Trackpoint><Trackpoint/></Lap><!-- <Trackpoint/> -->
        <Lap><Track><Trackpoint>
            <Time>unset</Time><Cadence>NaN</Cadence>
            <Value>5</Value><Watts>5</Watts><DistanceMeters/>
        </Trackpoint></Track></Lap></t:Ride>"""
    assert rows(read_trackpoints(documents(spark, "xml_text string", [document]))) == [
        (0, 1, parse_utc("2023-10-04 09:00:00.5"), 10, 150, 90, 9.5, 201, None),
        (0, 2, *[None] * 7),
        (0, 3, *[None] * 7),
    ]


def test_malformed_tcx_yields_error_and_no_trackpoints(spark):
    # The first document is deliberately truncated.
    texts = [tcx([1, 2, 3])[:-20], None, "<Ride/>", tcx([7] * 12_000), tcx([8])]
    parsed_df = read_trackpoints(documents(spark, "xml_text string", texts).coalesce(1))
    counts_df = parsed_df.groupBy("id", F.substring("problem", 1, 10), "watts").agg(
        F.count("point_seq")
    )
    assert rows(counts_df) == [
        (0, "ill-formed", None, 0),
        (1, "no content", None, 0),
        (3, None, 7, 12_000),
        (4, None, 8, 1),
    ]


def test_shared_and_inline_strings_parse_identically(spark):
    sheet_rows = [
        ["Reg No", "Reg  No", None, "Lab #"],
        [" R1 ", None, 2.5, "<5", "extra"],
        [],
        [" "],
    ]
    workbooks_df = documents(
        spark, "xlsx_bytes binary", [xlsx(sheet_rows), xlsx(sheet_rows, shared=True)]
    )
    expected_cells = [
        (1, 1, "reg_no", "R1"),
        (1, 3, "x", "2.5"),
        (1, 4, "lab_number", "<5"),
        (1, 5, "x_2", "extra"),
    ]
    assert rows(unpivot_sheet(read_xlsx_rows(workbooks_df), "id")) == [
        (i, *c) for i in (0, 1) for c in expected_cells
    ]


def test_sparse_sheet_preserves_row_and_column_numbers(spark):
    workbook = make_xlsx_from_parts(
        '<row r="5"><c r="B5" t="s"><v>0</v></c><c r="AA5" t="b"><v>1</v></c></row>',
        "<si><r><t>ha</t></r><r><t>lf </t></r><rPh><t>sound</t></rPh></si>",
    )
    cells_df = unpivot_sheet(
        read_xlsx_rows(documents(spark, "xlsx_bytes binary", [workbook])), "id"
    )
    assert rows(cells_df) == [(0, 4, 2, "x_2", "half"), (0, 4, 27, "x_27", "1")]


def test_corrupt_workbook_yields_error_and_no_cells(spark):
    # Each workbook is deliberately invalid.
    corrupt_workbooks = [
        None,
        b"",
        xlsx([["a"]])[:-30],
        make_xlsx_from_parts("<row>"),
        make_xlsx_from_parts('<row><c t="s"><v>3</v></c></row>'),
    ]
    parsed_df = read_xlsx_rows(documents(spark, "xlsx_bytes binary", corrupt_workbooks))
    assert rows(parsed_df, "id", "cells", F.col("problem").isNotNull()) == [
        (i, None, True) for i in range(5)
    ]


def test_ride_files_preserves_names_and_parses_ids_from_path_labels(spark, tmp_path):
    names = [
        "a+9%20_1_Élo O'Neil.tcx",
        "upload_id=7/x.tcx",
        "upload_id=8@x%2Fy.tcx",
        "day 1/x.tcx",
    ]
    folder = write_test_files(tmp_path / "in box", dict.fromkeys(names, "<Ride/>"))
    files_df = folders.ride_files(folders.read_folder(spark, folder))
    files_by_path = {
        path: rest
        for path, *rest in rows(files_df, "relative_path", "file_name", "upload_id")
    }
    assert [files_by_path[name][0] for name in names] == [
        names[0],
        "x.tcx",
        "x/y.tcx",
        "x.tcx",
    ]
    assert (files_by_path[names[1]][1], files_by_path[names[2]][1]) == (7, 8)
    assert len({upload_id for _, upload_id in files_by_path.values()}) == 4


def test_arbitrary_file_names_round_trip_through_folder(spark, tmp_path):
    names = ["_hidden", "a/../b:c", "50% + [é]*.csv", "file_id=9@x", ""]
    files_df = make_df(
        spark, "file_id long, file_name string", list(enumerate(names, start=-1))
    )
    path_col = folders.build_labelled_path(file_id=F.col("file_id"))
    write_files(
        files_df.select(path_col.alias("relative_path"), F.lit("x").alias("content")),
        str(tmp_path),
    )
    round_trip_df = folders.to_csv_documents(folders.read_folder(spark, str(tmp_path)))
    assert rows(round_trip_df, "file_id", "file_name") == rows(files_df)


LOOKUP_SCHEMA = "row_seq long, lab_id string, age int"


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("roster.csv", "\ufeffAge,Note,ID\r\n28,x,R1\r\nNA,,R2\r\n"),
        ("roster.xlsx", xlsx([["ID", "Age"], ["R1", 28], ["R2"]])),
    ],
    ids=["csv", "workbook"],
)
def test_read_lookup_maps_columns_by_header_and_preserves_row_order(
    spark, tmp_path, name, content
):
    folder = write_test_files(tmp_path, {name: content})
    for path in (folder, f"{folder}/{name}"):
        assert rows(read_lookup(spark, path, LOOKUP_SCHEMA, {"lab_id": "id"})) == [
            (1, "R1", 28),
            (2, "R2", None),
        ]


def test_read_lookup_rejects_file_with_missing_column(spark, tmp_path):
    folder = write_test_files(
        tmp_path, {"good.csv": "lab_id,age\nR1,2\n", "bad.csv": "lab_id\nR1\n"}
    )
    with pytest.raises(ValueError, match="bad.csv: missing column: age"):
        read_lookup(spark, folder, "lab_id string, age int")


def test_ordered_lookup_requires_single_file(spark, tmp_path):
    folder = write_test_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], "lab_id,age\nR1,2\n")
    )
    with pytest.raises(ValueError, match="single file"):
        read_lookup(spark, folder, LOOKUP_SCHEMA)
