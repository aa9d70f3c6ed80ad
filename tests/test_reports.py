"""Record-level tests for the CSV blood test reports."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pulsefold.jobs.labs import write_lab_reports
from pulsefold.plans.labs.reports import low_high_report
from pulsefold.queries.labs import results as labs
from pulsefold.sinks.reports import read_report_records, write_report
from pulsefold.workspace import materialize, materialize_partitioned
from tests.builders import make_df, collect_tuples, rows

REPORTS = {
    "all_data": labs.lab_full_report,
    "flags": labs.lab_flags_report,
    "flags_wo_phase": labs.lab_low_high_report,
}


@pytest.fixture(autouse=True)
def several_parts(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def printed(record) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        if isinstance(value, float):
            return f"{Decimal(repr(value + 0.0)).normalize():f}"
        return "NA" if value is None else str(value)

    return ",".join(map(format_field, record))


@pytest.mark.parametrize("query", REPORTS.values())
def test_written_report_matches_returned_rows_in_order(
    spark, small_data_dir, tmp_path, query
):
    report_df = query(spark, small_data_dir, str(tmp_path))
    header = printed(report_df.columns) + "\n"
    part_files = sorted(tmp_path.glob("report=*/*.csv"))
    part_texts = [part_file.read_bytes().decode() for part_file in part_files]
    assert len(part_files) > 1 and all(text.startswith(header) for text in part_texts)
    written_text = "".join(text.removeprefix(header) for text in part_texts)
    assert written_text == "".join(
        printed(row) + "\n" for row in collect_tuples(report_df)
    )

    if query is labs.lab_full_report:
        panel_ids, line_numbers = zip(*collect_tuples(report_df, "panel_id", "line_no"))
        assert list(panel_ids) == sorted(panel_ids)
        assert all(
            current in (1, previous + 1)
            for previous, current in zip(line_numbers, line_numbers[1:])
        )
    else:
        sort_keys = collect_tuples(report_df, "last_name", "panel_id", "test_seq")
        assert sort_keys == sorted(
            sort_keys, key=lambda row: (row[0] is None, row[0] or "", *row[1:])
        )


def test_clinician_reports_have_same_rows_with_labelled_headers(spark, small_data_dir):
    records = rows(labs.lab_report_files(spark, small_data_dir))
    for name, query in REPORTS.items():
        record_numbers, (header, *lines) = zip(
            *[record[1:] for record in records if record[0] == name]
        )
        internal_columns = (
            "report_rank",
            "panel_id",
            "line_no",
            "test_seq",
            "range_scope",
        )
        expected = list(
            map(
                printed,
                collect_tuples(query(spark, small_data_dir).drop(*internal_columns)),
            )
        )
        assert record_numbers == tuple(range(len(expected) + 1)) and sorted(
            lines
        ) == sorted(expected)
        assert [line.split(",")[1] for line in lines] == [
            line.split(",")[1] for line in expected
        ]
        assert header.startswith('"First Name","Last Name",') and header.endswith(
            ',"value"'
        )
        assert (
            '"Test","Value","Units","Abnormal","low",' in header
            and "high_mid.cycle" in header
        )


def test_low_high_report_reuses_flags_report_without_counting_rows(
    spark, small_data_dir, tmp_path, monkeypatch
):
    results_df = labs.lab_results(spark, small_data_dir)
    null_name_df = results_df.withColumn("last_name", F.lit(None).cast("string"))
    materialized_df = materialize(results_df.union(results_df).union(null_name_df))
    row_count = materialized_df.count()
    captured_reports = []

    def report_spy(*args, **kwargs):
        captured_reports.append(low_high_report(*args, **kwargs))
        return captured_reports[-1]

    with monkeypatch.context() as patch:
        patch.setattr("pulsefold.jobs.labs.low_high_report", report_spy)
        patch.setattr(type(materialized_df), "count", Mock(side_effect=AssertionError))
        paths = write_lab_reports(
            materialized_df, ["panel_id"], str(tmp_path), row_count=row_count
        )
    plan = captured_reports[0].rows._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Exchange" not in plan

    written_lines = [
        line for _, line in rows(read_report_records(spark, paths["low_high"]))[1:]
    ]
    expected_df = low_high_report(materialized_df).rows
    assert written_lines and sorted(written_lines) == sorted(
        map(printed, collect_tuples(expected_df))
    )
    sort_columns = ["last_name", "panel_id", "test_seq"]
    assert collect_tuples(captured_reports[0].rows, *sort_columns) == collect_tuples(
        expected_df, *sort_columns
    )


def test_flag_reports_scan_only_flagged_results(spark, small_data_dir, monkeypatch):
    row_counts = []

    def write_spy(results_df, *args, **kwargs):
        flagged_df = results_df.dropna(subset=["abnormal"])
        count = len(flagged_df.collect())
        scan = flagged_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        row_counts.extend(
            [scan.metrics().apply("numOutputRows").value(), count, results_df.count()]
        )
        return write_lab_reports(results_df, *args, **kwargs)

    monkeypatch.setattr(labs, "write_lab_reports", write_spy)
    labs.lab_report_files(spark, small_data_dir)
    scanned_count, flagged_count, total_count = row_counts
    assert 0 < scanned_count == flagged_count < total_count


@pytest.mark.parametrize("flags", [[], [None], ["Low", "Low", None, "phase-specific"]])
def test_partitioning_by_flag_preserves_schema_and_rows(spark, flags):
    records = [(flag, text) for flag in flags for text in ("", None, "NA")]
    results_df = make_df(spark, "abnormal string, value_text string", records)
    materialized_df = materialize_partitioned(results_df, "abnormal")
    assert materialized_df.dtypes == results_df.dtypes and rows(
        materialized_df
    ) == rows(results_df)


def test_empty_results_produce_header_only_reports(spark, small_data_dir, tmp_path):
    empty_df = materialize(labs.lab_results(spark, small_data_dir).limit(0))
    paths = write_lab_reports(
        empty_df, ["panel_id"], str(tmp_path), labelled=True, row_count=0
    )
    assert list(paths) == list(REPORTS)
    assert all(
        rows(read_report_records(spark, path), "record_no") == [(0,)]
        for path in paths.values()
    )


def test_numbers_use_decimal_notation_and_empty_report_keeps_header(spark, tmp_path):
    numbers_df = make_df(
        spark, "x double", [(30.0,), (-0.0,), (1e-5,), (1e22,), (None,)]
    )
    path = write_report(numbers_df, str(tmp_path), "numbers", ["x"])
    expected_lines = ['"x"', "NA", "0", "0.00001", "30", "1" + "0" * 22]
    assert rows(read_report_records(spark, path)) == list(enumerate(expected_lines))
    write_report(numbers_df.limit(0), str(tmp_path), "numbers")
    assert rows(read_report_records(spark, path)) == [(0, '"x"')]
    assert len(list(Path(path).glob("*.csv"))) == 1
