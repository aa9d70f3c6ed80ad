"""Compare each catalog query that has a SQL equivalent against DuckDB on the same tables."""

import pyarrow.parquet as pq
import pytest

from pulsefold.operators.groups import MAX_GROUP_ROWS_CONF
from pulsefold.queries.catalog import discover_queries
from pulsefold.queries.sql import has_statement, build_statement
from pulsefold.sources.tables import SCHEMAS
from tests.comparison import assert_same_table, connect_duckdb

QUERIES = discover_queries()

# Queries that sort or aggregate rows per key, and therefore split hot keys across tasks.
TASK_SPLITTING_QUERIES = [
    "appointment_clashes",
    "duplicate_rides",
    "heart_rate_zones",
    "held_rides_release",
    "identity_clusters",
    "lab_amendments_merge",
    "lab_attribution_repair",
    "lab_change_since_last",
    "lab_energy_panel",
    "lab_flags_report",
    "lab_persistent_flags",
    "lab_reference_intervals",
    "pacing_profile",
    "power_curve",
    "practitioner_weekly_load",
    "ride_quality_audit",
    "ride_resample",
    "trial_progression",
    "trial_weight_asof",
    "weight_outliers",
]

# SQL expressions that skew a third of each table onto one key and inject null or invalid values.
DIRTY_DATA_EXPRESSIONS = {
    "people": """
        if(record_id % 3 = 0, 'Hot Person', about) AS about,
        if(record_id % 3 = 0, '1-1-2000', date_of_birth) AS date_of_birth""",
    "weigh_ins": """
        if(entry_id % 3 = 0, 1, user_id) AS user_id,
        if(entry_id % 3 = 0, 'Hot Person', about) AS about,
        if(entry_id % 17 = 0, 'inf'::DOUBLE, weight_kg) AS weight_kg""",
    "trackpoints": """
        if(length(file_name) % 3 = 0, 0, upload_id) AS upload_id,
        if(length(file_name) % 3 = 0, 'tt_1_Hot Person.tcx', file_name) AS file_name,
        row_number() OVER (ORDER BY t.upload_id, t.file_name, t.point_seq) AS point_seq,
        if(point_seq % 41 = 0, NULL, point_time) AS point_time,
        if(point_seq % 37 = 1, 'nan'::DOUBLE, watts) AS watts""",
    "lab_panels": """
        if(panel_id % 3 = 0, (SELECT min(lab_id) FROM lab_roster), reg_no) AS reg_no,
        if(panel_id % 19 = 0, NULL, date_time_received) AS date_time_received,
        if(panel_id % 7 < 5, '<5', ferritin) AS ferritin""",
    "booking_slots": """
        if(length(surname) % 3 = 0, (SELECT min(surname) FROM people), surname) AS surname""",
}


@pytest.fixture(scope="module")
def lopsided_dir(small_data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("lopsided")
    connection = connect_duckdb(small_data_dir)
    for name in SCHEMAS:
        replace_clause = (
            f"REPLACE ({DIRTY_DATA_EXPRESSIONS[name]})"
            if name in DIRTY_DATA_EXPRESSIONS
            else ""
        )
        query = f"SELECT * {replace_clause} FROM {name} t"
        if name == "trackpoints":
            duplicates_query = (
                f"SELECT * REPLACE (upload_id + 1000 AS upload_id) FROM ({query})"
            )
            query = f"{query} UNION ALL {duplicates_query}"
        pq.write_table(
            connection.sql(query).to_arrow_table(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", TASK_SPLITTING_QUERIES)
def test_query_matches_sql_when_hot_keys_are_split(
    spark, configure, lopsided_dir, name
):
    configure(
        {MAX_GROUP_ROWS_CONF: 1, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert_matches_sql(spark, name, lopsided_dir)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("stable_sort", ["last_name", "panel_id"]),
        ("lab_flags", ["Last Name", "panel_id", "test_seq"]),
        ("lab_flags_without_phase", ["Last Name", "panel_id", "test_seq"]),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, configure, data_dir, name, order):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    column_values = (
        QUERIES[name](spark, data_dir).toArrow().select(order).to_pydict().values()
    )
    sort_keys = [
        (last_name is None, last_name or "", *rest)
        for last_name, *rest in zip(*column_values)
    ]
    assert len(set(sort_keys)) > 100 and sort_keys == sorted(sort_keys)
