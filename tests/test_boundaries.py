"""Boundary tests for the queries' business rules, with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsefold.jobs.held_rides import PendingRideStore
from pulsefold.jobs.reconciliation import DROPPED_RECORDS_TABLE
from pulsefold.queries.catalog import discover_queries
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.sources.tables import SCHEMAS
from tests.builders import (
    PEOPLE,
    RANGES,
    ROSTER,
    WEIGH_INS,
    after,
    day,
    make_panel,
    ride,
    rows,
    slot,
    stop,
    table,
    tcx,
    parse_utc,
    xlsx,
)

ADA = "tt_1_Ada Vale.tcx"
BEN = "tt_2_Ben Ross.tcx"
SECONDS_PER_DAY = 86_400


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner. Omitted tables use the default reference data, or else are empty."""
    default_tables = {
        "people": PEOPLE,
        "weigh_ins": WEIGH_INS,
        "lab_roster": ROSTER,
        "lab_ranges": RANGES,
    }

    def run_query(name: str, *args, **tables):
        for table_name, schema in SCHEMAS.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            records = (default_tables | tables).get(table_name, [])
            row_dicts = [
                r if isinstance(r, dict) else dict(zip(arrow_schema.names, r))
                for r in records
            ]
            path = tmp_path / f"{table_name}.parquet"
            pq.write_table(pa.Table.from_pylist(row_dicts, arrow_schema), path)
        return discover_queries()[name](spark, str(tmp_path), *args)

    return run_query


def make_trial(
    name: str, watts: float, upload_id: int = 1, start: str = "2023-10-04 09:00"
) -> list:
    return ride(name, [0, 180], upload_id, parse_utc(start), watts=watts)


def test_feed_is_on_time_from_previous_tuesday_through_monday(ask):
    arrivals = {
        "physio": "2023-10-02 23:59:59",
        "sc": "2023-10-03 00:00:00",
        "doctor": "2023-10-09 23:59:59",
        "coach": "2023-10-10 00:00:00",
    }
    files = [
        (n, 1, f"{feed}_appts_2023-10-09.csv", parse_utc(arrived_at))
        for n, (feed, arrived_at) in enumerate(
            [*arrivals.items(), ("doctor", "2023-11-01")]
        )
    ]
    result_df = ask("feed_delivery_check", booking_files=files)
    assert rows(result_df, "status", "feed", "files") == [
        ("early", "physio", 1),
        ("late", "coach", 1),
        *[
            ("missing", feed, 0)
            for feed in ("pilates", "rehab-planning", "soft-tissue")
        ],
        ("on_time", "doctor", 2),
        ("on_time", "sc", 1),
    ]


def test_form_date_check_flags_invalid_malformed_and_missing_dates(ask):
    dates = ["29/02/2024", "29/02/2023", "4/10/2023", "04/10/2023 ", None]
    records = [(n, 1, "Ada Vale", date, 50) for n, date in enumerate(dates)] * 2
    result_df = ask("form_date_check", weigh_ins=records)
    assert rows(result_df, "record_id", "problem", "bad_rows", "total_rows") == [
        (1, "impossible", 4, 5),
        (2, "layout", 4, 5),
        (3, "layout", 4, 5),
        (4, "missing", 4, 5),
    ]


def test_tie_is_not_a_personal_best_and_gaps_use_calendar_days(ask):
    points = [
        *make_trial(ADA, 200, 1, "2023-10-04 23:59"),
        *make_trial(ADA, 200.0000005, 2, "2023-10-05 00:05"),
        *make_trial(ADA, 200.00001, 3, "2023-10-05 00:05"),
        *ride(ADA, [0, 179.9], 4, watts=999),
    ]
    result_df = ask("trial_progression", trackpoints=points)
    assert rows(
        result_df, "trial_no", "upload_id", "days_since_previous", "is_best"
    ) == [
        (1, 1, None, True),
        (2, 2, 1, False),
        (3, 3, 0, True),
    ]


def test_leaderboard_breaks_tenth_place_tie_by_lower_user_id(ask):
    watts = {**{n: 400 - n for n in range(1, 10)}, 10: 100, 11: 100.00001}
    points = [
        point
        for n, power in watts.items()
        for point in make_trial(f"Rider {n}.tcx", power)
    ]
    weigh_ins = [(n, n, f"Rider {n}", "01/09/2023", 50) for n in watts]
    actual = rows(
        ask("trial_leaderboard", trackpoints=points, weigh_ins=weigh_ins),
        "place",
        "user_id",
        "ranked_people",
    )
    assert actual == [(n, n, 11) for n in range(1, 11)]


def test_change_ratio_from_zero_is_null_and_resent_reports_are_deduplicated(ask):
    panels = [
        make_panel(1, "R1", parse_utc("2023-10-04 23:00"), crp="9"),
        make_panel(2, "R1", parse_utc("2023-10-04 23:00"), crp="0"),
        make_panel(3, "R1", parse_utc("2023-10-05 01:00"), crp="<4"),
        make_panel(4, "R1", parse_utc("2023-10-05 02:00"), crp="6"),
    ]
    result_df = ask("lab_change_since_last", lab_panels=panels)
    columns = ["earlier_results", "days_since_previous", "earlier_mean", "change_ratio"]
    assert rows(result_df, *columns) == [
        (0, None, None, None),
        (1, 1, 0, None),
        (2, 0, 2, 1.5),
    ]


def test_energy_panel_uses_latest_sample_per_marker(ask):
    panels = [
        make_panel(1, "R1", after(0), ferritin="20", lh="3"),
        make_panel(2, "R1", after(SECONDS_PER_DAY), ferritin="haemolysed", lh=">5"),
        make_panel(3, "R1", after(2 * SECONDS_PER_DAY), crp="1"),
        make_panel(4, "R2", crp="1"),
    ]
    assert rows(ask("lab_energy_panel", lab_panels=panels)) == [
        ("R1", 20, None, 5, None, None, None, 2, after(0), after(SECONDS_PER_DAY))
    ]


def test_results_at_range_limit_are_abnormal_in_every_subtotal(ask):
    panels = [
        make_panel(1, "R1", parse_utc("2023-10-31 23:59:59"), ferritin="13"),
        make_panel(2, "R1", parse_utc("2023-11-01"), ferritin="13.01"),
        make_panel(3, "R2", None, ferritin="400"),
    ]
    result_df = ask("lab_abnormal_rates", lab_panels=panels).where(
        "test = 'all' AND sex = 'all'"
    )
    assert rows(result_df, "test_month", "measurements", "lows", "highs") == [
        ("2023-10", 1, 1, 0),
        ("2023-11", 1, 0, 0),
        ("all", 3, 1, 1),
        ("unknown", 1, 0, 1),
    ]


def test_dropped_result_reports_first_matching_reason(ask):
    roster = [*ROSTER, ("R3", "Cai", "Moor", "Moor", None, 20)]
    ranges = [(1, "CRP", "mg/L", 0, 5, "male", None)]
    panels = [
        make_panel(n, reg_no, crp="1")
        for n, reg_no in enumerate(["R1", "R2", "R3", "r2", None])
    ]
    result_df = ask(
        "lab_dropped_results", lab_panels=panels, lab_roster=roster, lab_ranges=ranges
    )
    assert rows(result_df, "reg_no", "reason") == [
        ("R1", "no_range_for_sex"),
        ("R3", "sex_missing"),
        ("r2", "not_on_roster"),
    ]


def test_follow_up_window_includes_day_28_and_excludes_day_29(ask):
    panels = [make_panel(1, "R1", ferritin="1"), make_panel(2, "R2", ferritin="1")]
    slots = [
        slot("Vale", date="03/10/2023", feed="doctor"),
        slot("Vale", "11:00 PM", "11:30 PM", date="01/11/2023", feed="doctor"),
        slot("Ross", "0:00", "0:30", date="02/11/2023", feed="doctor"),
        slot("Ross", date="05/10/2023"),
    ]
    result_df = ask("lab_doctor_followup", lab_panels=panels, booking_slots=slots)
    assert rows(result_df, "user_id", "wait_days", "followed_up") == [
        (1, 28, True),
        (2, None, False),
    ]


def test_athlete_profile_joins_do_not_fan_out(ask):
    result_df = ask(
        "athlete_profile",
        people=[*PEOPLE[:3], (9, 2, None, "Ben", "Ross", None, "01/09/2020")],
        trackpoints=ride(ADA, [0, SECONDS_PER_DAY, None], watts=[100, 300, 900])
        + ride(ADA, [9], 2, watts=200),
        lab_panels=[
            make_panel(1, "R1", ferritin="1"),
            make_panel(2, "R1", after(SECONDS_PER_DAY), ferritin="50"),
        ],
        booking_slots=[slot("Vale"), slot("Vale"), slot("Vale", date="10/10/2023")],
    )
    columns = [
        "about",
        "ride_days",
        "best_avg_power",
        "last_test_day",
        "abnormal_tests",
    ]
    assert rows(result_df, "user_id", *columns, "appointments") == [
        (1, "Ada Vale", 2, 300, day("2023-10-05"), 0, 2),
        (2, None, 0, None, None, 0, 0),
    ]


def test_names_match_only_records_within_job_date_range(ask):
    dates = {
        "Vale": "01/01/2014",
        "Ross": "31/12/2013",
        "Moor": "20/03/2030",
        "MOOR": "1/1/2020",
    }
    people = [
        (n, n, None, None, name, None, date)
        for n, (name, date) in enumerate(dates.items())
    ]
    slots = [
        *map(slot, ["VALE", "Vale ", "Ross", "Moor", "Moor"]),
        slot("Nobody", practitioner=""),
    ]
    result_df = ask("name_match_audit", people=people, booking_slots=slots)
    assert rows(result_df) == [
        ("booking", "moor", "ambiguous", 2, 2, 2, 3),
        ("booking", "ross", "unmatched", 0, 1, None, None),
        ("booking", "vale ", "unmatched", 0, 1, None, None),
    ]


def test_reliability_excludes_duplicates_and_riders_without_retest(ask):
    watts = {"Ada Vale": [100, 110], "Ben Ross": [200, 230], "Cai Moor": [500]}
    points = [
        point
        for name, powers in watts.items()
        for n, power in enumerate([*powers, powers[0]])
        for point in make_trial(f"tt_{n}_{name}.tcx", power)
    ]
    stats_by_metric = {
        metric: stats
        for metric, *stats in rows(ask("trial_reliability", trackpoints=points))
    }
    ms_within, ms_between = (50 + 450) / 2, 4 * 55**2
    errors = [math.sqrt(ms_within), 1.96 * math.sqrt(2 * ms_within)]
    icc = (ms_between - ms_within) / (ms_between + ms_within)
    assert stats_by_metric["avg_power"] == pytest.approx([2, 4, 160, *errors, icc])
    assert stats_by_metric["fatigue_index"] == [2, 4, 0, 0, 0, None]


def test_trial_joins_to_nearest_lab_result_within_28_days(ask):
    ferritin_by_day = {0: "10", 10: "20", 100: "30"}
    panels = [
        make_panel(n, "R1", after(n * SECONDS_PER_DAY), ferritin=value)
        for n, value in ferritin_by_day.items()
    ]
    watts_by_day = {5: 100, 38: 200, 39: 999, 72: 300}
    points = [
        p
        for n, w in watts_by_day.items()
        for p in ride(ADA, [0, 180], n, after(n * SECONDS_PER_DAY), watts=w)
    ]
    assert rows(
        ask("blood_power_association", lab_panels=panels, trackpoints=points)
    ) == [("ferritin", "female", 3, 1, pytest.approx(1), pytest.approx(0.2))]


def test_reconciliation_accounts_for_every_file_and_record(ask, store):
    header = ["Reg No", "Date Time Received", "Ferritin", "GFR"]
    sheet = [
        header,
        *([reg_no, 45203, 20, 90] for reg_no in ["R1", "R3", "R4", "R9", None]),
    ]
    roster = [
        *ROSTER,
        ("R3", "Cai", "Moor", "Moor", "M"),
        ("R4", "Eve", "Lark", "Lark", "F"),
    ]
    feed_csv = "user_id,Coach,start_date\nVale,Lee,09/10/2023\n"
    file_name = "coach_appts_2023-10-09.csv"
    extra_rows = "Moor,Lee,09/10/2023\nTBC,Lee,09/10/2023\nVale,,09/10/2023\nVale,Lee,9/10/2023\n"
    result_df = ask(
        "upload_reconciliation",
        store.root,
        lab_roster=roster,
        ride_files=[
            (1, ADA, None, tcx([1, 2])),
            (1, "x.tcx", None, tcx([1])),
            (2, ADA, None, ""),
        ],
        lab_workbooks=[
            (n, "w", None, c) for n, c in enumerate([xlsx(sheet), xlsx([]), None])
        ],
        booking_files=[
            (n, 1, file_name, after(n), t)
            for n, t in enumerate([feed_csv, feed_csv + extra_rows, None])
        ],
    )
    assert [row[1:2] + row[3:] for row in rows(result_df)] == [
        (0, "superseded", 1, 0, 1, 0, 0),
        (1, "loaded", 5, 3, 2, 1, 1),
        (2, "rejected", 0, 0, 0, 0, 0),
        (0, "loaded", 8, 6, 2, 2, 2),
        (1, "rejected", 0, 0, 0, 0, 0),
        (2, "rejected", 0, 0, 0, 0, 0),
        (1, "loaded", 2, 2, 0, 0, 0),
        (1, "loaded", 1, 0, 1, 0, 0),
        (2, "rejected", 0, 0, 0, 0, 0),
    ]
    assert store.read(DROPPED_RECORDS_TABLE).select("reason").dropna().count() == 6


def test_pending_ride_is_released_once_with_earliest_arriving_weight(spark, store):
    def make_trackpoints(name: str, upload_id: int = 1) -> list[dict]:
        return ride(name, [0, 1], upload_id, watts=200, arrived_at=after(100))

    def release(points: list[dict], weigh_ins: list[tuple]) -> list[tuple]:
        ride_store.release(
            table(spark, "trackpoints", points), table(spark, "weigh_ins", weigh_ins), 7
        )
        return rows(
            ride_store.outcomes(),
            "file_name",
            "status",
            "published_at",
            "samples",
            "weight",
        )

    ride_store = PendingRideStore(store)
    points = [*make_trackpoints(ADA), *make_trackpoints(BEN)]
    weigh_ins = [
        (1, 1, "Ada Vale", "01/09/2023", 50, after(100)),
        (2, 1, "Ada Vale", "02/09/2023", 55, after(101)),
        (3, 2, "Ben Ross", "01/09/2023", 80, after(500)),
        (4, 2, "Ben Ross", "02/09/2023", 90, after(600)),
    ]
    ada_outcome = (ADA, "on_arrival", after(100), 2, 50)
    assert release(points, weigh_ins[:2]) == [ada_outcome, (BEN, "held", None, 0, None)]
    with stop(KeyedTable, "upsert"):
        release([], weigh_ins)
    assert release(points, weigh_ins) == [
        ada_outcome,
        (BEN, "released", after(500), 2, 80),
    ]
    assert store.read("Time Trial Raw").count() == 4


def test_late_arriving_trackpoints_are_published_with_pending_ride(spark, store):
    ride_store = PendingRideStore(store)
    points = ride(BEN, range(15), watts=200, arrived_at=after(100))
    late_points = [{**point, "arrived_at": after(300)} for point in points[5:]]
    ben_weigh_ins = [(3, 2, "Ben Ross", "01/09/2023", 80, after(500))]
    for batch, weigh_ins in [
        (points[:5], []),
        (late_points[:5], []),
        *[(late_points[3:], ben_weigh_ins)] * 2,
    ]:
        ride_store.release(
            table(spark, "trackpoints", batch), table(spark, "weigh_ins", weigh_ins), 7
        )
    assert rows(ride_store.outcomes(), "arrived_at", "samples") == [(after(300), 15)]
    assert store.read("Time Trial Raw").count() == 15
