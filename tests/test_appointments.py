"""Example-based tests for booking feed parsing and the appointment calendar."""

import pytest

from pulsefold.plans.appointments import calendar, feeds, resolve
from pulsefold.plans.people import get_bookable_people
from tests.builders import PEOPLE, START_TIME, day, rows, slot, table, parse_utc

REHAB_CSV = """Practitioner,About,user_id,Is Dancer,Date,Start Time,Finish Time
Rehab Planning,Ross,999,TRUE,10/10/2023,1:00 PM,1:30 PM
Rehab Planning,Vale,999,FALSE,10/10/2023,2:00 PM,2:30 PM
Rehab Planning,Vale,999,,10/10/2023,2:00 PM,2:30 PM
Other,Vale,999,T,10/10/2023,3:00 PM,3:30 PM
"""


@pytest.fixture(scope="module")
def directory(spark):
    return get_bookable_people(table(spark, "people", PEOPLE))


def booking_files(spark, files: dict):
    records = [
        (i, 1, name, START_TIME, text) for i, (name, text) in enumerate(files.items())
    ]
    return table(spark, "booking_files", records)


def build_calendar(spark, directory, *slots):
    return calendar.appointment_calendar(
        table(spark, "booking_slots", slots), directory
    )


def test_shared_surname_matches_both_people_and_unknown_surname_is_unmatched(
    spark, directory
):
    slots = [
        slot("VALE"),
        slot("Vale"),
        slot("Ross", practitioner=""),
        slot("Moor"),
        slot("Nobody"),
    ]
    resolved_df = resolve.resolve_standard_appointments(
        table(spark, "booking_slots", slots), directory
    )
    assert rows(resolved_df, "user_id", "physio", "form") == [
        (user_id, "P1", "Physiotherapy Appointment") for user_id in (None, 1, 3, 4)
    ]


def test_rehab_appointments_include_only_dancer_rehab_planning_rows(spark, directory):
    files_df = feeds.filter_valid_files(
        booking_files(spark, {"rehab-planning_appts_09-10-2023.csv": REHAB_CSV})
    )
    rehab_df = resolve.resolve_rehab_appointments(
        feeds.parse_file_slots(files_df), directory
    )
    assert rows(
        rehab_df, "week_start", "user_id", "start_time", "end_date", "end_time"
    ) == [(day("2023-10-09"), 2, "1:00 PM", "10/10/2023", "1:30 PM")]


def test_maps_columns_by_header_and_preserves_extra_columns(spark):
    text = '\ufeffRoom,S&C,Notes,user_id\r\nGym,Kim,"left, ""sore""\nknee",Vale\r\n\r\nNA,"",\r\n'
    slots_df = feeds.parse_file_slots(
        feeds.filter_valid_files(
            booking_files(spark, {"sc_appts_2023-10-09.csv": text})
        )
    )
    assert rows(
        slots_df, "row_seq", "surname", "practitioner", "start_date", "extras"
    ) == [
        (1, "Vale", "Kim", None, 'Notes=left, "sore"\nknee|Room=Gym'),
        (2, None, None, None, None),
    ]


def test_invalid_files_report_rejection_reason(spark):
    files = {
        "coach_appts_2023-10-09 (1).csv": "user_id,Coach",
        "coach_appts_2023-02-30.csv": "user_id,Coach",
        "coach_appts_2023-10-09.csv": "user_id,coach",
        "doctor_appts_2023-10-09.csv": None,
        "pilates_appts_2023-10-09.csv": "user_id,Pilates",
    }
    metadata_df = feeds.extract_file_metadata(booking_files(spark, files))
    assert rows(feeds.find_invalid_files(metadata_df), "file_id", "problem") == [
        (0, "not named as a feed"),
        (1, "not named as a feed"),
        (2, "missing column: Coach"),
        (3, "missing column: user_id, Doctor"),
    ]


def test_booked_slots_are_split_by_time_validity(spark):
    valid_slot = slot("Vale", "12:00 AM", "13:30", end_date=None)
    invalid_slots = [
        slot("Vale", "TBC"),
        slot("Vale", end_date="soon"),
        slot("Vale", "9:30 AM"),
    ]
    slots_df = table(spark, "booking_slots", [valid_slot, *invalid_slots])
    assert rows(calendar.filter_valid_time_slots(slots_df), "starts_at", "ends_at") == [
        (parse_utc("2023-10-09 00:00"), parse_utc("2023-10-09 13:30"))
    ]
    assert rows(calendar.find_invalid_time_slots(slots_df), "problem") == [
        ("does not end after its start",),
        ("unreadable end",),
        ("unreadable start",),
    ]


def test_back_to_back_appointments_do_not_clash(spark, directory):
    times = [("9:00", "10:00"), ("9:00", "9:30"), ("9:30", "10:00"), ("10:00", "11:00")]
    calendar_df = build_calendar(
        spark, directory, *[slot("Moor", start, end) for start, end in times]
    )
    clashes_df = calendar.appointment_clashes(calendar_df).filter("user_id = 3")
    assert rows(clashes_df, "clashes") == [(1,), (1,), (2,)]
    weekly_load_df = calendar.practitioner_weekly_load(calendar_df)
    assert rows(weekly_load_df) == [
        (1, "physio", "P1", day("2023-10-09"), 4, 180, 120, 2, 2)
    ]


def test_gap_over_14_days_starts_new_episode(spark, directory):
    visits = [
        slot("Vale", date=date) for date in ("01/10/2023", "15/10/2023", "30/10/2023")
    ]
    coaching_slot = slot("Vale", date="20/10/2023", feed="coach")
    episodes_df = calendar.build_care_episodes(
        build_calendar(spark, directory, *visits, coaching_slot)
    )
    assert rows(episodes_df, "episode_no", "appointments", "total_mins") == [
        (1, 2, 60),
        (2, 1, 30),
    ]
