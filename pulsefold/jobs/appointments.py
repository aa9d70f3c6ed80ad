"""Appointment job: load a folder of weekly booking feeds into one form per service."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.concurrency import run_concurrently
from pulsefold.functions.columns import named
from pulsefold.functions.dates import dmy_problem
from pulsefold.functions.text import lookup, name_key
from pulsefold.operators.tuning import task_count
from pulsefold.plans.appointments.calendar import (
    appointment_calendar,
    find_invalid_time_slots,
)
from pulsefold.plans.appointments.feeds import (
    FEEDS,
    PHYSIO_FEED,
    REHAB_FEED,
    SLOT_TIME_COLUMNS,
    STANDARD_FEEDS,
    Feed,
    extract_file_metadata,
    parse_file_slots,
    get_latest_file_versions,
    find_invalid_files,
    filter_valid_files,
)
from pulsefold.plans.appointments.resolve import resolve_file_appointments, is_booking
from pulsefold.plans.people import get_bookable_people, require_unambiguous
from pulsefold.sinks.deliveries import (
    DELIVERY_KEYS,
    SENDER,
    TABLE,
    TableLayout,
    replace_deliveries,
)
from pulsefold.sinks.extras import ExtraColumnCatalog
from pulsefold.sinks.forms import RUN_ID, Form, FormStore
from pulsefold.sources import folders
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.workspace import materialize, scratch_scope

CALENDAR_TABLE = "Appointment Calendar"

_UNUSABLE = "quarantine/booking files"
_UNDATED = "quarantine/appointment dates"

# Target bytes per task. This much appointment data is a few thousand files to write or read.
_TASK_BYTES = 4 << 20

_APPOINTMENT_SCHEMA = (
    "target_form string, form string, site_id bigint, week_start date, user_id bigint, "
    "practitioner string, physio string, start_date string, start_time string, end_date string, "
    "end_time string, extras string, entered_by bigint"
)

_log = logging.getLogger(__name__)


class UploadCounts(NamedTuple):
    """Counts of rows `published` per form and rows `quarantined` for an invalid date."""

    published: dict[str, int]
    quarantined: int


def form_of(feed: Feed) -> Form:
    """Return the target form for a feed's appointments."""
    extras = ["extras"] * (feed != REHAB_FEED)
    physio = ["physio"] * (feed == PHYSIO_FEED)
    string_fields = [
        f"{name} string"
        for name in ("practitioner", *SLOT_TIME_COLUMNS, *extras, "form", *physio)
    ]
    schema = ", ".join(
        ["site_id bigint, week_start date, user_id bigint", *string_fields]
    )
    labels = {
        "practitioner": feed.practitioner_label,
        **dict.fromkeys(physio, "Physio"),
    }
    return Form(feed.target_form, "start_date", labels, schema=schema)


def get_next_week_start(today: dt.date | None = None) -> dt.date:
    """Return the Monday on or after `today`, which defaults to the current UTC date."""
    today = today or dt.datetime.now(dt.UTC).date()
    return today + dt.timedelta(days=-today.weekday() % 7)


def list_feeds(
    spark: SparkSession, folder: str, week: dt.date | None = None
) -> folders.Listing:
    """List the booking files in a folder, optionally filtered to one `week`."""
    dates = [f"{week:%Y-%m-%d}", f"{week:%d-%m-%Y}"] if week else []
    return folders.list_folder(spark, folder, *[f"*_appts_{date}*" for date in dates])


@scratch_scope()
def upload_appointments(
    store: FormStore,
    people: DataFrame,
    *,
    folder: str,
    entered_by: int,
    week: dt.date | None = None,
    all_weeks: bool = False,
    strict_names: bool = False,
) -> UploadCounts:
    """Publish the feeds in `folder` for one `week` (default: the upcoming one) or for `all_weeks`.

    Only the latest file to arrive per site, feed and week is used. Invalid files, and rows whose
    date is not strictly dd/mm/yyyy, are quarantined. Each file overwrites only the stored rows for
    its own site, feed and week. Every extra field is stored as a column, with no limit on their
    number.

    Bookings are joined to people on surname, so one booking can match several people. With
    `strict_names`, the job raises `AmbiguousNameError` instead, before publishing anything.
    """
    if week and all_weeks:
        raise ValueError("Give a week or ask for all weeks, not both")
    week = None if all_weeks else week or get_next_week_start()
    listing = list_feeds(store.spark, folder, week)
    num_tasks = listing.task_count()

    def reopen(selected_files: DataFrame) -> DataFrame:
        return folders.booking_files(
            listing.only(selected_files.select("relative_path")).read(num_tasks)
        )

    files = folders.booking_files(listing.read(num_tasks))
    run_id = f"week-{week or 'all'}"
    return publish_feeds(store, people, files, reopen, run_id, entered_by, strict_names)


@scratch_scope()
def publish_feeds(
    store: FormStore,
    people: DataFrame,
    files: DataFrame,
    reopen: Callable[[DataFrame], DataFrame],
    run_id: str,
    entered_by: int,
    strict_names: bool = False,
) -> UploadCounts:
    """Publish a DataFrame of booking files, with the same semantics as `upload_appointments`.

    Files are selected using only their name, header and arrival time. `reopen` then re-reads the
    selected files, so file contents are never shuffled or copied.
    """
    file_metadata = materialize(extract_file_metadata(files))
    latest_files = materialize(get_latest_file_versions(file_metadata))
    slots = parse_file_slots(filter_valid_files(reopen(latest_files)))
    bookable_people = get_bookable_people(people)
    if strict_names:
        bookings = slots.filter(is_booking()).withColumn(
            "surname_key", name_key("surname")
        )
        require_unambiguous(bookings, bookable_people, "surname_key")
    appointments = materialize(
        resolve_file_appointments(slots, bookable_people).withColumn(
            PROBLEM_COLUMN, dmy_problem("start_date")
        )
    )
    counts = _write_forms_and_quarantine(
        store, file_metadata, latest_files, appointments, run_id, entered_by
    )

    if missing_feeds := [feed.name for feed in FEEDS if feed.target_form not in counts]:
        _log.warning("No usable file for the feeds %s", ", ".join(missing_feeds))
    for table in (_UNUSABLE, _UNDATED):
        store.report_findings(table, counts.get(table, 0))
    forms = [feed.target_form for feed in FEEDS if feed.target_form in counts]
    return UploadCounts({form: counts[form] for form in forms}, counts.get(_UNDATED, 0))


def read_published_appointments(store: FormStore) -> DataFrame:
    """Union the seven forms into one DataFrame, with `target_form` identifying each row's form."""
    empty_df = store.spark.createDataFrame([], _APPOINTMENT_SCHEMA).limit(0)
    form_dfs = [
        store.records(form).withColumn("target_form", F.lit(form.name))
        for form in map(form_of, FEEDS)
        if store.runs(form.name)
    ]
    return _union_by_name(empty_df, *form_dfs).select(*empty_df.columns).distinct()


def read_published_extra_columns(store: FormStore, headers: Sequence[str]) -> DataFrame:
    """Union the six standard forms into one DataFrame, with the extra columns named in `headers`.

    A duplicate header resolves to its leftmost column. `ExtraColumnCatalog` lists all available
    extra columns.
    """
    empty_df = store.spark.createDataFrame([], _APPOINTMENT_SCHEMA).limit(0)
    base_columns = [
        "site_id",
        "week_start",
        "user_id",
        "practitioner",
        *SLOT_TIME_COLUMNS,
    ]
    catalog = ExtraColumnCatalog(store).leftmost(headers)

    def read_form(form: Form) -> DataFrame:
        has_runs = bool(store.runs(form.name))
        column_by_header = {
            header: catalog.get((form.name, header)) for header in headers if has_runs
        }
        extra_names = list(filter(None, column_by_header.values()))
        records = store.records(form, extra=extra_names) if has_runs else empty_df
        values = [
            (
                named(column_by_header[h])
                if column_by_header.get(h)
                else F.lit(None).cast("string")
            )
            for h in headers
        ]
        extra_columns = [value.alias(header) for value, header in zip(values, headers)]
        return records.select(
            F.lit(form.name).alias("target_form"), *base_columns, *extra_columns
        )

    combined_df = reduce(DataFrame.union, map(read_form, map(form_of, STANDARD_FEEDS)))
    # Spark's 4 MB file open cost would otherwise create a task for every few of these small files.
    return combined_df.coalesce(task_count(combined_df, _TASK_BYTES))


def publish_calendar(
    store: FormStore, slots: DataFrame, people: DataFrame, run_id: str
) -> DataFrame:
    """Write and return the calendar, quarantining slots with unparseable or reversed times."""
    run_concurrently(
        store.spark,
        lambda: store.write(
            CALENDAR_TABLE,
            appointment_calendar(slots, get_bookable_people(people)),
            run_id,
        ),
        lambda: store.quarantine("slot times", find_invalid_time_slots(slots), run_id),
    )
    return store.read(CALENDAR_TABLE, run_id)


def _write_forms_and_quarantine(
    store: FormStore,
    file_metadata: DataFrame,
    newest: DataFrame,
    appointments: DataFrame,
    run_id: str,
    entered_by: int,
) -> dict[str, int]:
    """Write the seven forms and both quarantine tables in one pass; return row counts per table."""
    week_run_id = F.concat(F.lit("week-"), F.col("week_start").cast("string"))
    target_form = lookup("feed", {feed.name: feed.target_form for feed in FEEDS})
    form_routing = _build_routing_columns(target_form, week_run_id, "site_id")
    invalid_date_routing = _build_routing_columns(
        F.lit(_UNDATED), week_run_id, "site_id", "feed"
    )
    invalid_file_routing = _build_routing_columns(
        F.lit(_UNUSABLE), F.lit(run_id), "site_id"
    )

    valid_df = form_of(PHYSIO_FEED).stamped(
        appointments.filter(F.isnull(PROBLEM_COLUMN)), entered_by
    )
    invalid_dates_df = appointments.dropna(subset=[PROBLEM_COLUMN])
    invalid_files_df = find_invalid_files(file_metadata)
    layouts = {form.name: _build_form_layout(form) for form in map(form_of, FEEDS)}
    manifest_df = _union_by_name(
        ExtraColumnCatalog(store).announce(valid_df.withColumns(form_routing), layouts),
        newest.withColumns(form_routing).select(*DELIVERY_KEYS),
        newest.withColumns(invalid_date_routing).select(*DELIVERY_KEYS),
        file_metadata.withColumns(invalid_file_routing).select(*DELIVERY_KEYS),
    )
    routed_df = _union_by_name(
        valid_df.withColumns(form_routing),
        invalid_dates_df.withColumns(invalid_date_routing),
        invalid_files_df.withColumns(invalid_file_routing),
    )
    for table, quarantined_df in (
        (_UNDATED, invalid_dates_df),
        (_UNUSABLE, invalid_files_df),
    ):
        layouts[table] = TableLayout({name: name for name in quarantined_df.columns})
    num_tasks = task_count(appointments, _TASK_BYTES)
    return replace_deliveries(store, manifest_df, routed_df, layouts, num_tasks)


def _build_routing_columns(
    table: Column, run_id: Column, *sender: str
) -> dict[str, Column]:
    key_value_pairs = [F.concat_ws("=", F.lit(name), name) for name in sender]
    return {TABLE: table, RUN_ID: run_id, SENDER: F.concat_ws(",", *key_value_pairs)}


def _build_form_layout(form: Form) -> TableLayout:
    column_names = form.stamped_schema().names
    return TableLayout(
        {name: form.labels.get(name, name) for name in column_names}, by_month=True
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
