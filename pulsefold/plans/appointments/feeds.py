"""Define the seven booking feeds and normalize their files into a single slot schema."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import let
from pulsefold.functions.dates import coming_monday, parse_dmy, parse_iso_date, utc_day
from pulsefold.functions.text import lookup, missing_as_null
from pulsefold.operators.ordered import first_per_key
from pulsefold.operators.tuning import broadcast_if_few_rows, with_columns_no_inline
from pulsefold.sources.csv_text import parse_csv_header, parse_csv_rows
from pulsefold.sources.documents import PROBLEM_COLUMN
from pulsefold.sources.sheets import cell_at, describe_missing_columns


@dataclass(frozen=True)
class Feed:
    """Configuration for one service's booking feed.

    `practitioner_header` is the practitioner column in the source files. Appointments are tagged
    with `form` and written to the `target_form` table, where that column is `practitioner_label`.
    """

    name: str
    practitioner_header: str
    practitioner_label: str
    form: str
    stored_in: str | None = None

    @property
    def target_form(self) -> str:
        return self.stored_in or self.form


PHYSIO_FEED = Feed(
    "physio", "Physiotherapist", "Physiotherapist", "Physiotherapy Appointment"
)
STANDARD_FEEDS = (
    PHYSIO_FEED,
    Feed("sc", "S&C", "S&C", "S&C Appointment"),
    Feed("pilates", "Pilates", "Pilates/Gyrotonic", "Pilates & Gyrotonic Appointment"),
    Feed("doctor", "Doctor", "Doctor", "Doctor Appointment"),
    Feed(
        "coach", "Coach", "Coach", "Coach Appointment", stored_in="Coaching Appointment"
    ),
    Feed(
        "soft-tissue",
        "Soft Tissue",
        "Soft Tissue Therapy",
        "Soft Tissue Therapy Appointment",
    ),
)
REHAB_FEED = Feed(
    "rehab-planning", "Practitioner", "Rehab Planning", "Rehab Planning Appointment"
)
FEEDS = (*STANDARD_FEEDS, REHAB_FEED)

# Files with the same site, feed and week are versions of the same delivery.
FEED_WEEK_KEYS = ["site_id", "feed", "week_start"]

SLOT_TIME_COLUMNS = ["start_date", "start_time", "end_date", "end_time"]

_SLOT_COLUMNS = ["surname", "practitioner", *SLOT_TIME_COLUMNS, "is_dancer"]

# Maps each slot column to its source header: (standard feeds, rehab feed).
_HEADERS = {
    "surname": ("user_id", "About"),
    "start_date": ("start_date", "Date"),
    "start_time": ("start_time", "Start Time"),
    "end_date": ("end_date", "Date"),
    "end_time": ("end_time", "Finish Time"),
    "is_dancer": (None, "Is Dancer"),
}
_TRUE_VALUES = ("TRUE", "True", "true", "T")

_FEED_NAME_PATTERN = "|".join(re.escape(feed.name) for feed in FEEDS)
_FILE_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4}"
_FILE_NAME_PATTERN = rf"^({_FEED_NAME_PATTERN})_appts_({_FILE_DATE_PATTERN})\.csv\z"


def with_feed_week(files: DataFrame) -> DataFrame:
    """Parse `feed` and `week_start` from `<feed>_appts_<date>.csv`; other names get a null week."""
    feed, date = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    week_start = F.coalesce(parse_iso_date(date), parse_dmy(date, "-"))
    return files.withColumns({"feed": feed, "week_start": week_start})


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's feed, week and `header`, plus a `problem` that is null for valid files."""
    header = F.coalesce("header", F.array())
    required_headers = [
        _header_for_column("surname"),
        _header_for_column("practitioner"),
    ]
    header_error = describe_missing_columns(
        F.when(~F.array_contains(header, name), name) for name in required_headers
    )
    problem = F.when(F.col("week_start").isNull(), "not named as a feed").otherwise(
        header_error
    )
    files_with_header = with_columns_no_inline(
        with_feed_week(files), header=parse_csv_header("csv_text")
    )
    return files_with_header.withColumn(PROBLEM_COLUMN, problem)


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that pass `validate_files`."""
    return (
        validate_files(files)
        .filter(F.col(PROBLEM_COLUMN).isNull())
        .drop(PROBLEM_COLUMN)
    )


def extract_file_metadata(files: DataFrame) -> DataFrame:
    """Return the output of `validate_files` without the CSV text and header."""
    return validate_files(files).drop("csv_text", "header")


def find_invalid_files(file_metadata: DataFrame) -> DataFrame:
    """Return the `extract_file_metadata` rows that failed validation, with their `problem`."""
    return file_metadata.dropna(subset=[PROBLEM_COLUMN]).drop("feed")


def get_latest_file_versions(file_metadata: DataFrame) -> DataFrame:
    """Return the latest valid `extract_file_metadata` row per site, feed and week, by arrival."""
    valid_files = file_metadata.filter(F.col(PROBLEM_COLUMN).isNull())
    return first_per_key(
        valid_files,
        FEED_WEEK_KEYS,
        [-F.unix_micros("arrived_at"), F.bitwise_not("file_id")],
    )


def chosen_files(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Semi-join `files` to the stored table `chosen` on `file_id`."""
    return files.join(
        broadcast_if_few_rows(chosen.select("file_id")), "file_id", "semi"
    )


def parse_file_slots(valid_files: DataFrame, *file_columns: str) -> DataFrame:
    """Parse `filter_valid_files` output into one row per record, resolving columns by header.

    Unmapped non-empty fields are kept in `extra_fields`, each with its `header`, that header's
    occurrence number `nth` and its `value`, and are serialized to a string in `extras`. Any
    `file_columns` are passed through to every row of the file.
    """
    positions = {
        f"{name}_col": F.array_position("header", _header_for_column(name)).cast("int")
        for name in _SLOT_COLUMNS
    }
    passthrough_columns = [*FEED_WEEK_KEYS, *file_columns]
    files_with_positions = valid_files.withColumns(positions).select(
        "file_id",
        *passthrough_columns,
        *positions,
        _unmapped_columns(positions).alias("others"),
        "csv_text",
    )
    values = {
        name: missing_as_null(cell_at(position))
        for name, position in zip(_SLOT_COLUMNS, positions)
    }
    values["is_dancer"] = values["is_dancer"].isin(*_TRUE_VALUES)
    values["extra_fields"] = F.sort_array(
        F.array_compact(F.transform("others", _build_extra_field))
    )
    key_value_pairs = F.transform(
        "extra_fields", lambda field: F.concat_ws("=", field.header, field.value)
    )
    extras = F.when(
        F.array_size("extra_fields") > 0,
        F.array_join(F.sort_array(key_value_pairs), "|"),
    )
    return (
        parse_csv_rows(files_with_positions)
        .filter(F.col("row_seq") > 0)
        .withColumns(values)
        .select(
            "file_id",
            "row_seq",
            *passthrough_columns,
            *_SLOT_COLUMNS,
            extras.alias("extras"),
            "extra_fields",
        )
    )


def check_feed_deliveries(files: DataFrame) -> DataFrame:
    """Classify each feed as missing, early, on time or late for every site and week.

    A run loads the week starting on the coming Monday, so `default_week` is the week that a run
    would load on the day the feed first arrived.
    """

    def delivery_stats(feed: Feed) -> Column:
        arrival = F.when(F.col("feed") == feed.name, F.col("arrived_at"))
        return F.struct(
            F.lit(feed.name).alias("feed"),
            F.count(arrival).alias("files"),
            F.min(arrival).alias("first_arrival"),
        )

    expected_week = F.col("week_start")
    default_week = F.col("default_week")
    status = (
        F.when(default_week.isNull(), "missing")
        .when(default_week == expected_week, "on_time")
        .when(default_week < expected_week, "early")
        .otherwise("late")
    )
    return (
        with_feed_week(files)
        .dropna(subset=["week_start"])
        .groupBy("site_id", "week_start")
        .agg(F.array(*map(delivery_stats, FEEDS)).alias("deliveries"))
        .select("site_id", "week_start", F.inline("deliveries"))
        .withColumn("default_week", coming_monday(utc_day("first_arrival")))
        .withColumn("status", status)
    )


def _header_for_column(column: str) -> Column:
    """Return the source header of a slot column, based on the row's feed."""
    if column == "practitioner":
        return lookup("feed", {feed.name: feed.practitioner_header for feed in FEEDS})
    standard_header, rehab_header = _HEADERS[column]
    return F.when(F.col("feed") == REHAB_FEED.name, rehab_header).otherwise(
        standard_header
    )


def _unmapped_columns(position_columns: Iterable[str]) -> Column:
    """Return the `header`, `nth` and `index` of the columns no `position_columns` point to."""
    indexed_headers = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    mapped_positions = F.array_compact(F.array(*position_columns))
    numbered_headers = let(F.sort_array(indexed_headers), _number_duplicate_headers)
    return F.filter(
        numbered_headers,
        lambda column: ~F.array_contains(mapped_positions, column["index"] + 1),
    )


def _number_duplicate_headers(by_name: Column) -> Column:
    """Number the occurrences of each sorted header, in linear time as files can be very wide."""

    def index_if_run_start(column: Column, index: Column) -> Column:
        return F.when(
            ~column["name"].eqNullSafe(F.get(by_name, index - 1)["name"]), index
        )

    def occurrence_numbers(run_starts: Column) -> Column:
        run_ends = F.array_append(
            F.slice(run_starts, 2, F.size(run_starts)), F.size(by_name)
        )
        return F.flatten(
            F.zip_with(
                run_starts,
                run_ends,
                lambda start, end: F.sequence(F.lit(1), end - start),
            )
        )

    def build_header_struct(column: Column, nth: Column) -> Column:
        name, index = column["name"], column["at"]
        return F.struct(name.alias("header"), nth.alias("nth"), index.alias("index"))

    run_starts = F.array_compact(F.transform(by_name, index_if_run_start))
    return F.zip_with(by_name, let(run_starts, occurrence_numbers), build_header_struct)


def _build_extra_field(column: Column) -> Column:
    value = missing_as_null(F.get("cells", column["index"]))
    return F.when(
        value.isNotNull(), column.dropFields("index").withField("value", value)
    )
