"""CLI commands that operate on a folder of input tables."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pulsefold.cli.declare import argument, command
from pulsefold.jobs.ingest import ingest_rides
from pulsefold.jobs.lab_privacy import release_for_research, repair_attribution
from pulsefold.jobs.merges import Bookings, CurrentResults, DailySummary, LatestWeights
from pulsefold.queries.catalog import discover_queries
from pulsefold.queries.inputs import Inputs
from pulsefold.sinks.forms import FormStore
from pulsefold.streaming.records import AppointmentCounts, LabAlerts, LiveWeights
from pulsefold.streaming.runner import drain, stream_table
from pulsefold.streaming.telemetry import (
    RiderSessions,
    TelemetryWindows,
    RideDaysWithWeight,
)

_DATA_DIR = argument(
    "data_dir", help="folder that holds a <name>.parquet per input table"
)
_TABLE = argument("table", help="folder of the table to keep current")


@command(
    argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    ),
    _DATA_DIR,
    argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


@command(
    argument("name", choices=["weights", "trial-summary", "bookings", "lab-results"]),
    _DATA_DIR,
    _TABLE,
    argument(
        "--run-id", required=True, help="what is quarantined is filed under this id"
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new, late-arriving and corrected records into a stored table."""
    inputs = Inputs(spark, args.data_dir)
    match args.name:
        case "weights":
            LatestWeights(spark, args.table).merge(inputs["weigh_ins"])
        case "trial-summary":
            summary = DailySummary(spark, args.table)
            if not summary.is_started():
                summary.start(inputs["trackpoints"], inputs.weights)
            ingested = ingest_rides(
                inputs["ride_files"], FormStore(spark, args.table), args.run_id
            )
            summary.merge(ingested, inputs.weights)
        case "bookings":
            Bookings(spark, args.table).merge(inputs["booking_files"])
        case "lab-results":
            CurrentResults(spark, args.table).merge(inputs["lab_panels"], args.run_id)


@command(
    argument(
        "name",
        choices=["weights", "windows", "sessions", "ride-days", "bookings", "alerts"],
    ),
    _DATA_DIR,
    _TABLE,
    argument(
        "--checkpoint", required=True, help="folder in which the stream keeps its place"
    ),
    argument("--max-files", type=int, help="the most files in one batch"),
    argument(
        "--partitions",
        type=int,
        help="shuffle and state partitions, fixed by the first run",
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table from new files in the input table folders."""
    inputs = Inputs(spark, args.data_dir)

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, name, inputs.path(name), args.max_files)

    match args.name:
        case "weights":
            writer = LiveWeights(spark, args.table).follow(read_stream("weigh_ins"))
        case "windows":
            writer = TelemetryWindows(spark, args.table).follow(
                read_stream("trackpoints")
            )
        case "sessions":
            writer = RiderSessions(spark, args.table).follow(read_stream("trackpoints"))
        case "ride-days":
            streams = read_stream("trackpoints"), read_stream("weigh_ins")
            writer = RideDaysWithWeight(spark, args.table).follow(*streams)
        case "bookings":
            slots = read_stream("booking_slots")
            writer = AppointmentCounts(spark, args.table).follow(
                slots, inputs["people"]
            )
        case "alerts":
            static_dfs = inputs["lab_roster"], inputs["people"], inputs["lab_ranges"]
            writer = LabAlerts(spark, args.table).follow(
                read_stream("lab_panels"), *static_dfs
            )
    drain(spark, writer, args.checkpoint, args.partitions)


@command(
    _DATA_DIR,
    argument("--store", required=True, help="root folder of the tables to write"),
    argument("--run-id", required=True, help="an earlier run with this id is replaced"),
)
def repair_labs(spark: SparkSession, args: Namespace) -> None:
    """Attribute each blood panel to a single person and report ambiguous cases."""
    store = FormStore(spark, args.store)
    actions = repair_attribution(
        store, *_read_lab_tables(spark, args.data_dir), args.run_id
    )
    actions.groupBy("action").count().show()


@command(
    _DATA_DIR,
    argument("folder", help="folder for the extract"),
    argument(
        "--key-folder",
        required=True,
        help="folder for the table of codes and lab numbers",
    ),
    argument(
        "--secret-file",
        required=True,
        type=Path,
        help="file whose bytes are the secret",
    ),
)
def research_extract(spark: SparkSession, args: Namespace) -> None:
    """Export pseudonymized blood results in groups of at least five subjects (k-anonymity)."""
    release = release_for_research(
        *_read_lab_tables(spark, args.data_dir),
        secret=args.secret_file.read_bytes(),
        folder=args.folder,
        key_folder=args.key_folder,
    )
    print(f"{release.subjects} subjects released, {release.withheld} withheld")


def _read_lab_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        Inputs(spark, data_dir)[name] for name in ("lab_panels", "lab_roster", "people")
    ]
