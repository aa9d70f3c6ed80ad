"""CLI commands that ingest files into published tables."""

import datetime as dt
from argparse import Namespace

from pyspark.sql import SparkSession

from pulsefold.cli.declare import argument, command
from pulsefold.jobs.appointments import upload_appointments
from pulsefold.jobs.daily_rides import upload_daily_rides
from pulsefold.jobs.encoder import convert_encoder_folder, withdraw_missing_exports
from pulsefold.jobs.labs import LabInputs, upload_lab_results
from pulsefold.jobs.records import PEOPLE, WEIGH_INS, load_form
from pulsefold.jobs.time_trials import upload_time_trials
from pulsefold.operators.smoothing import METHODS
from pulsefold.plans.people import APPOINTMENT_WINDOW, LAB_WINDOW
from pulsefold.plans.rides.trials import TrialProtocol
from pulsefold.plans.weights import WEIGH_IN_DATE_RANGE, latest_weights
from pulsefold.sinks.forms import FormStore
from pulsefold.sources.tables import SCHEMAS
from pulsefold.streaming.inboxes import (
    daily_ride_inbox,
    build_encoder_inbox,
    ride_inbox,
)

_FORMS = {"people": PEOPLE, "weigh_ins": WEIGH_INS}

_STORE = argument("--store", required=True, help="root folder of the form tables")
_UPLOADER = argument(
    "--uploader", required=True, type=int, help="id recorded as entered_by"
)
_RUN_ID = argument(
    "--run-id", required=True, help="an earlier run with this id is replaced"
)
_CHECKPOINT = argument(
    "--checkpoint", help="run as a stream that keeps its place in this folder"
)
_STRICT_NAMES = argument(
    "--strict-names",
    action="store_true",
    help="fail if a name matches several people, rather than publish to each of them",
)


@command(
    argument("form", choices=_FORMS),
    argument("records", help="Parquet file or folder"),
    _RUN_ID,
    _STORE,
    _UPLOADER,
)
def load_records(spark: SparkSession, args: Namespace) -> None:
    """Load person or weight records into the store as lookup data for the other jobs."""
    records = spark.read.schema(SCHEMAS[args.form]).parquet(args.records)
    store = FormStore(spark, args.store)
    form = _FORMS[args.form]
    count = load_form(
        store, form, records, run_id=args.run_id, entered_by=args.uploader
    )
    print(f"{form.name}: {count} rows")


@command(
    argument("--inbox", required=True, help="folder of ride files"),
    argument("--archive", required=True, help="folder that handled files are moved to"),
    argument(
        "--test-duration",
        type=int,
        default=TrialProtocol.duration_secs,
        help="in seconds",
    ),
    argument(
        "--season", default=TrialProtocol.season, help="label recorded as profiling"
    ),
    argument("--smoothing", choices=METHODS, default=TrialProtocol.smoothing),
    argument(
        "--daily",
        action="store_true",
        help="one run per past day, with that day's weights",
    ),
    _CHECKPOINT,
    _STORE,
    _UPLOADER,
)
def time_trials(spark: SparkSession, args: Namespace) -> None:
    """Publish the rides in an inbox as samples and a daily summary, then archive them."""
    store = FormStore(spark, args.store)
    weigh_ins = store.scan(WEIGH_INS, *WEIGH_IN_DATE_RANGE)
    options = {
        "inbox": args.inbox,
        "archive": args.archive,
        "entered_by": args.uploader,
        "protocol": TrialProtocol(
            args.test_duration, args.season, smoothing=args.smoothing
        ),
    }
    if args.daily:
        upload = upload_daily_rides
        build_stream = daily_ride_inbox
        weights = weigh_ins
    else:
        upload = upload_time_trials
        build_stream = ride_inbox
        weights = latest_weights(weigh_ins)
    if args.checkpoint:
        build_stream(store, weights, **options).drain(args.checkpoint)
    else:
        print(upload(store, weights, **options) or "The inbox is empty")


@command(
    argument("--results", required=True, help="folder of result workbooks"),
    argument("--roster", required=True, help="workbook, CSV or Parquet"),
    argument("--ranges", required=True, help="workbook, CSV or Parquet"),
    argument("--surveys", required=True, help="workbook, CSV or Parquet"),
    argument("--reports", required=True, help="folder for the CSV reports"),
    argument("--first-test", default="ferritin", help="clean header of the first test"),
    argument("--last-test", default="gfr", help="clean header of the last test"),
    argument(
        "--labelled",
        action="store_true",
        help="head the reports as clinicians know them",
    ),
    _STRICT_NAMES,
    _RUN_ID,
    _STORE,
    _UPLOADER,
)
def labs(spark: SparkSession, args: Namespace) -> None:
    """Publish the blood results in a folder of workbooks, and write the three reports."""
    store = FormStore(spark, args.store)
    count = upload_lab_results(
        store,
        store.scan(PEOPLE, *LAB_WINDOW),
        LabInputs(args.results, args.roster, args.ranges, args.surveys),
        reports=args.reports,
        run_id=args.run_id,
        entered_by=args.uploader,
        first_test=args.first_test,
        last_test=args.last_test,
        labelled=args.labelled,
        strict_names=args.strict_names,
    )
    print(f"{count} results published")


@command(
    argument("--feeds", required=True, help="folder of booking files"),
    argument("--week", type=dt.date.fromisoformat, help="by default the coming Monday"),
    argument(
        "--all-weeks", action="store_true", help="load every week in the folder instead"
    ),
    _STRICT_NAMES,
    _STORE,
    _UPLOADER,
)
def appointments(spark: SparkSession, args: Namespace) -> None:
    """Publish a week's booking feeds to the seven appointment forms."""
    store = FormStore(spark, args.store)
    counts = upload_appointments(
        store,
        store.scan(PEOPLE, *APPOINTMENT_WINDOW),
        folder=args.feeds,
        entered_by=args.uploader,
        week=args.week,
        all_weeks=args.all_weeks,
        strict_names=args.strict_names,
    )
    for form, count in counts.published.items():
        print(f"{form}: {count} rows")
    print(f"Quarantined for their date: {counts.quarantined} rows")


@command(
    argument("source", help="folder of encoder exports"),
    argument("target", help="folder for the converted files"),
    argument(
        "--withdraw-missing", action="store_true", help="empty removed exports' outputs"
    ),
    _CHECKPOINT,
)
def encoder(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of encoder exports into one continuous series per file."""
    if args.checkpoint:
        build_encoder_inbox(spark, args.source, args.target).drain(args.checkpoint)
    else:
        convert_encoder_folder(spark, args.source, args.target).groupBy(
            "status"
        ).count().show()
    if args.withdraw_missing:
        withdraw_missing_exports(spark, args.source, args.target)
