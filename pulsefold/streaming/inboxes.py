"""Process each file once as it arrives in an inbox folder.

Spark's file source reports new paths, but skips empty, hidden and very old files, as well as new
files that reuse a path it has already seen. The jobs therefore track processed files in their own
ledgers, and each stream run ends with a full scan for any remaining files. A continuously running
stream does a full scan on every trigger.
"""

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsefold import filesystem
from pulsefold.jobs.daily_rides import upload_daily_rides
from pulsefold.jobs.encoder import convert_new_exports, withdraw_missing_exports
from pulsefold.jobs.time_trials import upload_time_trials
from pulsefold.plans.rides.trials import TrialProtocol
from pulsefold.sinks.forms import FormStore
from pulsefold.sources import folders
from pulsefold.streaming.runner import Lookup, current, drain, for_each_batch, running
from pulsefold.workspace import create_scratch_folder


@dataclass(frozen=True)
class InboxStream:
    """A stream of file `arrivals` and its handler, which processes all pending files given None."""

    arrivals: DataFrame
    handle: Callable[[DataFrame | None], object]

    def drain(self, checkpoint: str) -> None:
        """Process every file that has arrived since the last run, then stop."""
        drain(self.arrivals.sparkSession, self._writer(), checkpoint)
        self.handle(None)

    @contextmanager
    def watch(self, checkpoint: str) -> Iterator[StreamingQuery]:
        """Process arriving files while the context is open, resuming where `drain` left off."""
        with running(self.arrivals.sparkSession, self._writer(), checkpoint) as query:
            yield query
            query.processAllAvailable()
        self.handle(None)

    def follow(self, interval_secs: int) -> StreamingQuery:
        """Process all pending files at every interval, until the returned query is stopped.

        A rate source triggers the batches, because a reused or hidden file name would not trigger
        one. Progress is tracked only in the job's ledger, so runs can alternate with `drain`.
        """
        spark = self.arrivals.sparkSession
        rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = for_each_batch(rate_df, lambda *_: self.handle(None))
        interval_writer = writer.trigger(processingTime=f"{interval_secs} seconds")
        return interval_writer.start(
            checkpointLocation=create_scratch_folder(spark, "ticks")
        )

    def _writer(self) -> DataStreamWriter:
        return for_each_batch(self.arrivals, lambda files_df, _: self.handle(files_df))


def ride_inbox(
    store: FormStore,
    weights: Lookup,
    *,
    inbox: str,
    archive: str,
    entered_by: int,
    protocol: TrialProtocol = TrialProtocol(),
    max_files: int | None = None,
) -> InboxStream:
    """Publish the samples and summary of each batch of ride files, then archive the files.

    A batch that is replayed after it was published is only archived. `weights` is recomputed for
    each batch from the weigh-ins stored at that time.
    """
    filesystem.validate_target_outside_source(store.spark, inbox, archive)
    options = {
        "inbox": inbox,
        "archive": archive,
        "entered_by": entered_by,
        "protocol": protocol,
    }
    return InboxStream(
        folders.stream_arrivals(store.spark, inbox, max_files),
        lambda files_df: upload_time_trials(
            store, current(weights), only=files_df, **options
        ),
    )


def daily_ride_inbox(
    store: FormStore,
    weigh_ins: Lookup,
    *,
    inbox: str,
    archive: str,
    entered_by: int,
    protocol: TrialProtocol = TrialProtocol(),
    last_day: dt.date | None = None,
    max_files: int | None = None,
) -> InboxStream:
    """Publish each day's ride files with that day's weights, using `upload_daily_rides`.

    `weigh_ins` is reloaded for each batch. Files from a day that has not ended are deferred to a
    later full scan.
    """
    filesystem.validate_target_outside_source(store.spark, inbox, archive)
    options = {
        "inbox": inbox,
        "archive": archive,
        "entered_by": entered_by,
        "protocol": protocol,
    }

    def process_files(files_df: DataFrame | None) -> None:
        upload_daily_rides(
            store, current(weigh_ins), last_day=last_day, only=files_df, **options
        )

    return InboxStream(
        folders.stream_arrivals(store.spark, inbox, max_files), process_files
    )


def build_encoder_inbox(
    spark: SparkSession,
    source: str,
    target: str,
    max_files: int | None = None,
    withdraw_missing: bool = False,
) -> InboxStream:
    """Convert each export that arrives in `source`, and record the outcome in `target`.

    With `withdraw_missing`, each full scan also empties the outputs of deleted exports.
    """

    def process_files(files_df: DataFrame | None) -> None:
        convert_new_exports(spark, source, target, only=files_df)
        if withdraw_missing and files_df is None:
            withdraw_missing_exports(spark, source, target)

    return InboxStream(folders.stream_arrivals(spark, source, max_files), process_files)
