"""Read a growing table as a stream, and write a stream's micro-batches exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsefold.session import configured
from pulsefold.sinks.keyed import KeyedTable
from pulsefold.sources.tables import SCHEMAS
from pulsefold.workspace import scratch_scope

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# By default, a file stream skips files more than a week older than the newest it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# The static side of a stream-static join: a DataFrame, or a function that builds one per batch.
Lookup = DataFrame | Callable[[], DataFrame]


def stream_table(
    spark: SparkSession, name: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**_MAX_FILE_AGE_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder, recursiveFileLookup=True)


def drain(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    partitions: int | None = None,
) -> None:
    """Process everything that has arrived since the last run with this `checkpoint`, then stop.

    `partitions` overrides the session's shuffle partition count for this stream. Every batch
    commits every state partition, and the count is fixed by the checkpoint's first run.
    """
    with running(
        spark, writer.trigger(availableNow=True), checkpoint, partitions
    ) as query:
        query.awaitTermination()


@contextmanager
def running(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    partitions: int | None = None,
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits. See `drain` for the arguments."""
    # Spark lists a batch's files with one task per file unless the parallelism is capped.
    with configured(
        spark, {_LISTING_PARALLELISM_CONF: spark.sparkContext.defaultParallelism}
    ):
        # A stream captures the session's shuffle partition count when it starts.
        with configured(
            spark, {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        ):
            query = writer.start(checkpointLocation=checkpoint)
        try:
            yield query
        finally:
            query.stop()


def current(lookup: Lookup) -> DataFrame:
    """Return an up-to-date DataFrame for a static lookup.

    A DataFrame caches its initial file listing, so the listing is refreshed to pick up changes.
    """
    if not isinstance(lookup, DataFrame):
        return lookup()
    lookup._jdf.queryExecution().analyzed().refresh()
    return lookup.select("*")


def for_each_batch(
    df: DataFrame, write_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `write_fn` with each micro-batch and a unique write ID that is stable across replays.

    Batch IDs restart with a new checkpoint, so the write ID includes the checkpoint's query ID.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            write_fn(batch_df, f"stream-{query_id}-{batch_id:06d}")

    return df.writeStream.foreachBatch(write_batch)


def upsert_stream(df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each micro-batch's new and updated rows into `table`."""

    def upsert_batch(batch_df: DataFrame, write_id: str) -> None:
        if table.has_write(write_id):
            # A replayed batch must still be computed in order to advance the stream's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, write_id=write_id)

    return for_each_batch(df, upsert_batch).outputMode("update")
