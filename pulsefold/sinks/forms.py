"""The form store: named Parquet tables of dated per-person records, plus quarantine and audit data.

    <root>/<form>/run_id=<id>/event_month=<yyyymm>/  published records
    <root>/quarantine/<name>/run_id=<id>/            rejected files and rows, with the reason
    <root>/audit/<name>/run_id=<id>/                 non-fatal findings and ledgers

Every write belongs to a run and overwrites only that run's partition, so retries are idempotent.
"""

import datetime as dt
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pulsefold import filesystem
from pulsefold.functions.dates import dmy_problem, parse_dmy

RUN_ID = "run_id"

# The date partition column of a form, and its value for records without a date.
MONTH, NO_MONTH = "event_month", 0

# A single run id for all rows, or several, in which case each row has its own in `run_id`.
RunIds = str | Sequence[str]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Form:
    """A form's name, its dd/mm/yyyy `date` column, and the labels its columns are stored under.

    Each partition spans `months` months within one year. A form whose files have differing extra
    columns declares their common `schema`, using unlabelled names and omitting metadata columns.
    """

    name: str
    date: str
    labels: Mapping[str, str] = field(default_factory=dict)
    months: int = 1
    schema: str | None = None

    def partition_of(self, day: Column) -> Column:
        """Return the first month, as yyyymm, of the partition containing `day`."""
        start_month = F.month(day) - (F.month(day) - 1) % self.months
        return F.coalesce(F.year(day) * 100 + start_month, F.lit(NO_MONTH))

    def stamped(self, df: DataFrame, entered_by: int) -> DataFrame:
        """Add the metadata columns (a typed `event_date`, `entered_by`) and the month partition."""
        metadata_columns = {
            "event_date": parse_dmy(self.date),
            "entered_by": F.lit(entered_by).cast("long"),
        }
        return df.withColumns(metadata_columns).withColumn(
            MONTH, self.partition_of(F.col("event_date"))
        )

    def stamped_schema(self) -> StructType:
        """Return the declared `schema` plus the metadata columns stored in the files."""
        return StructType.fromDDL(f"{self.schema}, event_date date, entered_by bigint")


@dataclass(frozen=True)
class FormStore:
    """The form tables under one root directory."""

    spark: SparkSession
    root: str

    def publish(
        self, form: Form, df: DataFrame, run_ids: RunIds, entered_by: int
    ) -> int:
        """Write records to a form, adding the metadata columns, and return the row count."""
        labelled_df = form.stamped(df, entered_by).withColumnsRenamed(form.labels)
        return self.write(form.name, labelled_df, run_ids)

    def records(
        self, form: Form, run_ids: RunIds = (), extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read a form's records, mapping the stored labels back to the original column names.

        If `run_ids` is given, only those runs' files are listed. A single run id omits `run_id`.
        For a form with a `schema`, the string columns in `extra` are also read where present.
        """
        return self._records(form, run_ids, extra).drop(MONTH)

    def scan(self, form: Form, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read the records in an inclusive date range, pruning the other month partitions."""
        partition_filter = F.col(MONTH).between(
            *(form.partition_of(F.lit(d)) for d in (start_date, end_date))
        )
        date_filter = F.col("event_date").between(start_date, end_date)
        return self._records(form).filter(partition_filter & date_filter).drop(MONTH)

    def quarantine(self, name: str, df: DataFrame, run_ids: RunIds) -> int:
        """Write invalid input to a quarantine table and return the row count."""
        return self._write_findings(f"quarantine/{name}", df, run_ids)

    def audit(self, name: str, df: DataFrame, run_ids: RunIds) -> int:
        """Write findings to an audit table for review and return the row count."""
        return self._write_findings(f"audit/{name}", df, run_ids)

    def audit_dates(self, form: Form, df: DataFrame, run_ids: RunIds) -> int:
        """Audit the rows whose date is not strictly dd/mm/yyyy and return their count."""
        invalid_df = df.withColumn("problem", dmy_problem(form.date)).dropna(
            subset=["problem"]
        )
        return self.audit(f"{form.name} dates", invalid_df, run_ids)

    def write(self, table: str, df: DataFrame, run_ids: RunIds) -> int:
        """Overwrite a table's partitions for `run_ids` with `df` and return the row count.

        If `df` has a `MONTH` column, each run is subpartitioned by it.
        """
        is_single_run = isinstance(run_ids, str)
        subpartition_columns = [MONTH] if MONTH in df.columns else []
        run_id_column = F.lit(run_ids) if is_single_run else F.col(RUN_ID)
        partitions_to_replace = [
            partition
            for run_id in ([run_ids] if is_single_run else run_ids)
            for partition in self._partitions(
                table, run_id, by_month=bool(subpartition_columns)
            )
        ]
        observation = Observation()
        partition = F.concat_ws(f"/{MONTH}=", run_id_column, *subpartition_columns)
        # Add the run id last, so that Spark can see when it is constant and skip sorting by it.
        (
            df.observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set(partition).alias("to"),
            )
            .withColumn(RUN_ID, run_id_column)
            .write.partitionBy(RUN_ID, *subpartition_columns)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{self.root}/{table}", mode="overwrite")
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for stale_partition in set(partitions_to_replace) - set(observation.get["to"]):
            empty_df = df.drop(RUN_ID, MONTH).limit(0)
            empty_df.write.parquet(
                f"{self.root}/{table}/{RUN_ID}={stale_partition}", mode="overwrite"
            )
        return observation.get["rows"]

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """Read a whole table with its `run_id` column, or the rows of one run."""
        return self.spark.read.parquet(self._folder(table, run_id)).drop(MONTH)

    def read_or_empty(self, table: Form | str, schema: str) -> DataFrame:
        """Read the `schema` columns of a form or table, or an empty DataFrame if it has no runs."""
        empty_df = self.spark.createDataFrame([], schema)
        is_form = isinstance(table, Form)
        if not self.runs(table.name if is_form else table):
            return empty_df
        return (self.records(table) if is_form else self.read(table)).select(
            *empty_df.columns
        )

    def runs(self, table: str) -> list[str]:
        """Return the sorted ids of the runs that have written to a table."""
        partitions = filesystem.glob(self.spark, f"{self.root}/{table}", f"{RUN_ID}=*")
        return [name.removeprefix(f"{RUN_ID}=") for name in partitions]

    def has_run(self, table: str, run_id: str) -> bool:
        """Return whether a run has written to a table."""
        return filesystem.exists(self.spark, self._folder(table, run_id))

    def report_findings(self, table: str, row_count: int) -> None:
        """Log a warning if a run wrote any rows to a quarantine or audit table."""
        if row_count:
            _log.warning("%d rows need attention in %s/%s", row_count, self.root, table)

    def _write_findings(self, table: str, df: DataFrame, run_ids: RunIds) -> int:
        row_count = self.write(table, df, run_ids)
        self.report_findings(table, row_count)
        return row_count

    def _records(
        self, form: Form, run_ids: RunIds = (), extra: Sequence[str] = ()
    ) -> DataFrame:
        reader = self.spark.read
        if form.schema:
            read_schema = StructType()
            for column in form.stamped_schema():
                read_schema.add(
                    form.labels.get(column.name, column.name), column.dataType
                )
            for name in extra:
                read_schema.add(name, StringType())
            reader = reader.schema(read_schema)
        label_to_column = {label: column for column, label in form.labels.items()}
        base_path = self._folder(
            form.name, run_ids if isinstance(run_ids, str) else None
        )
        run_paths = (
            []
            if isinstance(run_ids, str)
            else [self._folder(form.name, run_id) for run_id in run_ids]
        )
        reader = reader.option("basePath", base_path) if run_paths else reader
        return reader.parquet(*(run_paths or [base_path])).withColumnsRenamed(
            label_to_column
        )

    def _partitions(self, table: str, run_id: str, by_month: bool) -> list[str]:
        """List a run's partition paths, each starting with its id, or a placeholder if none exist."""
        folder = self._folder(table, run_id)
        if not by_month:
            return [run_id]
        months = filesystem.glob(self.spark, folder, f"{MONTH}=*") or [
            f"{MONTH}={NO_MONTH}"
        ]
        return [f"{run_id}/{month}" for month in months]

    def _folder(self, table: str, run_id: str | None) -> str:
        if run_id is None:
            return f"{self.root}/{table}"
        # The leading letter stops Spark from inferring the partition value as a number or a date.
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", run_id):
            raise ValueError(
                f"A run id is a letter, then letters, digits, '_', '.' or '-': {run_id!r}"
            )
        return f"{self.root}/{table}/{RUN_ID}={run_id}"
