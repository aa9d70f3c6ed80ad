"""Load person and weight records into the forms that other jobs use as lookup tables."""

from pyspark.sql import DataFrame

from pulsefold.concurrency import run_concurrently
from pulsefold.functions.dates import parse_dmy
from pulsefold.sinks.forms import MONTH, Form, FormStore

# Reads of person records span decades, so this form is partitioned by year.
PEOPLE = Form("Personal Details", "start_date", months=12)
WEIGH_INS = Form("Weigh-ins", "start_date")


def load_form(
    store: FormStore, form: Form, records: DataFrame, *, run_id: str, entered_by: int
) -> int:
    """Deduplicate records, publish those with a parseable date, and quarantine the rest.

    Returns the published row count. Rerunning with the same `run_id` overwrites that load.
    """
    date = parse_dmy(form.date)
    deduplicated = records.filter(date.isNotNull()).distinct()
    # Rebalance by month so that each task does not write a small file to every partition.
    rebalanced = deduplicated.withColumn(MONTH, form.partition_of(date)).hint(
        "rebalance", MONTH
    )
    row_count, _ = run_concurrently(
        store.spark,
        lambda: store.publish(form, rebalanced, run_id, entered_by),
        lambda: store.quarantine(
            form.name, records.filter(date.isNull()).distinct(), run_id
        ),
    )
    return row_count
