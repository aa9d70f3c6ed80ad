"""Attribute blood results to the correct people, and release k-anonymous research extracts."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.concurrency import run_concurrently
from pulsefold.plans.labs import research
from pulsefold.plans.labs.amendments import merge_amended_results
from pulsefold.plans.labs.attribution import (
    ADD,
    KEEP,
    REVIEW,
    WITHDRAW,
    plan_attribution_actions,
)
from pulsefold.sinks.forms import FormStore
from pulsefold.workspace import materialize, scratch_scope

# Maps each output table to the actions whose rows are written to it.
ATTRIBUTION_TABLES = {
    "Panel Persons": (KEEP, ADD),
    "audit/panel withdrawals": (WITHDRAW,),
    "audit/panels to review": (REVIEW,),
}
EXTRACT = "Research Extract"
SUBJECT_KEY = "Research Subjects"

_RELEASE_RUN_ID = "current"

_log = logging.getLogger(__name__)


class Release(NamedTuple):
    """The stored `extract`, with counts of released `subjects` and `withheld` subjects."""

    extract: DataFrame
    subjects: int
    withheld: int


def repair_attribution(
    store: FormStore,
    panels: DataFrame,
    roster: DataFrame,
    people: DataFrame,
    run_id: str,
) -> DataFrame:
    """Write the panel-to-person mapping, withdrawals and review list, and return their union.

    Rerunning with the same `run_id` overwrites that run.
    """
    with scratch_scope():
        actions = materialize(plan_attribution_actions(panels, roster, people))
        writes = [
            partial(
                store.write,
                table,
                actions.filter(F.col("action").isin(*action_types)),
                run_id,
            )
            for table, action_types in ATTRIBUTION_TABLES.items()
        ]
        run_concurrently(store.spark, *writes)
    corrected, withdrawn, needs_review = (
        store.read(table, run_id) for table in ATTRIBUTION_TABLES
    )
    return corrected.union(withdrawn).union(needs_review)


@scratch_scope()
def release_for_research(
    panels: DataFrame,
    roster: DataFrame,
    people: DataFrame,
    *,
    secret: bytes,
    folder: str,
    key_folder: str,
    min_group: int = research.MIN_GROUP_SIZE,
) -> Release:
    """Write the current numeric results as an extract in `folder`, overwriting any earlier one.

    Every sex and age-band group in the extract has at least `min_group` subjects. Subject codes are
    deterministic for a given `secret`. The mapping from codes to lab numbers is written to
    `key_folder`, which must be outside `folder`.
    """
    spark = panels.sparkSession
    filesystem.validate_target_outside_source(spark, folder, key_folder)
    subject_code = research.pseudonymize(F.col("reg_no"), secret)
    results = materialize(
        merge_amended_results(panels).dropna(subset=["result_numeric"])
    )
    subjects = materialize(research.select_research_subjects(results, roster, people))
    grouped = research.enforce_k_anonymity(subjects, min_group)
    pseudonymized = materialize(grouped.withColumn("subject_code", subject_code))
    released = pseudonymized.filter("NOT withheld")
    withheld_count = pseudonymized.filter("withheld").count()

    # Reorder by subject code: rows left in lab-number order would allow re-identification.
    extract = research.research_extract(results, released).hint(
        "rebalance", "subject_code"
    )
    extract_store = FormStore(spark, folder)
    key_store = FormStore(spark, key_folder)
    subject_count = key_store.write(
        SUBJECT_KEY, released.select("subject_code", "reg_no"), _RELEASE_RUN_ID
    )
    extract_store.write(
        EXTRACT, extract.sortWithinPartitions(*extract.columns), _RELEASE_RUN_ID
    )
    if withheld_count:
        _log.warning(
            "%d subjects were withheld, because their groups are too small",
            withheld_count,
        )
    return Release(
        extract_store.read(EXTRACT, _RELEASE_RUN_ID), subject_count, withheld_count
    )
