"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from pulsefold import workspace
from pulsefold.jobs.appointments import upload_appointments
from pulsefold.jobs.encoder import convert_encoder_folder
from pulsefold.operators import tuning
from pulsefold.plans.appointments.resolve import resolve_standard_appointments
from pulsefold.plans.labs.results import detailed_results
from pulsefold.queries.catalog import discover_queries
from pulsefold.queries.inputs import Inputs
from pulsefold.sources import folders
from tests.builders import write_test_files, table

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Plan queries as if tables were too large to broadcast and large enough to split."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    monkeypatch.setattr(tuning, "_SMALL_BYTES_PER_CORE", 0)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_downstream_operators(plan: str, operator: str) -> str:
    """Return the plan text downstream of the leftmost occurrence of `operator`."""
    return plan[: plan.index(operator)]


def test_trial_samples_shuffles_trackpoints_once_by_ride_key(spark, small_data_dir):
    plan = get_downstream_operators(
        get_executed_plan(QUERIES["trial_samples"](spark, small_data_dir)), "FileScan"
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan) == [
        ("upload_id", "file_name")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "power_smoothing",
        "power_curve",
        "pacing_profile",
        "ride_quality_audit",
        "ride_resample",
    ],
)
def test_per_ride_queries_shuffle_once(spark, small_data_dir, name):
    assert (
        get_executed_plan(QUERIES[name](spark, small_data_dir)).count("Exchange") == 1
    )


def test_daily_summary_uses_partial_aggregation_pruning_and_pushdown(
    spark, small_data_dir
):
    plan = get_executed_plan(QUERIES["trial_daily_summary"](spark, small_data_dir))
    assert (
        "partial_max"
        in get_downstream_operators(plan, "FileScan").rpartition("Exchange")[2]
    )
    assert "cadence" not in plan and "GreaterThan(weight_kg,35.0)" in plan


@pytest.mark.parametrize("name", ["lab_results", "lab_dropped_results", "join_ranges"])
def test_unpivoted_results_are_never_shuffled(spark, small_data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_data_dir))
    assert "Exchange" not in get_downstream_operators(
        plan, "Generate posexplode(array(ferritin"
    )


@pytest.mark.parametrize(
    "name", ["lab_full_report", "lab_flags_report", "lab_low_high_report"]
)
def test_report_is_checkpointed_once_and_rows_are_never_shuffled(
    spark, small_data_dir, monkeypatch, name
):
    checkpointed_plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpointed_plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    result_plan = get_executed_plan(QUERIES[name](spark, small_data_dir))
    assert len(checkpointed_plans) == 1 and "lab_panels" not in result_plan
    assert "Exchange" not in get_downstream_operators(
        checkpointed_plans[0], "Generate posexplode(array(ferritin"
    )
    assert "Exchange" not in get_downstream_operators(result_plan, "Scan ExistingRDD")


def test_trial_ratios_skips_smoothing_udf(spark, small_data_dir):
    plan = get_executed_plan(QUERIES["trial_ratios"](spark, small_data_dir))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_encoder_samples_are_never_shuffled_or_sent_to_python(spark, small_data_dir):
    plan = get_executed_plan(QUERIES["encoder_velocity_loss"](spark, small_data_dir))
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|Join", plan
    )


def test_task_count_scales_with_folder_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_TASK_BYTES", 2 * folders._FILE_OPEN_COST_BYTES)
    source_dir = write_test_files(tmp_path, {f"{i}.csv": "" for i in range(4000)})
    assert folders.list_folder(spark, source_dir).task_count() == 2000


def test_file_content_is_never_materialized_and_is_shuffled_at_most_once(
    spark, store, tmp_path, monkeypatch
):
    shuffles, original_store = [], workspace._store

    def store_spy(df, folder):
        assert not {"csv_text", "content"} & set(df.columns)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(re.findall(r"\) Exchange\nInput .*(?:csv_text|content)#", plan))
        return original_store(df, folder)

    monkeypatch.setattr(workspace, "_store", store_spy)
    source_dir = write_test_files(
        tmp_path / "in", {"sc_appts_2023-10-09.csv": "user_id,S&C\nMoor,Kim\n"}
    )
    upload_appointments(
        store, table(spark, "people"), folder=source_dir, entered_by=7, all_weeks=True
    )
    assert shuffles == []
    convert_encoder_folder(spark, source_dir, str(tmp_path / "out"))
    assert len(shuffles) == 1


@pytest.mark.parametrize(
    "table, key", [("booking_slots", "surname"), ("lab_panels", "reg_no")]
)
def test_lookup_join_splits_skewed_key(spark, configure, data_dir, table, key):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
        }
    )
    inputs = Inputs(spark, data_dir)
    skewed_df = (
        inputs[table]
        .repartition(8)
        .withColumn(key, F.when(F.hash(key) > 0, "Guest").otherwise(F.col(key)))
    )
    if table == "booking_slots":
        result_df = resolve_standard_appointments(skewed_df, inputs.directory)
    else:
        result_df = detailed_results(
            skewed_df, inputs.patients, inputs["lab_ranges"]
        ).select("abnormal")
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)
