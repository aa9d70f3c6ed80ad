"""Flag hormone results against the reference limits for the patient's menstrual cycle phase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.plans.labs.patients import prepare_panels
from pulsefold.plans.labs.ranges import (
    PHASE_LIMIT_COLUMNS,
    PHASE_SUFFIXES,
    get_limits_by_sex,
)
from pulsefold.plans.labs.results import (
    HIGH,
    LOW,
    PHASE_SPECIFIC,
    apply_reference_ranges,
)
from pulsefold.plans.labs.values import unpivot_tests
from pulsefold.sources.tables import PANEL_TESTS

# Last cycle day of each phase (zero-based, inclusive).
PHASE_LAST_DAYS = {"follicular": 11, "mid-cycle": 15, "luteal": 34}

_CYCLE_DAYS = max(PHASE_LAST_DAYS.values()) + 1


def flag_by_cycle_phase(
    panels: DataFrame, cycles: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Flag the `phase-specific` results by the limits of the most recently reported cycle's phase.

    `cycles` are the `roster_cycles`. A result that no cycle covers is left out.
    """
    results = unpivot_tests(
        _join_covering_cycles(panels, cycles), PANEL_TESTS, "result"
    )
    cycle_day = F.col("day_of_cycle")
    value = F.col("result_numeric")
    per_range = (
        apply_reference_ranges(results, get_limits_by_sex(ranges))
        .filter(
            (F.col("abnormal") == PHASE_SPECIFIC)
            & F.coalesce(*PHASE_LIMIT_COLUMNS).isNotNull()
        )
        .groupBy("panel_id", "test", *PHASE_LIMIT_COLUMNS)
        .agg(
            F.min(cycle_day).alias("day_of_cycle"), F.min(value).alias("result_numeric")
        )
        .filter(value.isNotNull())
    )
    low = F.col("phase_low")
    high = F.col("phase_high")
    flag = (
        F.when(low.isNull() & high.isNull(), "no_range")
        .when(value <= low, LOW)
        .when(value >= high, HIGH)
        .otherwise("Normal")
    )
    return (
        per_range.withColumn(
            "soonest", F.min(cycle_day).over(Window.partitionBy("panel_id", "test"))
        )
        .filter(cycle_day == F.col("soonest"))
        .withColumn(
            "current", F.coalesce(*map(_limits_if_within_phase_end, PHASE_LAST_DAYS))
        )
        .select("panel_id", "test", "result_numeric", "day_of_cycle", "current.*")
        .withColumn("flag", flag)
        .distinct()
    )


def _join_covering_cycles(panels: DataFrame, cycles: DataFrame) -> DataFrame:
    """Join each panel to the cycles that contain its test day and add `day_of_cycle`.

    The range join is binned by cycle length to avoid joining a panel to a patient's full history.
    """

    def date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / _CYCLE_DAYS)

    cycle_bins = F.explode(
        F.array(date_bin("cycle_start"), date_bin("cycle_start") + 1)
    )
    return (
        prepare_panels(panels)
        .withColumn("period", date_bin("test_day"))
        .join(cycles.withColumn("period", cycle_bins), ["reg_no", "period"])
        .withColumn("day_of_cycle", F.datediff("test_day", "cycle_start"))
        .filter(F.col("day_of_cycle").between(0, _CYCLE_DAYS - 1))
    )


def _limits_if_within_phase_end(phase: str) -> Column:
    limits = F.struct(
        F.lit(phase).alias("phase"),
        F.col(f"low{PHASE_SUFFIXES[phase]}").alias("phase_low"),
        F.col(f"high{PHASE_SUFFIXES[phase]}").alias("phase_high"),
    )
    return F.when(F.col("day_of_cycle") <= PHASE_LAST_DAYS[phase], limits)
