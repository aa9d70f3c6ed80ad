"""Parse and analyse strength sets recorded by a linear encoder.

Each export holds one set: a header, five description lines, then samples. The first column is the
sample number, followed by a block of six columns per repetition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column
from pulsefold.functions.numbers import parse_number
from pulsefold.operators.tuning import with_columns_no_inline
from pulsefold.sources.csv_text import parse_csv_header, parse_csv_rows
from pulsefold.sources.sheets import cell_at, clean_headers, with_clean_headers

MEASURES = ("dist_mm", "dist_mm2", "speed_ms", "accel_ms2", "force_n", "power_w")
DESCRIPTION_LINES = 5

# The sample number column has a blank header, which header cleaning turns into this name.
SAMPLE_HEADER = "x"

# Maps units split by header cleaning to their single-token form. Replacement order matters.
_UNIT_ALIASES = {"m_s_2": "ms2", "m_s": "ms", "mm_2": "mm2"}

# A repetition is slow if its speed is below this fraction of the best preceding speed.
SLOW_REP_RATIO = 0.8

# Thresholds for a force-velocity fit: repetitions, sets, and range of mean speeds in m/s.
_PROFILE_MIN_REPS = 3
_PROFILE_MIN_SETS = 2
_PROFILE_MIN_SPREAD = 0.0001


def parse_measure_header(clean_header: ColumnLike) -> tuple[Column, Column]:
    """Parse measure and repetition from a clean header: `accel_3_m_s_2` gives `accel_ms2` and 3.

    Both are null if the header is not a known measure.
    """
    header = as_column(clean_header)
    for split_unit, alias in _UNIT_ALIASES.items():
        header = F.replace(header, F.lit(split_unit), F.lit(alias))
    quantity, rep, unit = (
        F.regexp_extract(header, "^([a-z]+)_([0-9]+)_([a-z0-9]+)$", group)
        for group in (1, 2, 3)
    )
    measure = F.concat_ws("_", quantity, unit)
    is_known_measure = measure.isin(*MEASURES)
    return F.when(is_known_measure, measure), F.when(
        is_known_measure, rep.try_cast("int")
    )


def parse_encoder_headers(files: DataFrame) -> DataFrame:
    """Return each file's raw and clean headers, with the parsed `measure` and `rep`."""
    measure, rep = parse_measure_header("clean_header")
    headers = clean_headers(files, "file_id", parse_csv_header("csv_text"))
    return headers.withColumns({"measure": measure, "rep": rep})


def parse_rep_samples(
    files: DataFrame, skip_rows: int = DESCRIPTION_LINES
) -> DataFrame:
    """Return the sample number `time_in_rep` and the six measures for each line and repetition.

    Each line is exploded by the column positions of its repetitions, which avoids unpivoting to
    cells and pivoting back. The positions are computed on the file's own row, without a join.
    """
    files_with_blocks = _with_rep_column_blocks(
        files.select("file_id", "csv_text")
    ).filter("sample_col > 0")
    lines = parse_csv_rows(
        files_with_blocks.select("file_id", "sample_col", "blocks", "csv_text")
    )
    rep_lines = lines.filter(F.col("row_seq") > skip_rows).select(
        "*", F.inline("blocks")
    )
    return rep_lines.select(
        "file_id",
        "row_seq",
        parse_number(cell_at("sample_col")).alias("time_in_rep"),
        "rep",
        *[parse_number(cell_at(name)).alias(name) for name in MEASURES],
    )


def _with_sample_col(files: DataFrame) -> DataFrame:
    """Add `clean_headers` and `sample_col`, the sample number column's position (0 if absent)."""
    position = F.array_position("clean_headers", SAMPLE_HEADER).cast("int")
    files_with_headers = with_clean_headers(files, parse_csv_header("csv_text"))
    return files_with_headers.withColumn("sample_col", F.coalesce(position, F.lit(0)))


def _with_rep_column_blocks(files: DataFrame) -> DataFrame:
    """Add `blocks`: one struct per `rep`, holding the leftmost column position of each measure."""

    def parse_header(header: Column) -> Column:
        measure, rep = parse_measure_header(header)
        return F.struct(measure.alias("measure"), rep.alias("rep"))

    def build_block(rep: Column) -> Column:
        def find_position(measure: str) -> Column:
            lookup_key = F.struct(F.lit(measure).alias("measure"), rep.alias("rep"))
            return (
                F.nullifzero(F.array_position("meanings", lookup_key))
                .cast("int")
                .alias(measure)
            )

        return F.struct(rep.alias("rep"), *map(find_position, MEASURES))

    parsed_headers = F.transform("clean_headers", parse_header)
    files_with_headers = with_columns_no_inline(
        _with_sample_col(files), meanings=parsed_headers
    )
    reps = F.array_distinct(F.array_compact("meanings.rep"))
    return with_columns_no_inline(
        files_with_headers, blocks=F.transform(reps, build_block)
    )


def build_continuous_series(
    files: DataFrame, skip_rows: int = DESCRIPTION_LINES
) -> DataFrame:
    """Concatenate each file's repetitions into one series, numbered by `time_index`.

    Rows with all measures null are padding for shorter repetitions and are dropped. If `files` is
    partitioned by `file_id`, neither this nor any later per-file step needs a shuffle.
    """
    samples = parse_rep_samples(files, skip_rows).dropna(how="all", subset=MEASURES)
    file_window = Window.partitionBy("file_id").orderBy(
        "rep", F.asc_nulls_last("time_in_rep"), "row_seq"
    )
    time_index = F.row_number().over(file_window).cast("bigint")
    return samples.select(
        "file_id", time_index.alias("time_index"), "time_in_rep", "rep", *MEASURES
    )


def build_conversion_log(files: DataFrame, series: DataFrame) -> DataFrame:
    """Return each file's conversion `status`, `row_count` and number of `reps`.

    A file is `rejected` if it has no sample number column, `empty` if it has no samples, and
    otherwise `converted`. All columns of `files` except `csv_text` are kept.
    """
    file_counts = series.groupBy("file_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("rep").alias("reps")
    )
    status = (
        F.when(F.col("sample_col") == 0, "rejected")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("converted")
    )
    return (
        _with_sample_col(files)
        .drop("csv_text")
        .join(file_counts, "file_id", "left")
        .fillna(0, ["row_count", "reps"])
        .select(
            *files.drop("csv_text").columns, status.alias("status"), "row_count", "reps"
        )
    )


def summarise_reps(series: DataFrame) -> DataFrame:
    """Summarise each repetition's range of motion and its mean and peak speed, force and power."""
    quantities = {"speed": "speed_ms", "force": "force_n", "power": "power_w"}
    power_sort_key = F.when(
        F.col("power_w").isNotNull(), F.struct("power_w", -F.col("time_index"))
    )
    return series.groupBy("file_id", "rep").agg(
        F.count("*").alias("samples"),
        F.min("time_index").alias("first_index"),
        F.max("dist_mm2").alias("range_mm"),
        *[
            aggregate(measure).alias(f"{prefix}_{quantity}")
            for quantity, measure in quantities.items()
            for prefix, aggregate in (("mean", F.avg), ("peak", F.max))
        ],
        F.max_by("time_in_rep", power_sort_key).alias("peak_power_at"),
    )


def velocity_loss(reps: DataFrame) -> DataFrame:
    """Measure fatigue within each set as the drop in mean speed from its best to its last rep."""
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("rep")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ratio_to_best = F.round(
        F.col("mean_speed") / F.max("mean_speed").over(preceding_window), 6
    )
    best_speed = F.max("mean_speed")
    last_speed = F.max_by("mean_speed", "rep")
    return (
        reps.filter(F.col("mean_speed") > 0)
        .withColumn("is_slow", ratio_to_best < SLOW_REP_RATIO)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("reps"),
            best_speed.alias("best_speed"),
            last_speed.alias("last_speed"),
            (1 - last_speed / best_speed).alias("velocity_loss"),
            F.min(F.when(F.col("is_slow"), F.col("rep"))).alias("first_slow_rep"),
        )
    )


def parse_set_labels() -> dict[str, Column]:
    """Parse lowercase labels from a `file_name` like `<exercise>_<load_label>_<lifter>.csv`."""
    parts = F.split(F.lower(F.regexp_replace("file_name", r"\.csv\z", "")), "_")
    label_indices = {"lifter": 2, "exercise": 0, "load_label": 1}
    return {label: F.get(parts, index) for label, index in label_indices.items()}


def fit_force_velocity_profile(reps: DataFrame, files: DataFrame) -> DataFrame:
    """Fit a linear regression of mean force on mean speed for each lifter and exercise.

    Lifter and exercise are parsed from `<exercise>_<load>kg_<Full Name>.csv`. The axis intercepts
    are the theoretical maximum force `f0` and speed `v0`; power peaks at `p_max` midway between.
    """
    set_labels = files.withColumns(parse_set_labels()).select(
        "file_id", "lifter", "exercise"
    )
    force = F.col("mean_force")
    speed = F.col("mean_speed")
    slope = F.regr_slope(force, speed)
    residual_variance = F.var_pop(force) - slope * F.covar_pop(force, speed)
    regressions = (
        reps.dropna(subset=["mean_force", "mean_speed"])
        .join(set_labels.dropna(), "file_id")
        .withColumn(
            "opens_set",
            F.col("rep") == F.min("rep").over(Window.partitionBy("file_id")),
        )
        .groupBy("lifter", "exercise")
        .agg(
            F.count_if("opens_set").alias("sets"),
            F.count("*").alias("reps"),
            F.regr_intercept(force, speed).alias("f0"),
            slope.alias("slope"),
            F.sqrt(F.greatest(residual_variance, F.lit(0))).alias("rmse"),
            (F.max(speed) - F.min(speed)).alias("spread"),
        )
    )
    has_enough_data = (
        (F.col("reps") >= _PROFILE_MIN_REPS)
        & (F.col("sets") >= _PROFILE_MIN_SETS)
        & (F.col("spread") > _PROFILE_MIN_SPREAD)
    )
    v0 = F.when(F.col("slope") < 0, -F.col("f0") / F.col("slope"))
    return (
        regressions.filter(has_enough_data)
        .drop("spread")
        .withColumns({"v0": v0, "p_max": F.col("f0") * v0 / 4})
    )
