"""Queries on strength sets."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.operators.tuning import repartition_for_fan_out
from pulsefold.plans import encoder, rep_curves
from pulsefold.sources.tables import InputTables


def encoder_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each export's headers and parse the measure and repetition from them."""
    return encoder.parse_encoder_headers(InputTables(spark, data_dir)["encoder_files"])


def encoder_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each export's repetitions into one continuous time series."""
    files = InputTables(spark, data_dir)["encoder_files"]
    return encoder.build_continuous_series(repartition_for_fan_out(files, "file_id"))


def encoder_rep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise range of motion, speed, force and power for each repetition."""
    return encoder.summarise_reps(encoder_continuous(spark, data_dir))


def encoder_velocity_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity loss across each set's repetitions as a measure of fatigue."""
    return encoder.velocity_loss(encoder_rep_summary(spark, data_dir))


def force_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear force-velocity profile per lifter and exercise."""
    files = InputTables(spark, data_dir)["encoder_files"]
    return encoder.fit_force_velocity_profile(
        encoder_rep_summary(spark, data_dir), files
    )


def encoder_rep_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed, force and power curves per lifter, exercise and load."""
    return rep_curves.compute_mean_curves(InputTables(spark, data_dir)["encoder_files"])
