"""Blood test models: multivariate anomaly detection and low-ferritin risk prediction."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.numbers import extract_numeric
from pulsefold.models.linear import clip, fit_logistic
from pulsefold.operators.groups import earlier, nearest
from pulsefold.plans.labs.amendments import SAMPLE_KEYS, get_current_samples
from pulsefold.plans.labs.trends import group_by_patient
from pulsefold.plans.labs.values import drop_missing_reg_no
from pulsefold.workspace import materialize

ANOMALY_MARKERS = (
    "ferritin",
    "haemoglobin",
    "adjusted_calcium",
    "tsh",
    "free_t4",
    "cortisol",
)

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 22.46

LOW_FERRITIN_THRESHOLD = 30
TRAINING_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.UTC)

# The prior is a logistic curve with this slope, weighted as this many pseudo-observations.
_PRIOR_SLOPE = 4
_PRIOR_EXAMPLES = 8


def score_panel_anomalies(panels: DataFrame) -> DataFrame:
    """Score each panel by the squared Mahalanobis distance of its six log markers from the mean.

    Panels with a missing or non-positive marker are dropped. Scores are null if the covariance
    matrix is singular. The model is fitted in one aggregation and applied as a column expression.
    """
    # F.log returns null for non-positive values.
    log_markers = {marker: F.log(extract_numeric(marker)) for marker in ANOMALY_MARKERS}
    log_panels = (
        drop_missing_reg_no(panels)
        .withColumns(log_markers)
        .select("panel_id", "reg_no", *log_markers)
    )
    vectors = materialize(log_panels).dropna()
    covariance_exprs = [
        F.array(*[F.covar_samp(a, b) for b in log_markers]) for a in log_markers
    ]
    means, covariance = vectors.agg(
        F.array(*map(F.avg, log_markers)), F.array(*covariance_exprs)
    ).first()
    score = _squared_mahalanobis(means, np.array(covariance, dtype=float))
    scored = vectors.select("panel_id", "reg_no", score.alias("score"))
    return scored.withColumn("unusual", F.col("score") > ANOMALY_SCORE_THRESHOLD)


def predict_low_ferritin_risk(
    panels: DataFrame, trained_before: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, for each sample, the `risk` that the patient's next ferritin result is low.

    Fits a logistic regression on the sample's log ferritin and the patient's running mean of log
    ferritin, using samples whose next sample was received before `trained_before`. A weak prior
    keeps the fit stable with little training data. Returns the remaining samples, with the label
    `next_low` where it is known.
    """
    partitioner = group_by_patient(panels, ["ferritin"])
    samples = get_current_samples(panels, ["ferritin"], partitioner)
    samples = samples.withColumn("ferritin", extract_numeric("ferritin")).dropna()
    log_level = F.log(clip(F.col("ferritin"), 1, 1000)) - math.log(
        LOW_FERRITIN_THRESHOLD
    )
    history = partitioner.attach(
        samples.withColumn("level", log_level),
        ["date_time_received"],
        earlier_levels=earlier(F.sum, "level"),
        earlier_samples=earlier(F.sum, F.lit(1)),
    ).fillna(0, ["earlier_levels", "earlier_samples"])
    labelled = materialize(
        partitioner.attach(
            history,
            [-F.unix_micros("date_time_received")],
            next_low=earlier(nearest, F.col("ferritin") < LOW_FERRITIN_THRESHOLD),
            next_received=earlier(nearest, "date_time_received"),
        )
    )
    running_mean = (F.col("earlier_levels") + F.col("level")) / (
        F.col("earlier_samples") + 1
    )
    is_training = F.coalesce(F.col("next_received") < trained_before, F.lit(False))
    train_df = labelled.filter(is_training).select(
        "level",
        running_mean.alias("usual_level"),
        "next_low",
        F.lit(1.0).alias("weight"),
    )
    risk = fit_logistic(
        train_df.union(_build_prior_examples(panels.sparkSession)),
        F.col("next_low"),
        [F.col("level"), F.col("usual_level")],
        weight="weight",
    )
    inference_df = labelled.filter(~is_training).withColumn("usual_level", running_mean)
    return inference_df.select(*SAMPLE_KEYS, "ferritin", "next_low", risk.alias("risk"))


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build prior-weighted pseudo-observations of both classes on each side of the threshold."""

    def build_example(level: float, is_low: bool) -> Column:
        probability = 1 / (1 + math.exp(_PRIOR_SLOPE * (level if is_low else -level)))
        return F.struct(
            *map(F.lit, (level, level, is_low, probability * _PRIOR_EXAMPLES / 2))
        )

    examples = [
        build_example(level, is_low)
        for level in (-0.5, 0.5)
        for is_low in (True, False)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*examples)))


def _squared_mahalanobis(means: list[float], covariance: np.ndarray) -> Column:
    if np.isnan(covariance).any() or np.linalg.matrix_rank(
        covariance, rtol=1e-12
    ) < len(means):
        return F.lit(None).cast("double")
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred = [F.col(marker) - mean for marker, mean in zip(ANOMALY_MARKERS, means)]
    return sum(
        sum(w * value for w, value in zip(row, centred) if w) ** 2 for row in whitening
    )
