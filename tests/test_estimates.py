"""Validate sketches against exact results, and models against held-out data and baselines."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.models import blood
from pulsefold.models.demand import FIRST_FORECAST_WEEK, forecast_demand
from pulsefold.models.heart_rate import impute_heart_rate
from pulsefold.models.pacing import cluster_pacing_profiles
from pulsefold.plans.rides.points import POINT_KEYS, RIDE_KEYS
from pulsefold.plans.rides.power import pacing_profile
from pulsefold.queries.appointments import results as appointments
from pulsefold.queries.labs import results as labs
from pulsefold.queries.rides import results as rides
from pulsefold.queries.sql import with_dependencies
from pulsefold.sources.tables import InputTables
from tests.builders import after, make_panel, ride, rows, slot, table, parse_utc
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return a function that runs a DuckDB query with its dependencies into a pandas DataFrame."""
    connection = connect_duckdb(data_dir)
    return lambda dependencies, query: connection.sql(
        with_dependencies(f"-- uses: {dependencies}\n{query}")
    ).df()


def to_pandas(df):
    return df.toArrow().to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_quantiles(result_df, groups_pdf, probabilities) -> None:
    """Check (key, key, count, *quantiles) rows against exact (key, key, values) rows."""
    values_by_key = {
        (key1, key2): np.array(values) for key1, key2, values in groups_pdf.to_numpy()
    }
    result_rows = rows(result_df)
    assert {row[:2] for row in result_rows} == values_by_key.keys()
    for key1, key2, count, *estimates in result_rows:
        group_values = values_by_key[key1, key2]
        assert count == len(group_values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates):
            assert np.mean(group_values < estimate) <= probability + 0.01
            assert np.mean(group_values <= estimate) >= probability - 0.01


def test_power_norms_rank_error_is_within_one_percent(spark, data_dir, exact):
    groups_pdf = exact(
        "ride_points, latest_weights",
        """SELECT floor(weight / 10) * 10, elapsed_us // 18000000 + 1, list(watts / weight)
        FROM ride_points JOIN latest_weights USING (about)
        WHERE time_secs < 180 AND watts IS NOT NULL GROUP BY ALL""",
    )
    assert_quantiles(
        rides.power_norms_approx(spark, data_dir), groups_pdf, (0.1, 0.5, 0.9)
    )


def test_lab_percentiles_rank_error_is_within_one_percent(spark, data_dir, exact):
    groups_pdf = exact(
        "lab_values",
        """SELECT test, period, list(result_numeric)
        FROM lab_values JOIN lab_panels USING (panel_id),
            unnest([strftime(timezone('UTC', date_time_received), '%Y-%m'), 'all']) AS p(period)
        WHERE result_numeric IS NOT NULL AND date_time_received IS NOT NULL GROUP BY ALL""",
    )
    assert_quantiles(
        labs.lab_percentiles_approx(spark, data_dir), groups_pdf, (0.05, 0.5, 0.95)
    )


def test_approx_distinct_patient_counts_are_within_five_percent(spark, data_dir, exact):
    slots_pdf = exact(
        "filter_nonblank",
        "SELECT feed, week_start, lower(surname) AS who FROM filter_nonblank",
    )
    slots_pdf = slots_pdf.dropna().assign(week=slots_pdf.week_start.dt.date)
    result_rows = rows(appointments.patients_seen_approx(spark, data_dir))
    assert (
        len(result_rows)
        == slots_pdf.groupby(["feed", "week"]).ngroups + slots_pdf.week.nunique()
    )
    for feed, week, count, *estimates in result_rows:
        history_pdf = slots_pdf[
            ((slots_pdf.feed == feed) | (feed == "all")) & (slots_pdf.week <= week)
        ]
        windows = [
            history_pdf[history_pdf.week >= week - dt.timedelta(days)]
            for days in (0, 21, 9999)
        ]
        assert count == len(windows[0])
        assert estimates == pytest.approx(
            [window.who.nunique() for window in windows], rel=0.05
        )


def test_heart_rate_model_beats_time_band_mean_on_held_out_rides(
    spark, data_dir, exact
):
    points_pdf = exact(
        "ride_points",
        """SELECT upload_id, file_name, point_seq, heart_rate AS measured,
            elapsed_us // 30000000 AS band,
            heart_rate IS NOT NULL AND started_at < '2024-05-01' AS trained
        FROM ride_points WHERE point_time IS NOT NULL AND watts IS NOT NULL""",
    )
    train_pdf = points_pdf[points_pdf.trained]
    predictions_pdf = to_pandas(rides.heart_rate_imputation(spark, data_dir)).merge(
        points_pdf, on=POINT_KEYS
    )
    assert (
        len(predictions_pdf) == len(points_pdf) - len(train_pdf)
        and not predictions_pdf.trained.any()
    )
    assert predictions_pdf.predicted_hr.between(30, 230).all()

    test_pdf = predictions_pdf.dropna()
    baseline = test_pdf.band.map(train_pdf.groupby("band").measured.mean()).fillna(
        train_pdf.measured.mean()
    )
    assert rmse(test_pdf.predicted_hr - test_pdf.measured) < rmse(
        baseline - test_pdf.measured
    )


def test_held_out_heart_rates_do_not_change_predictions(spark):
    def predict(train_points: list, held_out_heart_rate):
        held_out_points = ride(
            "b",
            [0, 60],
            start=parse_utc("2024-06-01"),
            watts=200,
            heart_rate=held_out_heart_rate,
        )
        return rows(
            impute_heart_rate(
                table(spark, "trackpoints", [*train_points, *held_out_points])
            ),
            "predicted_hr",
        )

    train_ride = ride(
        "a", range(90), watts=200, heart_rate=[100 + second for second in range(90)]
    )
    assert predict(train_ride, 60) == predict(train_ride, None)
    assert predict(train_ride[:1], 60) == [(100,), (100,)]
    assert predict([], 60) == [(None,), (None,)]


def test_pacing_cluster_inertia_is_close_to_reference_kmeans(spark, data_dir, exact):
    profile_pdf = exact("pacing_profile", "SELECT * FROM pacing_profile")
    features_pdf = profile_pdf.pivot(
        index=RIDE_KEYS, columns="segment", values="relative_power"
    ).dropna()
    clusters_pdf = to_pandas(rides.pacing_clusters(spark, data_dir)).set_index(
        RIDE_KEYS
    )
    assert len(clusters_pdf) == len(features_pdf) and set(clusters_pdf.cluster_no) == {
        1,
        2,
        3,
        4,
    }
    clusters_pdf = clusters_pdf.loc[features_pdf.index]
    vectors = features_pdf.to_numpy()

    def compute_distances(labels):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(vectors[:, None] - centroids, axis=2)

    assignments = clusters_pdf.cluster_no.to_numpy() - 1
    np.testing.assert_allclose(
        clusters_pdf.distance,
        compute_distances(assignments)[np.arange(len(assignments)), assignments],
        atol=1e-9,
    )
    assert np.mean(compute_distances(assignments).argmin(axis=1) == assignments) >= 0.98
    assert (clusters_pdf.cluster_size == np.bincount(assignments)[assignments]).all()
    for seed in range(30):
        initial_centroids = np.random.default_rng(seed).choice(
            vectors, 4, replace=False
        )
        labels = np.linalg.norm(vectors[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        assert np.sum(clusters_pdf.distance**2) <= 1.25 * np.sum(
            compute_distances(labels).min(axis=1) ** 2
        )


def test_identical_pacing_profiles_share_a_cluster(spark):
    segment_starts = range(0, 180, 18)
    steady_points = [
        p for name in "ab" for p in ride(name, segment_starts, watts=ord(name))
    ]
    fading_points = ride(
        "c", segment_starts, watts=[400 - second for second in segment_starts]
    )
    points_df = table(
        spark,
        "trackpoints",
        [*steady_points, *fading_points, *ride("short", [0], watts=1)],
    )
    clusters_df = cluster_pacing_profiles(pacing_profile(points_df))
    assert rows(clusters_df) == [
        (1, "a", 1, 2, 0),
        (1, "b", 1, 2, 0),
        (1, "c", 2, 1, 0),
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir, exact):
    values_pdf = exact(
        "lab_values", "SELECT * FROM lab_values WHERE result_numeric > 0"
    )
    wide_pdf = values_pdf.pivot(
        index="panel_id", columns="test", values="result_numeric"
    )
    log_values = np.log(wide_pdf[list(blood.ANOMALY_MARKERS)].dropna())
    centred = (log_values - log_values.mean()).to_numpy()
    scores = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(log_values.cov()), centred)
    assert rows(
        labs.lab_panel_anomalies(spark, data_dir), "panel_id", "score", "unusual"
    ) == [
        (panel_id, pytest.approx(score), score > 22.46)
        for panel_id, score in zip(log_values.index, scores)
    ]


@pytest.mark.parametrize("panels", [1, 20])
def test_singular_covariance_gives_null_scores(spark, panels):
    collinear_panels = [
        make_panel(i, "R1", **dict.fromkeys(blood.ANOMALY_MARKERS, str(i + 1)))
        for i in range(panels)
    ]
    scored_df = blood.score_panel_anomalies(
        table(spark, "lab_panels", collinear_panels)
    )
    assert rows(scored_df, "score", "unusual") == [(None, None)] * panels


def test_ferritin_risk_beats_ferritin_baseline_auc_on_held_out_samples(
    spark, data_dir, exact
):
    expected_pdf = exact(
        "lab_amendments_merge",
        """SELECT reg_no, result_numeric, lead(result_numeric) OVER later < 30 AS next_low
        FROM lab_amendments_merge WHERE test = 'ferritin' AND result_numeric IS NOT NULL
        WINDOW later AS (PARTITION BY reg_no ORDER BY date_time_received)
        QUALIFY coalesce(lead(date_time_received) OVER later >= '2024-04-01', true)""",
    )
    actual_pdf = to_pandas(labs.low_ferritin_risk(spark, data_dir))
    assert sorted(zip(actual_pdf.reg_no, actual_pdf.ferritin)) == sorted(
        zip(expected_pdf.reg_no, expected_pdf.result_numeric)
    )
    assert actual_pdf.risk.between(0, 1).all()

    labelled_pdf = actual_pdf.dropna()
    is_low = labelled_pdf.next_low.to_numpy(bool)
    assert (is_low.sum(), len(is_low)) == (
        expected_pdf.next_low.sum(),
        expected_pdf.next_low.count(),
    )

    def compute_auc(scores) -> float:
        return np.mean(np.sign(scores[is_low][:, None] - scores[~is_low])) / 2 + 0.5

    assert compute_auc(labelled_pdf.risk.to_numpy()) > compute_auc(
        -labelled_pdf.ferritin.to_numpy()
    )


def test_ferritin_risk_needs_no_training_data_and_has_no_lookahead(spark):
    def predict_risks(*ferritin_values: str) -> list[float]:
        panels = [
            make_panel(i, "R1", after(i, parse_utc("2024-05-01")), ferritin=v)
            for i, v in enumerate(ferritin_values)
        ]
        scored_df = blood.predict_low_ferritin_risk(table(spark, "lab_panels", panels))
        return [risk for _, risk in rows(scored_df, "date_time_received", "risk")]

    first_risk, second_risk = predict_risks("90", "0")
    assert (
        0 < first_risk < 0.5 < second_risk < 1
        and predict_risks("90", "200")[0] == first_risk
    )


def test_forecast_beats_twelve_week_mean_baseline(spark, data_dir, exact):
    weekly_pdf = exact(
        "appointment_calendar",
        """SELECT site_id, feed, week_start,
            count(DISTINCT (practitioner, starts_at, ends_at)) AS sessions
        FROM appointment_calendar GROUP BY ALL""",
    )
    session_counts = {
        (site, feed, week.date()): n for site, feed, week, n in weekly_pdf.to_numpy()
    }
    forecasts = rows(appointments.appointment_demand_forecast(spark, data_dir))
    assert len(forecasts) == 4 * len(
        {
            (site, feed)
            for site, feed, week in session_counts
            if week < FIRST_FORECAST_WEEK
        }
    )

    errors, baseline_errors = [], []
    for site, feed, week, actual, forecast in forecasts:
        assert actual == session_counts.get((site, feed, week), 0) and forecast >= 0
        trailing_counts = [
            session_counts.get(
                (site, feed, FIRST_FORECAST_WEEK - dt.timedelta(weeks=n + 1)), 0
            )
            for n in range(12)
        ]
        errors.append(forecast - actual)
        baseline_errors.append(np.mean(trailing_counts) - actual)
    assert rmse(errors) < rmse(baseline_errors)


def test_future_sessions_do_not_change_forecast(spark, small_data_dir):
    slots_df = InputTables(spark, small_data_dir)["booking_slots"]
    site_id = slots_df.agg(F.min("site_id")).first()[0]
    future_slots = [
        slot("Vale", date="01/07/2024", site_id=site_id, practitioner=f"P{n}")
        for n in range(50)
    ]
    augmented_df = slots_df.union(table(spark, "booking_slots", future_slots))
    assert rows(forecast_demand(augmented_df).drop("actual")) == rows(
        forecast_demand(slots_df).drop("actual")
    )


def make_weekly_slots(counts: list[int], site_id: int = 1) -> list[dict]:
    """Build slots with the given weekly session counts, ending the week before the forecast."""
    weeks = [
        FIRST_FORECAST_WEEK - dt.timedelta(weeks=len(counts) - n)
        for n in range(len(counts))
    ]
    return [
        slot(
            "Vale", date=f"{week:%d/%m/%Y}", site_id=site_id, practitioner=f"P{session}"
        )
        for week, count in zip(weeks, counts)
        for session in range(count)
    ]


def test_forecast_trains_on_single_series_and_uses_full_history(spark):
    def collect_forecasts(slots: list[dict]) -> list[float]:
        forecast_df = forecast_demand(table(spark, "booking_slots", slots)).where(
            "site_id = 1"
        )
        return [forecast for _, forecast in rows(forecast_df, "week_start", "forecast")]

    rising_counts = list(range(1, 53))
    single_site = collect_forecasts(make_weekly_slots(rising_counts))
    assert single_site == sorted(set(single_site)) and single_site[0] > 50
    with_duplicate_site = collect_forecasts(
        make_weekly_slots(rising_counts) + make_weekly_slots(rising_counts, site_id=2)
    )
    assert with_duplicate_site == pytest.approx(single_site, abs=1.5)
    assert collect_forecasts(
        make_weekly_slots([60, 0] * 26 + rising_counts)
    ) != pytest.approx(single_site, abs=0.01)


def test_ferritin_risk_learns_from_small_training_set(spark):
    def predict_risk(next_ferritin: str) -> float:
        train_panels = [
            make_panel(
                2 * n + is_follow_up,
                f"R{n}",
                after(is_follow_up),
                ferritin=next_ferritin if is_follow_up else "40",
            )
            for n in range(3)
            for is_follow_up in (0, 1)
        ]
        target_panel = make_panel(99, "asked", parse_utc("2024-05-01"), ferritin="40")
        scored_df = blood.predict_low_ferritin_risk(
            table(spark, "lab_panels", [*train_panels, target_panel])
        )
        return scored_df.where("reg_no = 'asked'").first().risk

    assert predict_risk("10") > predict_risk("90") + 0.2
