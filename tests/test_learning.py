"""Test the models on held-out trips and edge-case input."""

import math
from datetime import date

import numpy as np
import pytest

from cabtally.learning.anomalies import LinearFit, score_anomalies
from cabtally.learning.classifiers import (
    learn_long_trip_risk,
    learn_missing_airport_rate,
)
from cabtally.learning.duration import backtest_durations, learn_trip_duration
from cabtally.learning.forecast import forecast_airport_passengers, forecast_week
from cabtally.learning.vendor_clusters import cluster_vendor_hours, cluster_vendors
from cabtally.operators.zones import read_zones
from cabtally.sources.tables import read_table
from cabtally.sql_statements import load_sql
from tests.builders import make_df, collect_sorted_rows, trip, write_tables
from tests.comparison import connect

EARLIER_TRIPS_SQL = f"({load_sql('utc_trips')}) WHERE pickup_ts < '2024-11-04'"


def scalar(data_dir, query):
    return connect(data_dir).execute(query).fetchone()[0]


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_mae(actual, predicted):
    return (actual - predicted).abs().mean()


def test_duration_model_beats_median_baseline(spark, small_dir):
    result = to_pandas(learn_trip_duration(spark, small_dir))
    median = scalar(
        small_dir,
        f"SELECT median(micros) / 6e7 FROM {EARLIER_TRIPS_SQL} AND micros / 6e7 BETWEEN 1 AND 180",
    )
    eval_set = result[result.actual_minutes.between(1, 180)]
    assert len(result) == scalar(
        small_dir, "SELECT count(*) FROM trips WHERE pickup_ts >= '2024-11-04'"
    )
    actual = eval_set.actual_minutes
    assert compute_mae(actual, eval_set.predicted_minutes) <= 0.5 * compute_mae(
        actual, median
    )


def test_duration_backtest_does_not_leak_future_trips(spark, awkward_dir):
    train_trips = [trip(minutes=10), trip(minutes=40), trip(minutes=900)]
    holdout_trip = trip("2019-06-08 00:05", 170)
    result = backtest_durations(
        make_df(spark, train_trips + [holdout_trip] * 9),
        read_zones(spark, awkward_dir),
        date(2019, 6, 2),
    )
    assert list(to_pandas(result).predicted_minutes) == pytest.approx([20] * 9)


def test_long_trip_risk_meets_auc_and_brier_score_thresholds(spark, small_dir):
    labeled = to_pandas(learn_long_trip_risk(spark, small_dir)).dropna()
    y_true = labeled.is_long.astype(bool)
    y_prob = labeled.long_probability
    base_rate = scalar(
        small_dir,
        f"SELECT avg(is_long::INTEGER) FROM {EARLIER_TRIPS_SQL} AND micros IS NOT NULL",
    )
    roc_auc = (y_prob.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()
    assert roc_auc >= 0.75
    assert ((y_prob - y_true) ** 2).mean() <= 0.85 * ((base_rate - y_true) ** 2).mean()


def test_airport_rate_classifier_meets_f1_threshold(spark, small_dir):
    result = to_pandas(learn_missing_airport_rate(spark, small_dir))
    labeled = result.dropna()
    y_true = labeled.has_airport_rate.astype(bool)
    y_pred = labeled.predicted_airport_rate
    assert len(result) - len(labeled) == scalar(
        small_dir, "SELECT count(*) FROM trips WHERE rate_code_id IS NULL"
    )
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.95


@pytest.mark.parametrize(
    ("job", "lowest", "highest"),
    [
        (learn_trip_duration, 1, 180),
        (learn_long_trip_risk, 0, 1),
        (learn_missing_airport_rate, 0, 1),
    ],
)
def test_predictions_are_in_range_for_edge_cases_and_empty_without_training_data(
    spark, awkward_dir, tmp_path, job, lowest, highest
):
    predictions = (
        to_pandas(job(spark, awkward_dir, date(2024, 11, 3))).iloc[:, -1].astype(float)
    )
    assert len(predictions) > 500 and predictions.between(lowest, highest).all()

    single_example_dir = write_tables(
        tmp_path, trips=[trip(), trip("2024-11-04 00:00")]
    )
    assert to_pandas(job(spark, single_example_dir)).iloc[:, -1].astype(float).between(
        lowest, highest
    ).tolist() == [True]
    assert job(spark, single_example_dir, date(2000, 1, 1)).isEmpty()


def test_forecast_beats_constant_baseline_and_tracks_vendor_totals(spark, large_dir):
    result = to_pandas(forecast_airport_passengers(spark, large_dir))
    history_filter = "is_airport AND vendor_id IS NOT NULL AND micros IS NOT NULL AND pickup_ts >= '2024-10-07'"
    baseline = scalar(
        large_dir,
        f"SELECT sum(passenger_count) / 672 FROM {EARLIER_TRIPS_SQL} AND {history_filter}",
    )
    result = result.rename(
        columns={"actual_passengers": "actual", "forecast_passengers": "forecast"}
    )
    by_hour, by_vendor = (
        result.groupby(key)[["actual", "forecast"]].sum()
        for key in ("window_start", "vendor_id")
    )
    assert len(result) == 168 * len(by_vendor)
    assert compute_mae(by_hour.actual, by_hour.forecast) <= 0.9 * compute_mae(
        by_hour.actual, baseline
    )
    assert (
        by_vendor.actual - by_vendor.forecast
    ).abs().sum() <= 0.45 * by_vendor.actual.sum()


def test_forecast_total_equals_weekly_mean_of_lookback_window(spark):
    history = [
        trip("2024-10-07 00:00", passenger_count=4),
        trip("2024-11-03 23:59", passenger_count=8),
    ]
    outside_lookback = [
        trip("2024-10-06 23:59", passenger_count=90),
        trip("2024-11-04 00:00", passenger_count=70),
        trip("2024-11-05 00:00", vendor_id=2),
    ]
    result = to_pandas(forecast_week(make_df(spark, history + outside_lookback)))
    assert (len(result), result.actual_passengers.sum()) == (168, 70)
    assert result.forecast_passengers.sum() == pytest.approx(3)


def test_forecast_caps_passenger_count_outliers(spark):
    history = [
        trip("2024-10-20 12:00", passenger_count=count)
        for count in (2**31 - 1, 3, None)
    ]
    assert to_pandas(
        forecast_week(make_df(spark, history))
    ).forecast_passengers.sum() == pytest.approx((9 + 3) / 4)


def test_vendor_clusters_are_compact_and_stable(spark, small_dir):
    result = to_pandas(cluster_vendor_hours(spark, small_dir)).sort_values("vendor_id")
    slots_sql = "SELECT vendor_id, hour(pickup_ts) // 3 AS slot FROM trips WHERE vendor_id IS NOT NULL AND slot IS NOT NULL"
    pivot_sql = f"PIVOT ({slots_sql}) ON slot USING count(*) ORDER BY vendor_id"
    counts = np.array(connect(small_dir).execute(pivot_sql).fetchall())[:, 1:]
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [
            profiles[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in result.cluster_id.unique()
        ]
    )

    assert len(centroids) == 4
    assert (
        result.groupby("cluster_id").vendor_id.transform("min") == result.cluster_id
    ).all()
    np.testing.assert_allclose(
        result.centre_distance,
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1),
    )
    assert (result.centre_distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_fewer_than_k_distinct_profiles_get_separate_clusters(spark):
    trips = [
        trip(vendor_id=4),
        trip(vendor_id=5),
        trip(vendor_id=5),
        trip("12:00", vendor_id=6),
        trip(vendor_id=None),
    ]
    assert collect_sorted_rows(cluster_vendors(make_df(spark, trips))) == [
        (4, 1, 4, 0),
        (5, 2, 4, 0),
        (6, 1, 6, 0),
    ]


def test_linear_fit_from_sums_matches_least_squares():
    x = np.array([0, 1, 2, 5.0])
    y = np.array([1, 4, 4, 12.0])
    slope, intercept = np.polyfit(x, y, 1)
    fitted = LinearFit.through(len(x), x.sum(), y.sum(), x @ x, x @ y, y @ y)
    assert fitted == pytest.approx(
        (slope, intercept, np.std(y - intercept - slope * x))
    )


def test_scores_anomalies_without_valid_training_trips(spark, awkward_dir):
    trips = make_df(spark, [trip(minutes=-5), trip(fare_amount=math.inf)])
    assert collect_sorted_rows(
        score_anomalies(trips, read_zones(spark, awkward_dir)), "anomaly_score"
    ) == [(0,), (3,)]


def test_injected_anomalies_are_flagged_with_reason_and_review_rate_stays_low(
    spark, small_dir
):
    # Synthetic metered trips: a normal trip, followed by variants with one anomaly each.
    baseline = {
        "minutes": 16,
        "rate_code_id": 1,
        "trip_distance": 3,
        "fare_amount": 13,
        "pickup_location_id": None,
    }
    overrides = [
        {},
        {"minutes": 700},
        {"fare_amount": 400},
        {"passenger_count": 96},
        {"fare_amount": math.nan},
    ]
    injected_trips = [
        trip(**{**baseline, **override}, trip_id=i - len(overrides))
        for i, override in enumerate(overrides)
    ]
    trips = read_table(spark, small_dir, "trips").unionByName(
        make_df(spark, injected_trips)
    )
    scores = to_pandas(
        score_anomalies(trips, read_zones(spark, small_dir))
    ).sort_values("trip_id")

    assert len(scores) == trips.count() and np.isfinite(scores.anomaly_score).all()
    assert list(scores.needs_review[:5]) == [False, True, True, True, False]
    for keyword, reason in zip(
        ["duration", "fare", "party", "missing"], scores.main_reason[1:5], strict=True
    ):
        assert keyword in reason
    assert scores.needs_review.mean() < 0.05
