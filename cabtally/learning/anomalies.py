"""Anomaly scoring based on inconsistencies in a trip's distance, duration, fare and passenger count.

For each rate code, the model is a set of linear regressions between the log-transformed features, each with its
residual standard deviation. Scores are built from standardized residuals, so a high score comes with a reason
that a reviewer can verify. Fitting takes two aggregation passes; the second excludes outliers from the first.
"""

import math
from functools import reduce
from operator import add
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.amounts import is_finite
from cabtally.functions.evaluation import evaluate_once
from cabtally.learning import features
from cabtally.learning.features import RATE_CODES
from cabtally.operators.joins import Lookup
from cabtally.operators.zones import read_zones, with_zones
from cabtally.schema import MAX_PASSENGERS
from cabtally.sources.tables import read_table

# The (target, predictor) pair of each regression. Passenger count uses an intercept-only model.
RELATIONS = {
    "distance_for_route": ("distance", "route"),
    "duration_for_distance": ("duration", "distance"),
    "fare_for_distance": ("fare", "distance"),
    "fare_for_duration": ("fare", "duration"),
    "party_size": ("passengers", "constant"),
}
RECORDED_MEASURES = ("duration", "distance", "fare", "passengers")

OUTLIER_DEVIATION = 3.5
MISSING_DEVIATION = 3.0

# Flat fares have zero residual variance; this floor keeps a difference of a few cents from inflating the score.
MIN_RESIDUAL_SCALE = 0.05

# Rate codes with fewer trips than this fall back to the pooled fit over all trips.
MIN_TRIPS_PER_FIT = 50

SUMS_PER_FIT = 6


class LinearFit(NamedTuple):
    """A fitted regression line and its residual standard deviation (`scatter`)."""

    slope: float
    intercept: float
    scatter: float

    @classmethod
    def through(
        cls,
        count: float,
        sum_x: float,
        sum_y: float,
        sum_xx: float,
        sum_xy: float,
        sum_yy: float,
    ) -> Self:
        """Fit a least-squares line from sufficient statistics. With no data, all standardized residuals are zero."""
        if not count:
            return cls(0.0, 0.0, math.inf)
        mean_x, mean_y = sum_x / count, sum_y / count
        variance_x = sum_xx / count - mean_x**2
        variance_y = sum_yy / count - mean_y**2
        covariance = sum_xy / count - mean_x * mean_y
        slope = (
            0.0
            if math.isclose(variance_x, 0, abs_tol=1e-9)
            else covariance / variance_x
        )
        return cls(
            slope,
            mean_y - slope * mean_x,
            math.sqrt(max(variance_y - slope * covariance, MIN_RESIDUAL_SCALE**2)),
        )


# Maps each relation to its fits, indexed by rate category.
Model = dict[str, list[LinearFit]]


def score_anomalies(
    trips: DataFrame, zones: Lookup, review_threshold: float = 6.0
) -> DataFrame:
    """Compute each trip's `anomaly_score` (the L2 norm of its deviations) and `main_reason` (the largest one)."""
    plausible_df = _build_features(trips.where(_is_plausible()), zones)
    inliers_df = _with_deviations(plausible_df, _fit_regressions(plausible_df)).where(
        F.greatest(*RELATIONS) <= OUTLIER_DEVIATION
    )

    missing_count = reduce(
        add, [F.isnull(name).cast("int") for name in RECORDED_MEASURES]
    )
    reasons = [*RELATIONS, "missing_values"]
    score = F.sqrt(reduce(add, [F.col(reason) * F.col(reason) for reason in reasons]))
    max_deviation = F.greatest(
        *[
            F.struct(F.col(name).alias("deviation"), F.lit(name).alias("reason"))
            for name in reasons
        ]
    )
    return (
        _with_deviations(_build_features(trips, zones), _fit_regressions(inliers_df))
        .withColumn("missing_values", F.sqrt(missing_count) * MISSING_DEVIATION)
        .select(
            "trip_id",
            "vendor_id",
            score.alias("anomaly_score"),
            max_deviation["reason"].alias("main_reason"),
        )
        .withColumn("needs_review", F.col("anomaly_score") >= review_threshold)
    )


def _is_plausible() -> Column:
    """Check that a trip has no extreme values that would distort the initial fit."""
    return (
        F.col("trip_distance").between(0.05, 200)
        & F.col("fare_amount").between(1, 1000)
        & F.col("passenger_count").between(1, MAX_PASSENGERS)
        & features.trip_duration_minutes().between(1, 360)
    )


def _build_features(trips: DataFrame, zones: Lookup) -> DataFrame:
    raw_features = {
        "route": features.straight_line_miles(),
        "duration": features.trip_duration_minutes(),
        "distance": F.when(is_finite("trip_distance"), F.col("trip_distance")),
        "fare": F.when(is_finite("fare_amount"), F.col("fare_amount")),
        "passengers": F.col("passenger_count").cast("double"),
        "constant": F.lit(0.0),
    }
    feature_cols = {name: _signed_log(column) for name, column in raw_features.items()}
    feature_cols["rate"] = features.category_index("rate_code_id", RATE_CODES)
    return with_zones(trips, zones, *features.AXES).select(
        "trip_id", "vendor_id", evaluate_once(feature_cols)
    )


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform, which is defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def _fit_regressions(features_df: DataFrame) -> Model:
    """Fit all regressions from a single aggregation, collecting at most one row of sums per rate category."""
    sums = [
        _regression_sums(*variables).alias(relation)
        for relation, variables in RELATIONS.items()
    ]
    rows = features_df.groupBy("rate").agg(*sums).collect()
    model = {}
    for relation in RELATIONS:
        stats_by_rate = np.zeros((len(RATE_CODES) + 1, SUMS_PER_FIT))
        for row in rows:
            stats_by_rate[row.rate] = row[relation]
        pooled = LinearFit.through(*stats_by_rate.sum(axis=0).tolist())
        model[relation] = [
            LinearFit.through(*stats) if stats[0] >= MIN_TRIPS_PER_FIT else pooled
            for stats in stats_by_rate.tolist()
        ]
    return model


def _regression_sums(y_name: str, x_name: str) -> Column:
    """Aggregate the sufficient statistics for `LinearFit.through` over rows where both variables are non-null."""
    x, y = F.col(x_name), F.col(y_name)
    has_both = x.isNotNull() & y.isNotNull()
    return F.array(
        *[
            F.sum(F.when(has_both, term).otherwise(0.0))
            for term in (1.0, x, y, x * x, x * y, y * y)
        ]
    )


def _with_deviations(features_df: DataFrame, model: Model) -> DataFrame:
    def abs_z_score(relation: str, y: str, x: str) -> Column:
        slope, intercept, residual_std = (
            F.get(F.lit(list(by_rate)), F.col("rate"))
            for by_rate in zip(*model[relation])
        )
        return F.zeroifnull(
            F.abs(F.col(y) - intercept - slope * F.col(x)) / residual_std
        )

    return features_df.withColumns(
        {name: abs_z_score(name, *variables) for name, variables in RELATIONS.items()}
    )


def score_trip_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the anomaly model on the trip archive and score every trip for review."""
    return score_anomalies(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )
