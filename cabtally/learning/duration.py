"""Trip duration prediction from features available at pickup."""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.learning import features
from cabtally.learning.features import (
    DEFAULT_CUTOFF,
    RATE_CODES,
    TIME_SLOTS,
    ZONE_KINDS,
)
from cabtally.operators.joins import Lookup
from cabtally.operators.zones import read_zones, with_zones
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import create_empty_df, read_table

# Durations outside this range are treated as meter errors and excluded from training.
SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180

# Bucket width for log distance: adjacent buckets differ in distance by about this fraction.
DISTANCE_STEP = 0.05

CATEGORY_SIZES = {
    "slot": TIME_SLOTS,
    "rate": len(RATE_CODES) + 1,
    "from_kind": len(ZONE_KINDS) + 1,
    "to_kind": len(ZONE_KINDS) + 1,
}
NUMERIC_FEATURES = ("log_miles", "log_miles_squared", "is_unmapped", "is_within_zone")


def fit_duration_model(trips: DataFrame, zones: Lookup) -> PipelineModel:
    """Regress log duration on distance, time of week, rate code and zone types.

    Traffic has a multiplicative effect on duration, which the log transform makes additive. Trips with identical
    features are aggregated into one weighted example, which gives the same fit from a table whose size does not
    scale with the number of trips.
    """
    one_hot_cols = [f"{name}_indicators" for name in CATEGORY_SIZES]
    stages = [
        OneHotEncoder(
            inputCols=list(CATEGORY_SIZES), outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_minutes",
            weightCol="trips",
            regParam=1e-3,
            standardization=False,
        ),
    ]
    grouped = _with_features(trips, zones).groupBy(*CATEGORY_SIZES, *NUMERIC_FEATURES)
    weighted_df = grouped.agg(
        F.count("*").alias("trips"),
        F.avg(F.log(features.trip_duration_minutes())).alias("log_minutes"),
    )
    return Pipeline(stages=stages).fit(materialize(weighted_df))


def with_predicted_minutes(
    trips: DataFrame, zones: Lookup, model: PipelineModel
) -> DataFrame:
    """Add `predicted_minutes`, the typical duration, to trips that have a pickup timestamp."""
    clipped = F.greatest(
        F.least("prediction", F.lit(math.log(LONGEST_MINUTES))),
        F.lit(math.log(SHORTEST_MINUTES)),
    )
    return model.transform(_with_features(trips, zones)).select(
        *trips.columns, F.exp(clipped).alias("predicted_minutes")
    )


def _with_features(trips: DataFrame, zones: Lookup) -> DataFrame:
    categorical_features = (
        features.time_slot(),
        features.category_index("rate_code_id", RATE_CODES),
        features.category_index("pickup_zone.zone_kind", ZONE_KINDS),
        features.category_index("dropoff_zone.zone_kind", ZONE_KINDS),
    )
    miles = features.straight_line_miles()
    log_miles = F.zeroifnull(F.rint(F.log(miles + 0.5) / DISTANCE_STEP) * DISTANCE_STEP)
    is_within_zone = F.expr("(pickup_location_id = dropoff_location_id) IS TRUE")
    numeric_features = (log_miles, F.pow(log_miles, 2), F.isnull(miles), is_within_zone)
    # Declaring each feature's cardinality in the metadata saves the encoder a scan of the trips.
    return with_zones(trips, zones, "zone_kind", *features.AXES).select(
        *trips.columns,
        *[
            column.alias(name)
            for column, name in zip(numeric_features, NUMERIC_FEATURES, strict=True)
        ],
        *[
            index.alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            )
            for index, (name, cardinality) in zip(
                categorical_features, CATEGORY_SIZES.items(), strict=True
            )
        ],
    )


def backtest_durations(
    trips: DataFrame, zones: Lookup, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before `cutoff` and return the actual and predicted minutes of each later trip."""
    before_cutoff = features.is_before(cutoff)
    train_df = trips.where(
        before_cutoff
        & features.trip_duration_minutes().between(SHORTEST_MINUTES, LONGEST_MINUTES)
    )
    if train_df.isEmpty():
        return create_empty_df(
            trips.sparkSession,
            "trip_id bigint, actual_minutes double, predicted_minutes double",
        )
    scored_df = with_predicted_minutes(
        trips.where(~before_cutoff), zones, fit_duration_model(train_df, zones)
    )
    return scored_df.select(
        "trip_id",
        features.trip_duration_minutes().alias("actual_minutes"),
        "predicted_minutes",
    )


def learn_trip_duration(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on archived trips before the cutoff and predict the durations of later trips."""
    return backtest_durations(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir), cutoff
    )
