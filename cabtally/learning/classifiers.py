"""Binary trip classifiers using logistic regression on coarse categorical features.

Trips with identical features and label are aggregated into one weighted example. The archive is therefore
scanned once, and the optimiser iterates over a table whose size does not scale with the number of trips.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.learning import features
from cabtally.learning.features import DEFAULT_CUTOFF, RATE_CODES
from cabtally.operators.joins import Lookup
from cabtally.operators.zones import read_zones, with_zones
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE, AirportRule, LongTripRule
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_table

HASHED_FEATURES = 2**14


def fit_classifier(
    train_df: DataFrame, categorical_cols: list[str]
) -> PipelineModel | None:
    """Fit a classifier for the boolean `label` column from string features. Return None if no rows are labelled."""
    labelled_df = train_df.dropna(subset="label").withColumn(
        "label", F.col("label").cast("double")
    )
    weighted_df = materialize(labelled_df.groupBy(*categorical_cols, "label").count())
    example_count = weighted_df.agg(F.sum("count")).first()[0]
    if not example_count:
        return None
    # The L2 penalty is a standard normal prior on each coefficient, so rare categories shrink toward the average.
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / example_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=categorical_cols, outputCol="features"
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def _with_probability(
    trips: DataFrame,
    categorical_features: Mapping[str, Column],
    label: Column,
    learn: Column,
    apply: Column,
) -> DataFrame:
    """Train on trips matching `learn`; return those matching `apply` with `label` and its probability, `chance`."""
    string_features = {
        name: F.coalesce(value.cast("string"), F.lit("unknown"))
        for name, value in categorical_features.items()
    }
    features_df = trips.withColumns({**string_features, "label": label})
    model = fit_classifier(features_df.where(learn), list(categorical_features))
    if model is None:
        return features_df.where(F.lit(False)).withColumn("chance", F.lit(0.0))
    return model.transform(features_df.where(apply)).withColumn(
        "chance", vector_to_array(F.col("probability"))[1]
    )


def predict_long_trip_risk(
    trips: DataFrame,
    zones: Lookup,
    cutoff: date = DEFAULT_CUTOFF,
    rule: LongTripRule = LONG_TRIP_RULE,
) -> DataFrame:
    """Return the long-trip probability and actual label for trips on or after `cutoff`, using no destination features."""
    categorical_features = {
        "slot": features.time_slot(),
        "zone": F.col("pickup_zone.location_id"),
        "ring": _bucketize(features.miles_from_centre(), 1, 50),
        "kind_and_rate": F.concat_ws(
            "/",
            "pickup_zone.zone_kind",
            features.category_index("rate_code_id", RATE_CODES),
        ),
        "rate": features.category_index("rate_code_id", RATE_CODES),
    }
    enriched_df = with_zones(
        trips, zones, "location_id", "zone_kind", *features.AXES, ends=["pickup"]
    )
    before_cutoff = features.is_before(cutoff)
    scored_df = _with_probability(
        enriched_df,
        categorical_features,
        rule.counts(),
        learn=before_cutoff,
        apply=~before_cutoff,
    )
    return scored_df.selectExpr(
        "trip_id", "label AS is_long", "chance AS long_probability"
    )


def infer_airport_rate(
    trips: DataFrame,
    zones: Lookup,
    cutoff: date = DEFAULT_CUTOFF,
    rule: AirportRule = AIRPORT_RULE,
) -> DataFrame:
    """Predict whether trips with a null rate code used the airport rate.

    Trips on or after `cutoff` are also scored, as a validation set.
    """
    categorical_features = {
        "fare": _bucketize(F.abs("fare_amount"), 0.5, 400),
        "distance": _bucketize(F.abs("trip_distance"), 2, 20),
        "has_extra": F.col("extra") != 0,
        "has_toll": F.col("tolls_amount") != 0,
        "kinds": F.struct("pickup_zone.zone_kind", "dropoff_zone.zone_kind"),
    }
    enriched_df = with_zones(trips, zones, "zone_kind")
    before_cutoff = features.is_before(cutoff)
    scored_df = _with_probability(
        enriched_df,
        categorical_features,
        rule.has_rate(),
        learn=before_cutoff,
        apply=F.isnull("rate_code_id") | ~before_cutoff,
    )
    return scored_df.selectExpr(
        "trip_id",
        "label AS has_airport_rate",
        "chance >= 0.5 AS predicted_airport_rate",
    )


def _bucketize(value: Column, width: float, num_buckets: int) -> Column:
    """Return a value's fixed-width bucket index, with an extra overflow bucket for larger values and NaN."""
    return F.when(value >= width * num_buckets, num_buckets).otherwise(
        F.floor(value / width)
    )


def learn_long_trip_risk(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff and predict, at pickup, each later trip's probability of lasting 20+ minutes."""
    return predict_long_trip_risk(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir), cutoff
    )


def learn_missing_airport_rate(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Infer which archived trips with a missing rate code were airport-rate trips, which the report omits."""
    return infer_airport_rate(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir), cutoff
    )
