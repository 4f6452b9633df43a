"""Data quality checks for incomplete, implausible or inconsistent typed trip records."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.amounts import cents, is_finite
from cabtally.functions.evaluation import evaluate_once
from cabtally.functions.times import HOUR, to_micros, trip_duration_micros
from cabtally.operators.joins import Lookup
from cabtally.operators.zones import read_zones, with_zones
from cabtally.schema import MAX_PASSENGERS
from cabtally.sources.tables import read_table

# The charges that should sum to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def summarize_quality_by_vendor(trips: DataFrame, zones: Lookup) -> DataFrame:
    """Count, per vendor, the trips that fail each quality check and those that pass all. A trip may fail several."""
    failure_conditions = {
        "missing_times": F.expr("pickup_ts IS NULL OR dropoff_ts IS NULL"),
        "missing_airport_fields": F.expr(
            "rate_code_id IS NULL OR passenger_count IS NULL"
        ),
        "nonpositive_duration": F.expr("dropoff_ts <= pickup_ts"),
        "over_six_hours": trip_duration_micros() > to_micros(6 * HOUR),
        "odd_passengers": ~F.col("passenger_count").between(1, MAX_PASSENGERS),
        "bad_distance": F.expr("trip_distance IS NULL OR trip_distance <= 0")
        | ~is_finite("trip_distance"),
        "odd_flag": F.expr(
            "store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')"
        ),
        "unknown_zone": F.expr("pickup_zone IS NULL OR dropoff_zone IS NULL"),
    }
    return (
        with_zones(trips, zones, "location_id")
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
            (F.count("*") - F.count_if(reduce(or_, failure_conditions.values()))).alias(
                "clean_count"
            ),
        )
    )


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Return trips whose total differs from their summed charges in whole cents, skipping any with invalid amounts."""
    totals = {
        "charges_cents": sum(map(cents, CHARGE_COLUMNS)),
        "total_cents": cents("total_amount"),
    }
    return (
        trips.select("trip_id", "vendor_id", evaluate_once(totals))
        .withColumn("gap_cents", F.col("total_cents") - F.col("charges_cents"))
        .where("gap_cents != 0")
    )


def trip_quality_by_vendor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each vendor's archived trips that would distort the reports."""
    return summarize_quality_by_vendor(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )


def fare_total_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the archived trips whose total is not the sum of their seven charges."""
    return find_total_mismatches(read_table(spark, sf_dir, "trips"))
