"""Statistics from sketches and other mergeable aggregates whose size does not grow with the trip count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import (
    SECOND,
    calendar_day,
    explode_periods,
    trip_duration_micros,
    whole,
)
from cabtally.operators.windows import timed_trips
from cabtally.rules import LONG_TRIP_RULE, LongTripRule
from cabtally.schema import ROUTE_KEY
from cabtally.sources.tables import publish_table, read_table

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_duration_quantiles(trips_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 duration in seconds per vendor and day, plus a vendor rollup with a null day.

    The rank error of each estimate is at most about the group size divided by `accuracy`.
    """
    duration_seconds = whole(trip_duration_micros(), SECOND)
    estimates = F.percentile_approx("seconds", list(QUANTILES.values()), accuracy)
    return (
        timed_trips(trips_df)
        .select(
            "vendor_id",
            calendar_day("pickup_ts").alias("trip_day"),
            duration_seconds.alias("seconds"),
        )
        .groupingSets(
            [["vendor_id", "trip_day"], ["vendor_id"]], "vendor_id", "trip_day"
        )
        .agg(F.count("*").alias("trip_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def build_daily_route_sketches(trips_df: DataFrame) -> DataFrame:
    """Compute `trip_count` and a theta sketch of distinct `routes` per vendor and day.

    A sketch retains the lowest few thousand hashes: it is exact up to 4,096 routes, with a standard error of 1.6%
    beyond that. A union retains exactly the lowest 4,096, so estimates are unaffected by input order or duplicates.
    """
    return (
        trips_df.dropna(subset=["vendor_id", "pickup_ts", *ROUTE_KEY])
        .groupBy("vendor_id", calendar_day("pickup_ts").alias("trip_day"))
        .agg(
            F.count("*").alias("trip_count"),
            F.theta_sketch_agg(_encode_route_id()).alias("routes"),
        )
    )


def _encode_route_id() -> Column:
    return F.expr(
        "shiftleft(bigint(pickup_location_id), 32) ^ (dropoff_location_id & 4294967295)"
    )


def estimate_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct route count per day, week and month, using only the daily sketches."""
    return (
        sketches_df.select("*", explode_periods("trip_day", "day", "week", "month"))
        .groupBy("vendor_id", "period_kind", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.theta_sketch_estimate(F.theta_union_agg("routes")).alias(
                "route_estimate"
            ),
        )
    )


def find_frequent_long_routes(
    trips_df: DataFrame,
    support_denominator: int = 5000,
    rule: LongTripRule = LONG_TRIP_RULE,
) -> DataFrame:
    """Return the vendor-route pairs that account for at least `1 / support_denominator` of all long trips.

    The counts are exact. They are partially aggregated before the shuffle, as a sketch would be, and unlike a
    global sketch they need no final merge in a single task.
    """
    long_trips_df = (
        timed_trips(trips_df).dropna(subset=list(ROUTE_KEY)).where(rule.counts())
    )
    counts_df = long_trips_df.groupBy("vendor_id", *ROUTE_KEY).agg(
        F.count("*").alias("trip_estimate")
    )
    counts_with_total_df = counts_df.withColumn(
        "total_long_trips", counts_df.agg(F.sum("trip_estimate")).scalar()
    )
    return counts_with_total_df.where(
        F.col("trip_estimate") * support_denominator >= F.col("total_long_trips")
    )


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate duration quantiles of archived trips per vendor and day, to evaluate the 20-minute threshold."""
    return estimate_duration_quantiles(read_table(spark, sf_dir, "trips"))


def approx_distinct_routes(
    spark: SparkSession, sf_dir: str, sketch_table: str | None = None
) -> DataFrame:
    """Write a route sketch per vendor and day of the archive, then use them to estimate distinct routes per period."""
    return estimate_distinct_routes(
        publish_table(
            build_daily_route_sketches(read_table(spark, sf_dir, "trips")), sketch_table
        )
    )


def approx_frequent_long_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the vendor-route pairs that account for the most long trips in the archive."""
    return find_frequent_long_routes(read_table(spark, sf_dir, "trips"))
