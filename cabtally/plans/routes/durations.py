"""Exact duration statistics per route. A route is an ordered pair of pickup and dropoff locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import SECOND, trip_duration_micros, whole
from cabtally.operators.graphs import shortest_paths
from cabtally.operators.joins import Lookup
from cabtally.operators.quantiles import exact_percentiles
from cabtally.operators.zones import AIRPORT_KIND, filter_known_zone_trips, read_zones
from cabtally.rules import LONG_TRIP_RULE, LongTripRule
from cabtally.schema import ROUTE_KEY
from cabtally.sources.tables import read_table


def filter_routed_trips(trips_df: DataFrame) -> DataFrame:
    """Keep trips with both locations and a positive duration, and add `duration_seconds` in whole seconds."""
    routed_df = trips_df.where(
        "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"
    )
    return routed_df.where("dropoff_ts > pickup_ts").withColumn(
        "duration_seconds", whole(trip_duration_micros(), SECOND)
    )


def compute_duration_percentiles(
    trips_df: DataFrame, rule: LongTripRule = LONG_TRIP_RULE
) -> DataFrame:
    """Compute each route's p50, p90 and p99 duration in seconds and its fraction of long trips."""
    is_long = F.col("duration_seconds") >= rule.min_minutes * 60
    long_share = (
        F.sum(F.when(is_long, F.col("occurrences")).otherwise(0)) / F.sum("occurrences")
    ).alias("long_share")
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    route_stats_df = exact_percentiles(
        filter_routed_trips(trips_df),
        ROUTE_KEY,
        "duration_seconds",
        percentiles,
        long_share,
    )
    return route_stats_df.withColumnRenamed("row_count", "trip_count")


def find_slow_trips(
    trips_df: DataFrame, factor: int = 3, rule: LongTripRule = LONG_TRIP_RULE
) -> DataFrame:
    """Return the long trips that took more than `factor` times their route's median duration."""
    routed_df = filter_routed_trips(trips_df)
    medians_df = exact_percentiles(
        routed_df, ROUTE_KEY, "duration_seconds", {"route_median_seconds": 50}
    )
    return (
        Lookup.of(medians_df)
        .join_to(routed_df.where(rule.counts()), ROUTE_KEY)
        .where(F.col("duration_seconds") > F.col("route_median_seconds") * factor)
        .withColumnRenamed("row_count", "route_trips")
        .select(
            "trip_id",
            "vendor_id",
            *ROUTE_KEY,
            "duration_seconds",
            "route_trips",
            "route_median_seconds"
        )
    )


def compute_shortest_travel_times(
    trips_df: DataFrame, zones: Lookup, min_trips: int = 3, min_seconds: int = 60
) -> DataFrame:
    """Find shortest airport-to-zone paths over routes with at least `min_trips` trips, weighted by median duration."""
    eligible_trips_df = filter_known_zone_trips(
        filter_routed_trips(trips_df).where(F.col("duration_seconds") >= min_seconds),
        zones,
    )
    edges_df = (
        exact_percentiles(
            eligible_trips_df, ROUTE_KEY, "duration_seconds", {"leg_cost": 50}
        )
        .where(F.col("row_count") >= min_trips)
        .selectExpr(
            "bigint(pickup_location_id) AS node",
            "bigint(dropoff_location_id) AS next_node",
            "leg_cost",
        )
    )
    airports_df = zones.table.where(F.col("zone_kind") == AIRPORT_KIND).select(
        F.col("location_id").alias("source")
    )
    return shortest_paths(airports_df, edges_df).toDF(
        "airport_location_id", "location_id", "travel_seconds", "leg_count"
    )


def route_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each archived route's exact duration percentiles and its fraction of trips lasting 20 minutes or more."""
    return compute_duration_percentiles(read_table(spark, sf_dir, "trips"))


def slow_long_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find archived long trips that are duration outliers for their route, such as when a meter was left running."""
    return find_slow_trips(read_table(spark, sf_dir, "trips"))


def airport_travel_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the shortest travel time from each airport to every reachable zone, allowing multi-hop paths."""
    return compute_shortest_travel_times(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )
