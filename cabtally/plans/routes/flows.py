"""Origin-destination trip flows by district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import calendar_day
from cabtally.operators.joins import Lookup
from cabtally.operators.windows import timed_trips
from cabtally.operators.zones import read_zones, with_districts
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE
from cabtally.sources.tables import read_table


def aggregate_flows_by_district(trips_df: DataFrame, zones: Lookup) -> DataFrame:
    """Count trips, long trips and airport passengers per day and ordered district pair. Null counts as one district."""
    return (
        with_districts(timed_trips(trips_df), zones)
        .groupBy(
            calendar_day("pickup_ts").alias("trip_day"),
            "pickup_district",
            "dropoff_district",
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(LONG_TRIP_RULE.counts()).alias("long_trips"),
            F.sum(
                F.when(AIRPORT_RULE.counts(), F.col("passenger_count")).otherwise(0)
            ).alias("airport_passengers"),
        )
    )


def district_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily district-to-district flows of trips, long trips and airport passengers from the archive."""
    return aggregate_flows_by_district(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )
