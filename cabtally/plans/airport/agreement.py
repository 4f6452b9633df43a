"""Measure mismatches between rate codes and airport zones, since the airport report uses only the rate code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.operators.zones import AIRPORT_KIND, TRIP_ENDS, read_zones, with_zones
from cabtally.rules import AIRPORT_RULE, AirportRule
from cabtally.sources.tables import read_table


def rate_zone_agreement(
    trips: DataFrame, zones: Lookup, rule: AirportRule = AIRPORT_RULE
) -> DataFrame:
    """Count each vendor's trips by whether they use the airport rate and whether they start or end at an airport."""
    has_rate = F.coalesce(rule.has_rate(), F.lit(False))
    from_airport, to_airport = (
        F.col(f"{end}_zone.zone_kind").eqNullSafe(AIRPORT_KIND) for end in TRIP_ENDS
    )
    in_zone = from_airport | to_airport
    missed_passengers = F.when(
        in_zone & ~has_rate & rule.has_party(), F.col("passenger_count")
    ).otherwise(0)
    return (
        with_zones(trips.where("vendor_id IS NOT NULL"), zones, "zone_kind")
        .groupBy("vendor_id")
        .agg(
            F.count_if(has_rate & in_zone).alias("rate_and_zone"),
            F.count_if(has_rate & ~in_zone).alias("rate_only"),
            F.count_if(in_zone & ~has_rate).alias("zone_only"),
            F.count_if(~has_rate & ~in_zone).alias("neither_count"),
            F.sum(missed_passengers).alias("missed_passengers"),
        )
    )


def airport_rate_zone_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the airport rate code with actual airport pickups and dropoffs for each vendor's archived trips."""
    return rate_zone_agreement(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )
