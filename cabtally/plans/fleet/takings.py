"""Vendor revenue. Amounts are summed as integer cents, so totals do not depend on row order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.amounts import cents
from cabtally.functions.times import calendar_day
from cabtally.rules import AIRPORT_RULE, AirportRule
from cabtally.sources.tables import read_table


def daily_revenue(trips: DataFrame, rule: AirportRule = AIRPORT_RULE) -> DataFrame:
    """Sum fares, tips and totals per vendor, day and payment type. Null and implausible amounts count as zero."""

    def sum_or_zero(amount: Column) -> Column:
        return F.zeroifnull(F.sum(amount))

    return (
        trips.where("vendor_id IS NOT NULL AND pickup_ts IS NOT NULL")
        .groupBy(
            "vendor_id", calendar_day("pickup_ts").alias("trip_day"), "payment_type"
        )
        .agg(
            F.count("*").alias("trip_count"),
            sum_or_zero(cents("fare_amount")).alias("fare_cents"),
            sum_or_zero(cents("tip_amount")).alias("tip_cents"),
            sum_or_zero(cents("total_amount")).alias("total_cents"),
            sum_or_zero(F.when(rule.has_rate(), cents("total_amount"))).alias(
                "airport_rate_cents"
            ),
        )
    )


def vendor_daily_takings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute archived trip revenue per vendor, day and payment type, including the airport-rate subtotal."""
    return daily_revenue(read_table(spark, sf_dir, "trips"))
