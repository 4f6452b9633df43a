"""Airport demand over time and by vendor.

Every job starts from the hourly report, so rows per vendor are bounded by the number of hours, not of trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import (
    HOUR,
    calendar_day,
    hour_of_day,
    iso_weekday,
    explode_periods,
    whole,
)
from cabtally.operators.windows import assign_windows
from cabtally.rules import AIRPORT_RULE, AirportRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_table

PERIOD_KEYS = ("period_kind", "period_start")


def aggregate_hourly_demand(
    trips: DataFrame, rule: AirportRule = AIRPORT_RULE
) -> DataFrame:
    """Compute `trip_count` and `passenger_total` for airport trips per vendor and clock hour."""
    return (
        assign_windows(trips, HOUR)
        .where(rule.counts())
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passenger_total"),
        )
    )


def roll_up_demand(hourly_demand: DataFrame) -> DataFrame:
    """Roll up hourly demand by day and month, per vendor and across all vendors (null `vendor_id`)."""
    sums = [F.sum(name).alias(name) for name in ("trip_count", "passenger_total")]
    rollup = materialize(
        hourly_demand.groupingSets(
            [VENDOR_WINDOW_KEY, ["window_start"]], *VENDOR_WINDOW_KEY
        )
        .agg(*sums)
        .select("*", explode_periods(calendar_day("window_start"), "day", "month"))
        .groupBy(*PERIOD_KEYS, "vendor_id")
        .agg(*sums, F.count("*").alias("active_hours"))
    )
    totals = rollup.where("vendor_id IS NULL").select(
        *PERIOD_KEYS, F.col("passenger_total").alias("joint_total")
    )
    return rollup.join(totals, list(PERIOD_KEYS)).select(
        *rollup.columns, _passenger_share()
    )


def top_vendors(hourly_demand: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each hour's top vendors by passengers, with their share of the hourly total. Ties go to the lowest ID."""
    by_demand = Window.partitionBy("window_start").orderBy(
        F.desc("passenger_total"), "vendor_id"
    )
    top_ranked = hourly_demand.withColumn(
        "vendor_rank", F.row_number().over(by_demand)
    ).where(F.col("vendor_rank") <= top_n)
    totals = hourly_demand.groupBy("window_start").agg(
        F.sum("passenger_total").alias("joint_total")
    )
    with_totals = top_ranked.join(totals, "window_start")
    return with_totals.select(
        "window_start",
        "vendor_rank",
        "vendor_id",
        "passenger_total",
        _passenger_share(),
    )


def _passenger_share() -> Column:
    return (F.col("passenger_total") / F.col("joint_total")).alias("passenger_share")


def detect_surges(
    hourly_demand: DataFrame, factor: int = 3, lookback_hours: int = 672
) -> DataFrame:
    """Find hours where demand exceeds `factor` times the vendor's mean over active hours in the lookback window."""
    by_hour = Window.partitionBy("vendor_id").orderBy(
        whole(F.unix_micros("window_start"), HOUR)
    )

    def sum_over_lookback(value: Column) -> Column:
        # Subtracting two running sums takes one pass; Spark would recompute a sliding frame for every row.
        running_sum, expired_sum = (
            F.zeroifnull(
                F.sum(value).over(
                    by_hour.rangeBetween(Window.unboundedPreceding, -hours_back)
                )
            )
            for hours_back in (1, lookback_hours + 1)
        )
        return running_sum - expired_sum

    demand = F.col("passenger_total")
    hours = F.col("baseline_hours")
    baseline_sum = F.col("baseline_sum")
    exceeds_threshold = demand.cast("decimal(19, 0)") * hours > baseline_sum * factor
    return (
        hourly_demand.withColumns(
            {
                "baseline_hours": sum_over_lookback(F.lit(1)),
                "baseline_sum": sum_over_lookback(demand),
            }
        )
        .where((hours > 0) & exceeds_threshold)
        .select(
            *VENDOR_WINDOW_KEY,
            demand,
            hours,
            (baseline_sum / hours).alias("baseline_mean")
        )
    )


def weekly_demand_profile(hourly_demand: DataFrame) -> DataFrame:
    """Compute each vendor's median and peak demand per hour of the week, using only hours with airport trips."""
    earliest_peak = F.min_by(
        "window_start", F.struct(-F.col("passenger_total"), "window_start")
    )
    return hourly_demand.groupBy(
        "vendor_id",
        iso_weekday("window_start").alias("iso_weekday"),
        hour_of_day("window_start").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("active_hours"),
        F.sum("passenger_total").alias("passenger_total"),
        F.median("passenger_total").alias("median_load"),
        F.max("passenger_total").alias("peak_load"),
        earliest_peak.alias("peak_hour_start"),
    )


def airport_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the archive's airport report by day and month, per vendor and across all vendors."""
    return roll_up_demand(aggregate_hourly_demand(read_table(spark, sf_dir, "trips")))


def airport_top_vendors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three vendors by airport passengers for each hour in the archive."""
    return top_vendors(aggregate_hourly_demand(read_table(spark, sf_dir, "trips")))


def airport_surge_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours where a vendor's airport demand exceeded three times its trailing four-week mean."""
    return detect_surges(aggregate_hourly_demand(read_table(spark, sf_dir, "trips")))


def airport_week_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each vendor's median and peak airport demand per hour of the week, for shift planning."""
    return weekly_demand_profile(
        aggregate_hourly_demand(read_table(spark, sf_dir, "trips"))
    )
