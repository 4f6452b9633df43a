"""Week-ahead forecast of the airport report.

A single vendor's hourly data is too sparse to show weekly seasonality, so the forecast is the citywide demand
for that hour of the week, multiplied by the vendor's market share at that time of day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import DAY, HOUR, elapsed, to_micros, utc_midnight, whole
from cabtally.learning.features import DEFAULT_CUTOFF, is_before, time_slot
from cabtally.plans.airport.demand import aggregate_hourly_demand
from cabtally.schema import MAX_PASSENGERS
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_table

WEEK_HOURS = 168
SHIFTS = 8

# Smoothing weight of an hour's own history versus the mean for that hour on similar days, which has more samples.
OWN_HOUR_WEIGHT = 0.3

# Pseudo-count, in passengers, that shrinks a vendor's share of a shift toward its all-day share.
PRIOR_PASSENGERS = 500


def forecast_week(
    trips: DataFrame, cutoff: date = DEFAULT_CUTOFF, history_weeks: int = 4
) -> DataFrame:
    """Return hourly forecast and actual passengers for the week starting at `cutoff`, for every vendor with history."""
    demand_df = materialize(_hourly_passenger_totals(trips, cutoff, history_weeks))
    history_df = demand_df.where("hour < 0").withColumn(
        "hour", F.pmod("hour", F.lit(WEEK_HOURS))
    )

    shift_totals = [
        F.sum(F.when(_shift() == shift, F.col("passenger_total")).otherwise(0))
        for shift in range(SHIFTS)
    ]
    vendor_totals_df = history_df.groupBy("vendor_id").agg(
        F.sum("passenger_total").alias("vendor_total"),
        F.array(*shift_totals).alias("by_shift"),
    )
    prior = F.col("vendor_total") / F.col("city_total") * PRIOR_PASSENGERS
    share = (F.get("by_shift", _shift()) + prior) / (
        F.col("shift_total") + PRIOR_PASSENGERS
    )
    return (
        vendor_totals_df.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))
        )
        .join(F.broadcast(_citywide_weekly_profile(history_df, cutoff)), "hour")
        .join(demand_df.where("hour >= 0"), ["vendor_id", "hour"], "left")
        .select(
            "vendor_id",
            "window_start",
            F.zeroifnull("passenger_total").alias("actual_passengers"),
            (F.col("hour_total") / history_weeks * share).alias("forecast_passengers"),
        )
    )


def _hourly_passenger_totals(
    trips: DataFrame, cutoff: date, history_weeks: int
) -> DataFrame:
    """Sum passengers by vendor and `hour` offset from the cutoff, capping historical trips at `MAX_PASSENGERS`."""
    in_range = ~is_before(cutoff - 7 * history_weeks * DAY) & is_before(
        cutoff + 7 * DAY
    )
    passenger_count = F.col("passenger_count")
    capped_count = F.when(
        is_before(cutoff) & (passenger_count > MAX_PASSENGERS), MAX_PASSENGERS
    ).otherwise(passenger_count)
    hour_offset = whole(elapsed(utc_midnight(cutoff), "window_start"), HOUR).cast("int")
    demand_df = aggregate_hourly_demand(
        trips.where(in_range).withColumn("passenger_count", capped_count)
    )
    return demand_df.select("vendor_id", hour_offset.alias("hour"), "passenger_total")


def _citywide_weekly_profile(history_df: DataFrame, cutoff: date) -> DataFrame:
    """Return historical passenger totals for each of the week's 168 hours: hourly (smoothed), per shift and overall."""
    hours_df = history_df.sparkSession.range(WEEK_HOURS, numPartitions=1).select(
        F.col("id").cast("int").alias("hour"),
        F.timestamp_micros(
            F.unix_micros(utc_midnight(cutoff)) + F.col("id") * to_micros(HOUR)
        ).alias("window_start"),
    )
    citywide_df = hours_df.join(
        history_df.groupBy("hour").agg(F.sum("passenger_total").alias("load")),
        "hour",
        "left",
    ).fillna(0)
    time_slot_avg = F.avg("load").over(Window.partitionBy(time_slot("window_start")))
    return citywide_df.select(
        "hour",
        "window_start",
        F.sum("load").over(Window.partitionBy()).alias("city_total"),
        F.sum("load").over(Window.partitionBy(_shift())).alias("shift_total"),
        (F.col("load") * OWN_HOUR_WEIGHT + time_slot_avg * (1 - OWN_HOUR_WEIGHT)).alias(
            "hour_total"
        ),
    )


def _shift() -> Column:
    return F.expr(f"int(hour % 24 div {24 // SHIFTS})")


def forecast_airport_passengers(
    spark: SparkSession, sf_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each vendor's hourly airport passengers for one week from the preceding four weeks of archived trips."""
    return forecast_week(read_table(spark, sf_dir, "trips"), cutoff)
