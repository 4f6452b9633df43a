"""Occupancy metrics that treat trips as time intervals, whereas the reports attribute each to its pickup time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import (
    DAY,
    HOUR,
    SECOND,
    calendar_day,
    floor_to,
    to_micros,
    trip_duration_micros,
    whole,
    window_start,
)
from cabtally.operators.ordering import TIME_SLICE, preceding_rows_window
from cabtally.operators.windows import timed_trips
from cabtally.sources.tables import read_table


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per vendor and day, measured at pickups, and when the peak was first reached.

    Pickups count as +1 and dropoffs as -1. The running sum is computed within short time slices and then over the
    slices' net changes, so no single task sorts all of a vendor's events.
    """
    events_expr = "stack(2, pickup_ts, 1, dropoff_ts, -1) AS (at, change)"
    slice_window = Window.partitionBy("slice", "vendor_id").orderBy("at")
    slices = (
        timed_trips(trips)
        .where("dropoff_ts > pickup_ts")
        .selectExpr("vendor_id", events_expr)
        .groupBy("vendor_id", "at")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS pickups"))
        .withColumn("slice", window_start("at", TIME_SLICE))
        .withColumn("level", F.sum("change").over(slice_window))
        .groupBy("slice", "vendor_id")
        .agg(
            F.sum("change").alias("change"),
            F.sum("pickups").alias("pickups"),
            F.min(
                F.when(F.col("pickups") > 0, _peak(F.col("level"), F.col("at")))
            ).alias("peak"),
        )
    )
    return (
        slices.withColumn(
            "carried",
            F.zeroifnull(
                F.sum("change").over(preceding_rows_window(["vendor_id"], ["slice"]))
            ),
        )
        .where("pickups > 0")
        .groupBy("vendor_id", calendar_day("slice").alias("trip_day"))
        .agg(
            F.sum("pickups").alias("pickup_count"),
            F.min(
                _peak(F.col("carried") - F.col("peak.depth"), F.col("peak.at"))
            ).alias("peak"),
        )
        .selectExpr(
            "vendor_id",
            "trip_day",
            "pickup_count",
            "-peak.depth AS peak_trips",
            "peak.at AS peak_ts",
        )
    )


def _peak(concurrency: Column, timestamp: Column) -> Column:
    """Build a struct whose minimum is the highest concurrency, with ties broken by the earliest timestamp."""
    return F.struct((-concurrency).alias("depth"), timestamp.alias("at"))


def occupied_time(trips: DataFrame, max_duration: timedelta = DAY) -> DataFrame:
    """Compute active trips and occupied time per vendor and hour, dropping trips over `max_duration` as invalid."""
    start = F.unix_micros("pickup_ts")
    end = F.unix_micros("dropoff_ts")
    hour = F.col("hour")
    overlap = F.least(end, hour + to_micros(HOUR)) - F.greatest(start, hour)
    # Sum whole seconds and remainders separately: this is exact in any order, and a microsecond sum could overflow.
    seconds = F.sum(whole(overlap, SECOND)) + F.sum(
        overlap % to_micros(SECOND)
    ) / to_micros(SECOND)
    return (
        timed_trips(trips)
        .where(trip_duration_micros().between(1, to_micros(max_duration)))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(floor_to(start, HOUR), end - 1, F.lit(to_micros(HOUR)))
            ),
        )
        .groupBy("vendor_id", F.timestamp_micros(hour).alias("window_start"))
        .agg(
            F.count("*").alias("active_trips"),
            F.count_if(start >= hour).alias("started_trips"),
            seconds.alias("occupied_seconds"),
        )
    )


def peak_concurrent_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each vendor's daily peak of concurrent trips in the archive, a lower bound on its active cabs."""
    return daily_peaks(read_table(spark, sf_dir, "trips"))


def occupied_time_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate each archived trip's duration to the hours it overlaps."""
    return occupied_time(read_table(spark, sf_dir, "trips"))
