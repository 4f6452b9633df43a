"""Measure how the size of the long-trip report varies with its settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, window_start
from cabtally.operators.windows import assign_windows
from cabtally.rules import LongTripRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.tables import read_table

SETTING_COLUMNS = ("min_minutes", "window_hours", "min_trips")


def threshold_sweep(
    trips: DataFrame,
    min_minutes: Sequence[int] = (10, 20, 30, 60),
    window_hours: Sequence[int] = (1, 3, 6),
    min_trips: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count the windows, vendors and trips that would be reported for each combination of settings.

    Trips are scanned once and pre-aggregated by vendor and hour. Only those counts are exploded across the settings.
    """
    long_trip_counts = [
        F.struct(
            F.lit(minutes).alias("min_minutes"),
            F.count_if(LongTripRule(minutes).counts()).alias("trips"),
        )
        for minutes in min_minutes
    ]
    windows = [
        F.struct(
            F.lit(hours).alias("window_hours"),
            window_start("window_start", hours * HOUR).alias("start"),
        )
        for hours in window_hours
    ]
    report_sizes = (
        assign_windows(trips, HOUR)
        .where(LongTripRule(min(min_minutes)).counts())
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(F.array(*long_trip_counts).alias("long_counts"))
        .select(*VENDOR_WINDOW_KEY, F.inline("long_counts"))
        .where("trips > 0")
        .select("*", F.inline(F.array(*windows)))
        .groupBy("min_minutes", "window_hours", "vendor_id", "start")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("min_trips", F.explode(F.lit(list(min_trips))))
        .where("trips >= min_trips")
        .groupBy(*SETTING_COLUMNS)
        .agg(
            F.count("*").alias("reported_windows"),
            F.count_distinct("vendor_id").alias("reported_vendors"),
            F.sum("trips").alias("reported_trips"),
        )
    )
    settings_grid = trips.sparkSession.range(1, numPartitions=1)
    for name, values in zip(SETTING_COLUMNS, (min_minutes, window_hours, min_trips)):
        settings_grid = settings_grid.withColumn(name, F.explode(F.lit(list(values))))
    return (
        settings_grid.select(*SETTING_COLUMNS)
        .join(report_sizes, list(SETTING_COLUMNS), "left")
        .fillna(0)
    )


def long_trip_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the archive's long-trip report size for 36 combinations of duration, window length and trip threshold."""
    return threshold_sweep(read_table(spark, sf_dir, "trips"))
