"""Detect sequences of long trips that span tumbling window boundaries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cabtally.functions.times import (
    MICROSECOND,
    floor_to,
    to_micros,
    shift_timestamp,
    whole,
)
from cabtally.operators.ordering import TIME_SLICE
from cabtally.operators.windows import filter_reportable, timed_trips, window_totals
from cabtally.rules import LONG_TRIP_RULE, LongTripRule
from cabtally.sources.tables import read_table


def rolling_periods(trips: DataFrame, rule: LongTripRule = LONG_TRIP_RULE) -> DataFrame:
    """Apply the rule to a rolling window starting at each distinct pickup time of a vendor's long trips.

    Time is bucketed into short slices. Each window covers the rest of its first slice, the full slices after it,
    and the start of the slice one window later. Each part is a running aggregate within a slice or over slice
    totals, so the work is linear in the number of trips and no task buffers more than one slice of one vendor.
    """
    window_micros = to_micros(rule.window)
    time_slice = math.gcd(window_micros, to_micros(TIME_SLICE)) * MICROSECOND
    pickup_totals = (
        timed_trips(trips)
        .where(rule.counts())
        .groupBy("vendor_id", F.unix_micros("pickup_ts").alias("at"))
        .agg(_partial_aggregate(F.count("*"), F.max("dropoff_ts")).alias("part"))
        .withColumn("slice", floor_to(F.col("at"), time_slice))
    )

    # Windows starting in the same slice cover the same full slices. Emit that total as one row just before the slice.
    following_slices = (
        Window.partitionBy("vendor_id")
        .orderBy("slice")
        .rangeBetween(1, window_micros - 1)
    )
    full_slice_totals = (
        pickup_totals.groupBy("vendor_id", "slice")
        .agg(
            _partial_aggregate(F.sum("part.trips"), F.max("part.dropoff_ts")).alias(
                "part"
            )
        )
        .select(
            "vendor_id",
            "slice",
            (F.col("slice") - 1).alias("at"),
            _aggregate_over_frame("part", following_slices).alias("later"),
        )
    )
    # Emit each pickup twice: in its own slice, and shifted back one window length for the windows ending in its slice.
    stack_expr = f"stack(2, slice, at, part, NULL, slice - {window_micros}, at - {window_micros}, NULL, part)"
    stacked_totals = pickup_totals.selectExpr(
        "vendor_id", f"{stack_expr} AS (slice, at, own, later)"
    )

    slice_window = Window.partitionBy("slice", "vendor_id")
    return (
        stacked_totals.unionByName(full_slice_totals, allowMissingColumns=True)
        .withColumn(
            "later",
            _aggregate_over_frame(
                "later",
                slice_window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1),
            ),
        )
        .where("own IS NOT NULL")
        .withColumn(
            "own", _aggregate_over_frame("own", slice_window.orderBy(F.desc("at")))
        )
        .selectExpr(
            "vendor_id",
            "timestamp_micros(at) AS first_pickup_ts",
            "own.trips + coalesce(later.trips, 0) AS trip_count",
            "greatest(own.dropoff_ts, later.dropoff_ts) AS last_dropoff_ts",
        )
        .where(rule.is_reported(F.col("trip_count")))
    )


def _partial_aggregate(trip_count: Column, last_dropoff: Column) -> Column:
    return F.struct(trip_count.alias("trips"), last_dropoff.alias("dropoff_ts"))


def _aggregate_over_frame(partial_col: str, frame: WindowSpec) -> Column:
    return _partial_aggregate(
        F.sum(f"{partial_col}.trips").over(frame),
        F.max(f"{partial_col}.dropoff_ts").over(frame),
    )


def find_streaks(trips: DataFrame, rule: LongTripRule = LONG_TRIP_RULE) -> DataFrame:
    """Group each vendor's consecutive reported windows into maximal streaks (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("vendor_id").orderBy("window_start")
    )
    return (
        filter_reportable(window_totals(trips, rule), rule)
        .withColumn(
            "windows_skipped",
            whole(F.unix_micros("window_start"), rule.window) - row_number,
        )
        .groupBy("vendor_id", "windows_skipped")
        .agg(
            F.min("window_start").alias("streak_start"),
            shift_timestamp(F.max("window_start"), rule.window).alias("streak_end"),
            F.count("*").alias("window_count"),
            F.sum("total").alias("trip_count"),
            F.max("total").alias("peak_trip_count"),
            F.max("last_dropoff_ts").alias("last_dropoff_ts"),
        )
        .drop("windows_skipped")
    )


def long_trip_rolling_three_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rolling three-hour windows in the archive where a vendor has at least five long trips."""
    return rolling_periods(read_table(spark, sf_dir, "trips"))


def long_trip_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each vendor's consecutive windows in the archive's long-trip report into streaks."""
    return find_streaks(read_table(spark, sf_dir, "trips"))
