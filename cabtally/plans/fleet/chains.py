"""Infer chains of trips made by the same cab. Records have no vehicle ID, so trips are linked by location and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import (
    MINUTE,
    elapsed,
    to_micros,
    shift_timestamp,
    window_start,
)
from cabtally.operators.graphs import find_roots
from cabtally.operators.ordering import TIME_SLICE, group_window
from cabtally.operators.windows import timed_trips
from cabtally.sources.tables import read_table

# Longer slices replicate fewer events into the next slice; shorter ones spread a skewed location across more tasks.
WAITS_PER_SLICE = 8


def match_consecutive_trips(trips: DataFrame, max_wait: timedelta) -> DataFrame:
    """Return (`trip_id`, `previous_trip_id`) pairs that were likely consecutive trips of the same cab.

    A trip's successor is the vendor's first pickup at its dropoff location within `max_wait`. If several trips share
    a successor, only the one that ended last is matched. Ties go to the lowest `trip_id`. A match is therefore an
    adjacent dropoff and pickup in the timeline of a vendor and location, so no range join is needed. The timeline
    is partitioned into time slices, each overlapping the previous one by `max_wait`.
    """
    time_slice = max(WAITS_PER_SLICE * max_wait, TIME_SLICE)
    event_slice = window_start("at", time_slice)
    overlap_slice = window_start(shift_timestamp("at", max_wait), time_slice)
    events_expr = (
        "stack(2, pickup_location_id, pickup_ts, trip_id, NULL, dropoff_location_id, dropoff_ts, NULL, trip_id)"
        " AS (location_id, at, starts, ends)"
    )
    slice_window = group_window("vendor_id", "location_id", "slice").orderBy("at")
    has_pending_dropoff = F.isnull("before.starts") & (
        elapsed("before.at", "at") <= to_micros(max_wait)
    )
    return (
        trips.selectExpr("vendor_id", events_expr)
        .where("location_id IS NOT NULL")
        .groupBy("vendor_id", "location_id", "at")
        .agg(F.min("starts").alias("starts"), F.min("ends").alias("ends"))
        .withColumn(
            "slice", F.explode(F.array_distinct(F.array(event_slice, overlap_slice)))
        )
        .withColumn(
            "before", F.lag(F.struct("at", "starts", "ends")).over(slice_window)
        )
        .where(F.col("slice") == event_slice)
        .select(
            "starts",
            F.coalesce("ends", F.when(has_pending_dropoff, F.col("before.ends"))),
        )
        .toDF("trip_id", "previous_trip_id")
        .dropna()
    )


def build_trip_chains(trips: DataFrame, max_wait: timedelta = 15 * MINUTE) -> DataFrame:
    """Return the chain ID (its first `trip_id`), position and chain length for every trip with a positive duration."""
    valid_trips = timed_trips(trips).where("dropoff_ts > pickup_ts")
    roots = find_roots(
        match_consecutive_trips(valid_trips, max_wait).toDF("node", "parent")
    )
    positions = roots.select(F.col("node").alias("trip_id"), "root", "depth")
    lengths = roots.no_larger(
        roots.table.groupBy(F.col("root").alias("chain_id")).agg(
            F.max("depth").alias("links")
        )
    )
    with_positions = positions.join_to(
        valid_trips.select("trip_id", "vendor_id"), ["trip_id"], "left"
    )
    with_chain_ids = with_positions.withColumn(
        "chain_id", F.coalesce("root", "trip_id")
    )
    return lengths.join_to(with_chain_ids, ["chain_id"], "left").selectExpr(
        "trip_id",
        "vendor_id",
        "chain_id",
        "coalesce(depth, 0) + 1 AS chain_position",
        "coalesce(links, 0) + 1 AS chain_length",
    )


def trip_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each vendor's archived trips into chains likely made by the same cab."""
    return build_trip_chains(read_table(spark, sf_dir, "trips"))
