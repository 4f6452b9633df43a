"""Analyze late-arriving trips, their impact on the streaming reports, and candidate watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import MINUTE, elapsed, floor_to, whole
from cabtally.operators.joins import Lookup
from cabtally.operators.lateness import feed_arrival, is_late, with_closings
from cabtally.operators.quantiles import exact_percentiles
from cabtally.operators.windows import (
    merged_metric_aggregates,
    assign_windows,
    filter_reportable,
    single_trip_totals,
    timed_trips,
)
from cabtally.rules import ReportRule, union_per_report
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.tables import read_table

DELAY_MINUTES = (0, 1, 5, 15, 60, 180, 1440, 4320)


def count_late_drops_by_delay(
    feed: DataFrame, rule: ReportRule, delay_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count a report's input rows, dropped late rows and affected vendor windows for each watermark delay."""
    events = (
        assign_windows(feed, rule.window)
        .where(rule.moves_clock())
        .select("*", feed_arrival())
    )
    drop_metrics = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.expr("coalesce(sum(seen), 0) AS seen_rows"),
            F.expr(f"coalesce(sum(dropped_{minutes}), 0) AS dropped_rows"),
            F.expr(f"count_if(dropped_{minutes} > 0) AS affected_windows"),
        )
        for minutes in delay_minutes
    ]
    delays = {f"closing_{minutes}": minutes * MINUTE for minutes in delay_minutes}
    return (
        with_closings(events, rule.window, delays)
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(
            F.count("*").alias("seen"),
            *[
                F.count_if(is_late(f"closing_{minutes}")).alias(f"dropped_{minutes}")
                for minutes in delay_minutes
            ],
        )
        .agg(F.array(*drop_metrics).alias("losses"))
        .select(F.inline("losses"))
    )


def get_late_trip_corrections(feed: DataFrame, rule: ReportRule) -> DataFrame:
    """Return the report rows that late trips change or add, with their `published_total` at zero watermark delay."""
    events = single_trip_totals(feed, rule, "pickup_ts", feed_arrival())
    totals = (
        with_closings(events, rule.window)
        .where("total IS NOT NULL")
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(
            *merged_metric_aggregates(),
            F.sum(F.when(~is_late(), F.col("total"))).alias("on_time"),
        )
        .where("on_time IS DISTINCT FROM total")
    )
    return filter_reportable(totals, rule).select(
        *VENDOR_WINDOW_KEY,
        F.when(rule.is_reported(F.col("on_time")), F.col("on_time")).alias(
            "published_total"
        ),
        F.col("total").alias("corrected_total"),
        "first_pickup_ts",
        "last_dropoff_ts",
    )


def find_premature_window_closures(feed: DataFrame, rule: ReportRule) -> DataFrame:
    """Return each message that closed a window before all its trips arrived, with the resulting dropped row count."""
    events = (
        assign_windows(feed, rule.window)
        .where(rule.moves_clock())
        .select("*", feed_arrival())
    )
    drop_metrics = (
        with_closings(events, rule.window)
        .where(is_late())
        .groupBy(F.col("closing").alias("arrival"))
        .agg(
            F.count_distinct("window_start").alias("windows_cut_short"),
            F.count("*").alias("dropped_rows"),
        )
    )
    messages = events.select(
        "arrival", "message_id", "vendor_id", "received_ts", "pickup_ts"
    )
    return (
        Lookup.of(drop_metrics)
        .join_to(messages, ["arrival"])
        .drop("arrival")
        .distinct()
    )


def compute_delays_by_vendor(feed: DataFrame) -> DataFrame:
    """Compute exact percentiles of pickup-to-arrival delay per vendor, and count future-dated messages.

    Delays are floored to minutes, so any message received before its pickup time has a negative delay.
    """
    delay_minutes = whole(floor_to(elapsed("pickup_ts", "received_ts"), MINUTE), MINUTE)
    trip_delays = timed_trips(feed).withColumn("minutes", delay_minutes)
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    early_count = F.sum(
        F.when(F.col("minutes") < 0, F.col("occurrences")).otherwise(0)
    ).alias("early_count")
    vendor_stats = exact_percentiles(
        trip_delays, ["vendor_id"], "minutes", percentiles, early_count
    )
    return vendor_stats.withColumnRenamed("row_count", "message_count")


def late_trip_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corrections needed for both streaming reports to include the feed's late trips."""
    feed = read_table(spark, sf_dir, "trip_feed")
    return union_per_report(lambda rule: get_late_trip_corrections(feed, rule))


def window_closing_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace trips dropped by the streaming reports to the messages that closed their windows."""
    feed = read_table(spark, sf_dir, "trip_feed")
    return union_per_report(lambda rule: find_premature_window_closures(feed, rule))


def vendor_feed_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize pickup-to-arrival delays per vendor to show whose trips a given watermark delay would drop."""
    return compute_delays_by_vendor(read_table(spark, sf_dir, "trip_feed"))


def watermark_delay_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the feed trips that each streaming report would drop at watermark delays from zero to three days."""
    feed = read_table(spark, sf_dir, "trip_feed")
    return union_per_report(lambda rule: count_late_drops_by_delay(feed, rule))
