"""Totals per vendor and tumbling pickup window, the intermediate representation of both reports.

Window totals are sums, minima and maxima. They are partially aggregated before the shuffle regardless of vendor
skew, and totals of separate inputs can be merged into the totals of their union.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.times import (
    calendar_day,
    to_micros,
    shift_timestamp,
    window_start,
)
from cabtally.rules import ReportRule
from cabtally.schema import VENDOR_WINDOW_KEY

TOTALS_SCHEMA = "vendor_id int, window_start timestamp, total bigint, first_pickup_ts timestamp, last_dropoff_ts timestamp"
METRIC_COLUMNS = ("total", "first_pickup_ts", "last_dropoff_ts")


def timed_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a vendor and both timestamps, which every report requires."""
    return trips.where(
        "vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"
    )


def assign_windows(trips: DataFrame, window_duration: timedelta) -> DataFrame:
    """Add the pickup's `window_start` to `timed_trips`. Each trip belongs to one window, regardless of duration."""
    return timed_trips(trips).withColumn(
        "window_start", window_start("pickup_ts", window_duration)
    )


def assign_report_windows(
    trips: DataFrame,
    rules: Sequence[ReportRule],
    predicate: Callable[[ReportRule], Column],
) -> DataFrame:
    """Explode `timed_trips` into one row per trip and report matching `predicate`, so reports share one scan.

    Adds `report_name` and the trip's `window_start`, `window_end` and `contribution` for that report.
    """
    assignments = [
        F.struct(
            predicate(rule).alias("is_taken"),
            F.lit(rule.name).alias("report_name"),
            window_start("pickup_ts", rule.window).alias("window_start"),
            shift_timestamp(window_start("pickup_ts", rule.window), rule.window).alias(
                "window_end"
            ),
            rule.contribution().cast("bigint").alias("contribution"),
        )
        for rule in rules
    ]
    # Unlike the filter after the generator, this one can be pushed down to the scan and any upstream join.
    matching_trips = timed_trips(trips).where(reduce(or_, map(predicate, rules)))
    return (
        matching_trips.select("*", F.inline(F.array(*assignments)))
        .where("is_taken")
        .drop("is_taken")
    )


def filter_by_time_range(
    trips: DataFrame, reference_trips: DataFrame, margin: timedelta
) -> DataFrame:
    """Filter to the pickup range of `reference_trips`, padded by `margin`. Scans skip row groups outside it."""
    first, last = reference_trips.agg(
        F.min(F.unix_micros("pickup_ts")), F.max(F.unix_micros("pickup_ts"))
    ).first()
    if first is None:
        return trips.where(F.lit(False))
    start, end = (
        F.timestamp_micros(F.lit(bound))
        for bound in (first - to_micros(margin), last + to_micros(margin))
    )
    return trips.where(F.col("pickup_ts").between(start, end))


def time_span_aggregates() -> list[Column]:
    """Return aggregates for the earliest pickup and the latest dropoff, which may belong to different trips."""
    return [
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("dropoff_ts").alias("last_dropoff_ts"),
    ]


def metric_aggregates(contribution: Column) -> list[Column]:
    """Return aggregates that compute a window's metrics from its qualifying trips."""
    return [F.sum(contribution).alias("total"), *time_span_aggregates()]


def merged_metric_aggregates() -> list[Column]:
    """Return aggregates that merge partial metrics for the same window."""
    return [
        F.sum("total").alias("total"),
        F.min("first_pickup_ts").alias("first_pickup_ts"),
        F.max("last_dropoff_ts").alias("last_dropoff_ts"),
    ]


def window_totals(trips: DataFrame, rule: ReportRule) -> DataFrame:
    """Aggregate qualifying trips per vendor and window, including windows below the reporting threshold."""
    qualifying_trips = assign_windows(trips, rule.window).where(rule.counts())
    return qualifying_trips.groupBy(*VENDOR_WINDOW_KEY).agg(
        *metric_aggregates(rule.contribution())
    )


def single_trip_metrics(rule: ReportRule) -> list[Column]:
    """Return the `METRIC_COLUMNS` expressions for a single trip; null if the trip does not qualify."""
    values = rule.contribution().cast("bigint"), F.col("pickup_ts"), F.col("dropoff_ts")
    return [
        F.when(rule.counts(), value).alias(name)
        for name, value in zip(METRIC_COLUMNS, values, strict=True)
    ]


def single_trip_totals(
    trips: DataFrame, rule: ReportRule, *extra_cols: Column | str
) -> DataFrame:
    """Return a totals row per trip that advances the rule's event time, with null metrics if it does not qualify."""
    return (
        assign_windows(trips, rule.window)
        .where(rule.moves_clock())
        .select(*VENDOR_WINDOW_KEY, *single_trip_metrics(rule), *extra_cols)
    )


def filter_reportable(totals: DataFrame, rule: ReportRule) -> DataFrame:
    """Filter to window totals that meet the rule's reporting threshold."""
    return totals.where(rule.is_reported(F.col("total")))


def with_report_columns(
    totals: DataFrame, rule: ReportRule, time_zone: str = "UTC"
) -> DataFrame:
    """Keep reportable windows, rename `total` to its published name and derive `trip_day` from the first pickup."""
    return (
        filter_reportable(totals, rule)
        .withColumnRenamed("total", rule.total_column)
        .withColumn("trip_day", calendar_day("first_pickup_ts", time_zone))
    )


def to_report(totals: DataFrame, rule: ReportRule, time_zone: str = "UTC") -> DataFrame:
    """Convert window totals to the published report schema, which has observed times instead of window bounds."""
    return with_report_columns(totals, rule, time_zone).select(*rule.columns)
