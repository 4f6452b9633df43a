"""Audit views for both reports, covering row-level lineage and excluded trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import (
    HOUR,
    MINUTE,
    calendar_day,
    shift_timestamp,
    whole,
    window_start,
)
from cabtally.operators.joins import Lookup
from cabtally.operators.literal_count import literal_totals
from cabtally.operators.windows import (
    METRIC_COLUMNS,
    assign_windows,
    filter_reportable,
    time_span_aggregates,
    window_totals,
)
from cabtally.rules import (
    AIRPORT_RULE,
    LONG_TRIP_RULE,
    LongTripRule,
    ReportRule,
    union_per_report,
)
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.tables import read_table


def compute_trip_durations(
    trips: DataFrame, rule: LongTripRule = LONG_TRIP_RULE
) -> DataFrame:
    """Return each trip's epoch times and day, plus its whole-minute duration and long-trip flag per counting mode."""
    pickup = F.unix_millis("pickup_ts")
    dropoff = F.unix_millis("dropoff_ts")
    minutes = whole((dropoff - pickup) * 1000, MINUTE)
    literal_minutes = (minutes % 60).cast("int")
    return trips.select(
        "trip_id",
        pickup.alias("pickup_millis"),
        dropoff.alias("dropoff_millis"),
        calendar_day("pickup_ts").alias("trip_day"),
        minutes.alias("duration_minutes"),
        literal_minutes.alias("literal_minutes"),
        (minutes >= rule.min_minutes).alias("is_long"),
        (literal_minutes >= rule.min_minutes).alias("is_long_literal"),
    )


def get_contributing_trips(trips: DataFrame, rule: ReportRule) -> DataFrame:
    """Return the source trips of each report row, with each trip's contribution and the row's total."""
    totals = filter_reportable(window_totals(trips, rule), rule).select(
        *VENDOR_WINDOW_KEY, F.col("total").alias("report_total")
    )
    eligible_trips = assign_windows(trips, rule.window).where(rule.counts())
    contributions = eligible_trips.select(
        "trip_id",
        *VENDOR_WINDOW_KEY,
        rule.contribution().cast("bigint").alias("contribution"),
    )
    return (
        Lookup.of(totals)
        .join_to(contributions, VENDOR_WINDOW_KEY)
        .select(*contributions.columns, "report_total")
    )


def compare_counting_modes(
    trips: DataFrame, rule: LongTripRule = LONG_TRIP_RULE
) -> DataFrame:
    """For each long-trip window reported in documented mode, show whether literal mode omits, matches or changes it."""
    metrics = F.struct(*METRIC_COLUMNS)
    documented = filter_reportable(window_totals(trips, rule), rule).select(
        *VENDOR_WINDOW_KEY, metrics.alias("documented")
    )
    literal = literal_totals(trips, rule).select(
        *VENDOR_WINDOW_KEY, metrics.alias("literal")
    )
    match_status = (
        F.when(~rule.is_reported(F.col("literal.total")), "missed")
        .when(F.col("literal") == F.col("documented"), "same")
        .otherwise("differs")
    )
    return documented.join(literal, list(VENDOR_WINDOW_KEY)).select(
        *VENDOR_WINDOW_KEY,
        F.col("documented.total").alias("documented_count"),
        F.col("literal.total").alias("literal_count"),
        match_status.alias("verdict"),
    )


def aggregate_hourly_activity(trips: DataFrame) -> DataFrame:
    """Aggregate all trips by vendor and clock hour, with subtotals for the trips that each report counts."""
    is_airport = AIRPORT_RULE.counts()
    is_long = LONG_TRIP_RULE.counts()
    return (
        assign_windows(trips, HOUR)
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(F.zeroifnull("passenger_count")).alias("passenger_total"),
            *time_span_aggregates(),
            F.count_if(is_airport).alias("airport_trips"),
            F.count_if(is_long).alias("long_trips"),
            F.sum(F.when(is_airport, F.col("passenger_count")).otherwise(0)).alias(
                "airport_passengers"
            ),
            F.count_if(is_airport & is_long).alias("long_airport_trips"),
        )
    )


def aggregate_window_activity(
    trips: DataFrame, window_hours: tuple[int, ...] = (1, 3)
) -> DataFrame:
    """Aggregate all trips by vendor for several window lengths, rolling up hourly totals in a single scan."""
    windows = [
        F.struct(
            F.lit(hours).alias("window_hours"),
            window_start("hour_start", hours * HOUR).alias("window_start"),
            shift_timestamp(
                window_start("hour_start", hours * HOUR), hours * HOUR
            ).alias("window_end"),
        )
        for hours in window_hours
    ]
    return (
        aggregate_hourly_activity(trips)
        .withColumnRenamed("window_start", "hour_start")
        .select("*", F.inline(F.array(*windows)))
        .groupBy("window_hours", "vendor_id", "window_start", "window_end")
        .agg(
            *_sum_columns("trip_count", "passenger_total"),
            F.min("first_pickup_ts").alias("first_pickup_ts"),
            F.max("last_dropoff_ts").alias("last_dropoff_ts"),
            *_sum_columns("airport_trips", "long_trips"),
        )
    )


def compute_report_overlap(trips: DataFrame) -> DataFrame:
    """Return airport and long-trip totals for each long-trip window covered by either report."""
    in_long_trip = LONG_TRIP_RULE.is_reported(F.col("long_trips"))
    in_airport = F.col("airport_hours") > 0
    reported_in = (
        F.when(in_long_trip & in_airport, "both")
        .when(in_long_trip, "long_trip")
        .otherwise("airport")
    )
    return (
        aggregate_hourly_activity(
            trips.where(AIRPORT_RULE.counts() | LONG_TRIP_RULE.counts())
        )
        .groupBy(
            "vendor_id",
            window_start("window_start", LONG_TRIP_RULE.window).alias("window_start"),
        )
        .agg(
            *_sum_columns("long_trips"),
            F.count_if(F.col("airport_trips") > 0).cast("int").alias("airport_hours"),
            *_sum_columns("airport_passengers", "long_airport_trips"),
        )
        .where(in_long_trip | in_airport)
        .withColumn("reported_in", reported_in)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def trip_duration_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration and long-trip flag of every archived trip in both counting modes."""
    return compute_trip_durations(read_table(spark, sf_dir, "trips"))


def report_source_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace every row of both reports back to its archived trips, for audits and vendor disputes."""
    trips = read_table(spark, sf_dir, "trips")
    return union_per_report(lambda rule: get_contributing_trips(trips, rule))


def long_trip_reading_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two counting modes for each window of the archive's long-trip report."""
    return compare_counting_modes(read_table(spark, sf_dir, "trips"))


def vendor_window_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all archived trips by vendor in one-hour and three-hour windows, as a baseline for the reports."""
    return aggregate_window_activity(read_table(spark, sf_dir, "trips"))


def airport_long_trip_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the archive's airport and long-trip reports side by side."""
    return compute_report_overlap(read_table(spark, sf_dir, "trips"))
