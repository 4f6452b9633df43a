"""Intermediate results of both reports over the archive, for tracing a metric through each step."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.line_format import report_line
from cabtally.functions.times import calendar_day, shift_timestamp, trip_duration_micros
from cabtally.operators.literal_count import is_literally_long, literal_totals
from cabtally.operators.windows import (
    assign_windows,
    filter_reportable,
    time_span_aggregates,
    timed_trips,
    window_totals,
)
from cabtally.plans.reports.batch import airport, long_trips
from cabtally.plans.reports.file_job import DEFAULT_REPORT_CONFIG, read_reports
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE
from cabtally.schema import REPORT_FIELDS, VENDOR_WINDOW_KEY
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import read_table


def _trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timed_trips(read_table(spark, sf_dir, "trips"))


def _count_trips_per_window(
    trips_df: DataFrame, window_duration: timedelta
) -> DataFrame:
    grouped_trips = assign_windows(trips_df, window_duration).groupBy(
        *VENDOR_WINDOW_KEY,
        shift_timestamp("window_start", window_duration).alias("window_end")
    )
    return grouped_trips.agg(F.count("*").alias("trip_count"))


def project_airport_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the airport report's input columns for trips with a vendor and both timestamps."""
    return _trips(spark, sf_dir).select("trip_id", *REPORT_FIELDS)


def filter_airport_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trips that match the airport rule."""
    return project_airport_fields(spark, sf_dir).where(AIRPORT_RULE.counts())


def drop_rate_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the rate code from the filtered airport trips, since the aggregation does not need it."""
    return filter_airport_trips(spark, sf_dir).drop("rate_code_id")


def project_trip_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the long-trip report's input columns for trips with a vendor and both timestamps."""
    return _trips(spark, sf_dir).select(
        "trip_id", "vendor_id", "pickup_ts", "dropoff_ts"
    )


def flag_long_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag long trips and add each trip's initial count (1 or 0) for literal counting mode."""
    initial_count = is_literally_long(trip_duration_micros()).cast("int")
    return project_trip_times(spark, sf_dir).withColumns(
        {"is_long": LONG_TRIP_RULE.counts(), "literal_seed": initial_count}
    )


def epoch_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trip timestamps as epoch milliseconds, plus the pickup truncated to milliseconds as in report files."""
    return _trips(spark, sf_dir).selectExpr(
        "trip_id",
        "unix_millis(pickup_ts) AS pickup_millis",
        "unix_millis(dropoff_ts) AS dropoff_millis",
        "timestamp_millis(unix_millis(pickup_ts)) AS shown_pickup_ts",
    )


def least_greatest_ts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trip's earlier and later timestamp, and flag trips whose dropoff precedes their pickup."""
    return _trips(spark, sf_dir).selectExpr(
        "trip_id",
        "least(pickup_ts, dropoff_ts) AS earlier_ts",
        "greatest(pickup_ts, dropoff_ts) AS later_ts",
        "dropoff_ts < pickup_ts AS is_reversed",
    )


def group_by_vendor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vendor's trip count and time span, to show the skew in the reports' main grouping key."""
    return (
        _trips(spark, sf_dir)
        .groupBy("vendor_id")
        .agg(F.count("*").alias("trip_count"), *time_span_aggregates())
    )


def tumbling_window_1h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounds and trip count of each vendor's one-hour tumbling windows."""
    return _count_trips_per_window(
        read_table(spark, sf_dir, "trips"), AIRPORT_RULE.window
    )


def tumbling_window_3h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounds and trip count of each vendor's three-hour tumbling windows."""
    return _count_trips_per_window(
        read_table(spark, sf_dir, "trips"), LONG_TRIP_RULE.window
    )


def agg_passenger_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum airport passengers per vendor and hour."""
    return window_totals(_trips(spark, sf_dir), AIRPORT_RULE).selectExpr(
        *VENDOR_WINDOW_KEY, "total AS passenger_total"
    )


def agg_time_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first pickup and last dropoff of airport trips per vendor and hour."""
    return window_totals(_trips(spark, sf_dir), AIRPORT_RULE).drop("total")


def agg_long_trip_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the long-trip count and time span per vendor and window, before applying the threshold."""
    return window_totals(_trips(spark, sf_dir), LONG_TRIP_RULE).withColumnRenamed(
        "total", "trip_count"
    )


def agg_long_trip_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final literal-mode count and time span per vendor and window, before applying the threshold."""
    return literal_totals(_trips(spark, sf_dir)).withColumnRenamed(
        "total", "trip_count"
    )


def having_min_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vendor windows that meet the minimum long-trip count."""
    return filter_reportable(
        window_totals(_trips(spark, sf_dir), LONG_TRIP_RULE), LONG_TRIP_RULE
    ).withColumnRenamed("total", "trip_count")


def trip_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report date (the first pickup date) and last dropoff date of each reported long-trip window."""
    date_cols = calendar_day("first_pickup_ts").alias("trip_day"), calendar_day(
        "last_dropoff_ts"
    ).alias("last_dropoff_day")
    return having_min_trips(spark, sf_dir).select(*VENDOR_WINDOW_KEY, *date_cols)


def project_long_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the long-trip report in its published schema, without writing it."""
    return long_trips(_trips(spark, sf_dir))


def format_tuple_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the airport report as text lines, without writing the file."""
    report_df = airport(_trips(spark, sf_dir))
    return report_df.select(report_line(report_df.schema).alias("report_line"))


def sink_report_overwrite(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both report files from the typed archive, overwriting existing output, and return their lines."""
    trips_df = _trips(spark, sf_dir)
    output_dir = output_dir or create_scratch_folder(spark, "reports")
    for rule in DEFAULT_REPORT_CONFIG.rules:
        DEFAULT_REPORT_CONFIG.write(window_totals(trips_df, rule), rule, output_dir)
    return read_reports(spark, output_dir)
