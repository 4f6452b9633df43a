"""Reports that use Spark's built-in watermark and state store, which evicts each window once it is emitted."""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabtally.functions.times import (
    DAY,
    HOUR,
    to_interval_string,
    to_micros,
    shift_timestamp,
    window_start,
)
from cabtally.operators.windows import (
    TOTALS_SCHEMA,
    merged_metric_aggregates,
    with_report_columns,
    filter_reportable,
    single_trip_totals,
    timed_trips,
)
from cabtally.rules import AIRPORT_RULE, REPORT_RULES, LONG_TRIP_RULE, ReportRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources import files
from cabtally.streaming.job import BoundedStreamJob, StreamJob
from cabtally.streaming.replay import replay_feed

# Spark's watermark starts at the Unix epoch, so shift event time forward to avoid dropping trips dated before 1970.
EVENT_TIME_OFFSET = 2000 * 365 * DAY
END_OF_STREAM_TIME = 100_000 * 365 * DAY


@dataclass(frozen=True, kw_only=True)
class WatermarkedReport(BoundedStreamJob):
    """Append each report window once, after the latest pickup time passes the window end plus the `grace` period.

    Trips that arrive before then are always included. Later trips may still be included, since the watermark only
    advances between micro-batches.
    """

    rule: ReportRule
    grace: timedelta = timedelta(0)

    def writer(self) -> DataStreamWriter:
        window_aligned_offset = (
            math.ceil(EVENT_TIME_OFFSET / self.rule.window) * self.rule.window
        )
        trips = single_trip_totals(self.read_feed(), self.rule, "pickup_ts")

        files.make_folder(self.spark, self._end_markers)
        end_of_stream_ts = F.timestamp_micros(F.lit(to_micros(END_OF_STREAM_TIME)))
        end_markers = self.spark.readStream.text(self._end_markers).select(
            end_of_stream_ts.alias("event_ts")
        )
        totals = (
            trips.withColumn(
                "event_ts", shift_timestamp("pickup_ts", window_aligned_offset)
            )
            .unionByName(end_markers, allowMissingColumns=True)
            .withWatermark("event_ts", to_interval_string(self.grace))
            .groupBy(
                "vendor_id", F.window("event_ts", to_interval_string(self.rule.window))
            )
            .agg(
                F.min("window_start").alias("window_start"), *merged_metric_aggregates()
            )
            .drop("window")
        )
        return (
            filter_reportable(totals, self.rule)
            .writeStream.format("parquet")
            .option("path", self.output_dir)
        )

    def close(self) -> None:
        """Flush all open windows by writing an end-of-stream marker that advances the watermark past them."""
        if not files.exists(self.spark, f"{self._end_markers}/marker"):
            files.write_small_file(
                self.spark, f"{self._end_markers}/marker", "end of input"
            )
        self._launch(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        report = with_report_columns(
            self.spark.read.schema(TOTALS_SCHEMA).parquet(self.output_dir), self.rule
        )
        return report.select(*VENDOR_WINDOW_KEY, *self.rule.columns[1:])

    @property
    def _end_markers(self) -> str:
        return f"{self.checkpoint_dir}/end_of_input"


class WindowAssignments(StreamJob):
    """Append each timestamped message with its event time and its assigned window for each report."""

    SCHEMA = "message_id bigint, vendor_id int, event_ts timestamp, airport_window timestamp, long_trip_window timestamp"

    def writer(self) -> DataStreamWriter:
        windows = [
            window_start("pickup_ts", rule.window).alias(f"{rule.name}_window")
            for rule in REPORT_RULES
        ]
        event_time = F.col("pickup_ts").alias("event_ts")
        assignments = timed_trips(self.read_feed()).select(
            "message_id", "vendor_id", event_time, *windows
        )
        return assignments.writeStream.format("parquet").option("path", self.output_dir)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.output_dir)


def stream_airport_closed_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit only the closed hourly windows of the airport report from an unbounded feed ordered by pickup time."""
    job_factory = partial(WatermarkedReport, rule=AIRPORT_RULE)
    return replay_feed(
        spark, sf_dir, job_factory, order="pickup_ts", input_ends=False
    ).drop("window_start")


def stream_airport_with_grace(
    spark: SparkSession, sf_dir: str, grace: timedelta = HOUR
) -> DataFrame:
    """Run the airport report on the feed with bounded state, allowing `grace` for late data before closing a window."""
    return replay_feed(
        spark, sf_dir, partial(WatermarkedReport, rule=AIRPORT_RULE, grace=grace)
    )


def stream_window_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit the closed long-trip report windows from a feed ordered by pickup time. The open window stays in state."""
    return replay_feed(
        spark,
        sf_dir,
        partial(WatermarkedReport, rule=LONG_TRIP_RULE),
        order="pickup_ts",
        input_ends=False,
    )


def stream_final_flush(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the long-trip report on a bounded feed ordered by pickup time, flushing the open window at end of input."""
    return replay_feed(
        spark,
        sf_dir,
        partial(WatermarkedReport, rule=LONG_TRIP_RULE),
        order="pickup_ts",
    )


def stream_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event time and assigned report windows for each feed message."""
    return replay_feed(spark, sf_dir, WindowAssignments)
