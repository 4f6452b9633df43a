"""Run both streaming reports with a guard against meter clock skew.

A single pickup far in the future would close all earlier windows, causing subsequent valid trips to be dropped as late.
A trip cannot be reported before it starts, so messages with a pickup time after their arrival time are quarantined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, window_start
from cabtally.operators.lateness import feed_arrival
from cabtally.operators.windows import (
    METRIC_COLUMNS,
    metric_aggregates,
    assign_windows,
    timed_trips,
)
from cabtally.rules import REPORT_RULES, ReportRule, union_per_report
from cabtally.schema import ARRIVAL_ORDER, TABLE_SCHEMAS, TRIP_FIELDS, VENDOR_WINDOW_KEY
from cabtally.sources.versioned import AppendTable
from cabtally.streaming.arrival_order import ArrivalOrderReport
from cabtally.streaming.job import BoundedStreamJob, OrderedJob, TableJob
from cabtally.streaming.replay import replay_feed

QUARANTINE_DIR = "quarantine"


@dataclass(frozen=True, kw_only=True)
class GuardedReports(OrderedJob, BoundedStreamJob, TableJob):
    """Read the feed once, quarantine future-dated messages unchanged, and build the reports from the rest.

    The output directory contains one table per report, named after the report, plus the quarantine table.
    """

    rules: tuple[ReportRule, ...] = REPORT_RULES

    FEED_COLUMNS = (*ARRIVAL_ORDER, *TRIP_FIELDS)

    @property
    def table(self) -> AppendTable:
        """The table of quarantined messages."""
        return AppendTable(
            self.spark,
            f"{self.output_dir}/{QUARANTINE_DIR}",
            TABLE_SCHEMAS["trip_feed"],
        )

    def report(self, rule: ReportRule) -> ArrivalOrderReport:
        """Build the sub-job that manages one report's table and open window. It receives its batches from this job."""
        report_dirs = (
            f"{self.output_dir}/{rule.name}",
            f"{self.checkpoint_dir}/{rule.name}",
        )
        return ArrivalOrderReport(self.spark, self.input_dir, *report_dirs, rule=rule)

    def source(self) -> DataFrame:
        return timed_trips(self.read_feed())

    def arrival(self) -> Column:
        return feed_arrival()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_future_dated = F.col("pickup_ts") > F.col("received_ts")
        self.table.write(batch.where(is_future_dated).hint("rebalance"), batch_id)
        for report in map(self.report, self.rules):
            report.process(report.seen(batch.where(~is_future_dated)), batch_id)

    def close(self) -> None:
        for report in map(self.report, self.rules):
            report.release(self.table.latest_version() + 1)

    def result(self) -> DataFrame:
        """Return each report's rows, plus the quarantined messages aggregated by vendor and pickup hour."""

        def read_report(rule: ReportRule) -> DataFrame:
            start = window_start("first_pickup_ts", rule.window)
            df = (
                self.report(rule)
                .result()
                .withColumns({"window_start": start, "total": F.col(rule.total_column)})
            )
            return df.select(*VENDOR_WINDOW_KEY, *METRIC_COLUMNS)

        quarantined = (
            assign_windows(self.table.read(), HOUR)
            .groupBy(*VENDOR_WINDOW_KEY)
            .agg(*metric_aggregates(F.lit(1)))
        )
        labeled = quarantined.select(
            F.lit(QUARANTINE_DIR).alias("output_name"), "*"
        ).withColumnRenamed("total", "output_total")
        return labeled.union(union_per_report(read_report, self.rules))


def stream_clock_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both streaming reports on the unvalidated feed, quarantining messages whose pickup is after their arrival."""
    return replay_feed(spark, sf_dir, GuardedReports, table="unchecked_feed")
