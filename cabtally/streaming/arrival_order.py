"""Streaming reports with zero allowed lateness: the first pickup past a window's end closes that window.

Spark's built-in watermark advances between micro-batches, so the rows it drops depend on batch boundaries.
These jobs evaluate lateness per message in arrival order, so their results are independent of batching.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.operators.lateness import (
    arrival_number,
    feed_arrival,
    is_late,
    window_closings,
)
from cabtally.operators.literal_count import fold_states, single_trip_states
from cabtally.operators.windows import (
    TOTALS_SCHEMA,
    to_report,
    merged_metric_aggregates,
    single_trip_totals,
)
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE, LongTripRule, ReportRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.scratch import cached
from cabtally.sources.versioned import AppendTable
from cabtally.streaming.job import BatchStateStore, BufferingJob, OrderedJob
from cabtally.streaming.replay import replay_feed

# Epoch microseconds, about 146,000 years ago, so it sorts before any real arrival.
MIN_ARRIVAL_SENTINEL = -(2**62)


def build_carryover_columns() -> dict[str, Column]:
    """Build columns that make an open window's state row sort first in the next batch, closing all earlier windows."""
    return {
        "pickup_ts": F.col("window_start"),
        "arrival": arrival_number(F.lit(MIN_ARRIVAL_SENTINEL), F.lit(0)),
    }


@dataclass(frozen=True, kw_only=True)
class ArrivalOrderReport(OrderedJob, BufferingJob):
    """Append each report window once, when it closes. Only the latest window stays open and is carried as state."""

    rule: ReportRule

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.output_dir, self.rule.schema)

    def source(self) -> DataFrame:
        return self.seen(self.read_feed())

    def seen(self, feed: DataFrame) -> DataFrame:
        """Select the messages relevant to this report, in the schema that `process` expects."""
        return single_trip_totals(feed, self.rule, "pickup_ts", feed_arrival())

    def combine(self, on_time: DataFrame) -> DataFrame:
        """Aggregate on-time messages into totals per vendor and window."""
        return on_time.groupBy(*VENDOR_WINDOW_KEY).agg(*merged_metric_aggregates())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.unionByName(
            self._open_window(batch_id).withColumns(build_carryover_columns())
        )
        with cached(window_closings(messages, self.rule.window)) as closings:
            closings_lookup = Lookup.of_stored(closings)
            totals = self.combine(
                closings_lookup.join_to(messages, ["window_start"]).where(~is_late())
            )
            windows = closings_lookup.join_to(totals, ["window_start"]).withColumn(
                "is_open", F.isnull("closing")
            )
            closed_windows = self._windows.save(windows, batch_id).where("NOT is_open")
        self.table.write(to_report(closed_windows, self.rule), batch_id)

    def held_back(self, batch_id: int) -> DataFrame:
        return to_report(self._open_window(batch_id), self.rule)

    def _open_window(self, batch_id: int) -> DataFrame:
        return self._windows.before(batch_id).where("is_open").drop("is_open")

    @property
    def _windows(self) -> BatchStateStore:
        return self.carried("windows", f"{TOTALS_SCHEMA}, is_open boolean")


@dataclass(frozen=True, kw_only=True)
class LiteralLongTripReport(ArrivalOrderReport):
    """The literal interpretation of the long-trip report, with its running count updated in arrival order."""

    rule: LongTripRule = LONG_TRIP_RULE

    def seen(self, feed: DataFrame) -> DataFrame:
        return single_trip_states(feed, self.rule, "pickup_ts", feed_arrival())

    def combine(self, on_time: DataFrame) -> DataFrame:
        return fold_states(on_time, self.rule, order=["arrival"])


def stream_airport_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the airport report, dropping late trips. Hourly windows close on a later airport trip or end of input."""
    return replay_feed(spark, sf_dir, partial(ArrivalOrderReport, rule=AIRPORT_RULE))


def stream_long_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the long-trip report, dropping late trips. Windows close on any later trip or end of input."""
    return replay_feed(spark, sf_dir, partial(ArrivalOrderReport, rule=LONG_TRIP_RULE))


def stream_long_trip_report_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the literal interpretation of the long-trip report, dropping late trips."""
    return replay_feed(spark, sf_dir, LiteralLongTripReport)
