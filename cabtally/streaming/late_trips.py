"""Capture the late messages dropped by the `arrival_order` reports and measure their impact on the totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.lateness import feed_arrival, is_late, with_closings
from cabtally.operators.ordering import with_preceding_max
from cabtally.operators.windows import assign_report_windows
from cabtally.rules import REPORT_RULES, ReportRule, select_by_report_rule
from cabtally.sources.scratch import materialize
from cabtally.streaming.arrival_order import build_carryover_columns
from cabtally.streaming.job import AppendJob, OrderedJob
from cabtally.streaming.replay import replay_feed

REPORT_WINDOW_KEY = ("report_name", "vendor_id", "window_end")


@dataclass(frozen=True, kw_only=True)
class LatenessJob(OrderedJob, AppendJob):
    """A job that tracks the watermarks of several reports. Each message yields one row per report that consumes it."""

    rules: tuple[ReportRule, ...] = REPORT_RULES

    def source(self) -> DataFrame:
        df = assign_report_windows(
            self.read_feed(), self.rules, lambda rule: rule.moves_clock()
        )
        is_counted = select_by_report_rule(lambda rule: rule.counts(), self.rules)
        contribution = (
            F.when(is_counted, F.col("contribution")).otherwise(0).alias("contribution")
        )
        return df.select(
            *REPORT_WINDOW_KEY,
            "window_start",
            "pickup_ts",
            "message_id",
            feed_arrival(),
            contribution
        )

    def judged(self, batch: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Union the batch with each report's carried-over watermark row and add the `closing` of each row's window."""
        messages = batch.unionByName(watermarks, allowMissingColumns=True)
        return with_closings(
            messages, min(rule.window for rule in self.rules), keys=["report_name"]
        )


class LateTrips(LatenessJob):
    """Append each message that a report drops, once. State holds each report's latest arrival and pickup time.

    Only late messages and the first on-time arrival of each distinct pickup time are sorted, since no other message
    can advance the maximum pickup time. The number of those on-time rows is bounded by the meters' clock resolution.
    """

    SCHEMA = (
        "report_name string, message_id bigint, vendor_id int, pickup_ts timestamp, window_end timestamp, "
        "newest_pickup_ts timestamp"
    )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        schema = "report_name string, arrival decimal(38,0), pickup_ts timestamp, window_start timestamp"
        state = self.carried("reached", schema)
        # A duplicate of the previous batch's last message does not sort after the state row, so it is not flagged again.
        messages = self.judged(batch, state.before(batch_id))
        late_details = F.when(
            is_late(), F.struct("message_id", "vendor_id", "window_end")
        ).alias("late")
        deduped = messages.groupBy("report_name", "pickup_ts", late_details).agg(
            F.min("arrival").alias("arrival")
        )
        ordered = with_preceding_max(
            materialize(deduped),
            ["report_name"],
            ["arrival"],
            "pickup_ts",
            "newest_pickup_ts",
        )
        self.table.write(
            ordered.where("late IS NOT NULL").select("*", "late.*"), batch_id
        )

        max_aggregates = [
            F.max(name).alias(name) for name in ("arrival", "pickup_ts", "window_start")
        ]
        state.save(messages.groupBy("report_name").agg(*max_aggregates), batch_id)


class DroppedTotals(LatenessJob):
    """Count dropped rows and sum their lost contribution to the total, per report, vendor and window."""

    SCHEMA = (
        "report_name string, vendor_id int, window_end timestamp, dropped_rows bigint, lost_total bigint, "
        "full_total bigint"
    )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.carried("reached", "report_name string, window_start timestamp")
        messages = self.judged(
            batch, state.before(batch_id).withColumns(build_carryover_columns())
        )
        totals = messages.groupBy(*REPORT_WINDOW_KEY).agg(
            F.count_if(is_late()).alias("dropped_rows"),
            F.sum(F.when(is_late(), F.col("contribution")).otherwise(0)).alias(
                "lost_total"
            ),
            F.sum("contribution").alias("full_total"),
        )
        self.table.write(totals.where("vendor_id IS NOT NULL"), batch_id)
        state.save(
            messages.groupBy("report_name").agg(
                F.max("window_start").alias("window_start")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return windows with dropped rows, setting `falls_short` if those rows would change or add a report row."""
        sum_aggregates = [
            F.sum(name).alias(name)
            for name in ("dropped_rows", "lost_total", "full_total")
        ]
        is_reported = select_by_report_rule(
            lambda rule: rule.is_reported(F.col("full_total")), self.rules
        )
        windows = (
            self.table.read()
            .groupBy(*REPORT_WINDOW_KEY)
            .agg(*sum_aggregates)
            .where("dropped_rows > 0")
        )
        return windows.withColumn(
            "falls_short", is_reported & (F.col("lost_total") > 0)
        )


def stream_late_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture the late trips that each streaming report would silently drop."""
    return replay_feed(spark, sf_dir, LateTrips)


def stream_drop_late(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows each streaming report drops per vendor and window, and how much each total is undercounted."""
    return replay_feed(spark, sf_dir, DroppedTotals)
