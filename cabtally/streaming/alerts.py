"""Streaming alerts that fire without waiting for a window to close."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, elapsed, to_micros, window_start
from cabtally.operators.joins import changed_keys_filter
from cabtally.operators.lateness import feed_arrival
from cabtally.operators.windows import (
    TOTALS_SCHEMA,
    merged_metric_aggregates,
    single_trip_totals,
)
from cabtally.rules import LONG_TRIP_RULE, LongTripRule
from cabtally.schema import ARRIVAL_ORDER, VENDOR_WINDOW_KEY
from cabtally.sources.versioned import KeyedTable
from cabtally.streaming.job import AppendJob, UpsertJob, OrderedJob
from cabtally.streaming.replay import replay_feed


@dataclass(frozen=True, kw_only=True)
class EarlyAlerts(OrderedJob, AppendJob):
    """Append one alert per vendor and window, in the batch where its long-trip count reaches the rule's threshold.

    State holds the metrics of each window's first trips and stops updating once the threshold is reached.
    """

    rule: LongTripRule = LONG_TRIP_RULE

    SCHEMA = (
        "vendor_id int, window_start timestamp, alert_message_id bigint, alert_received_ts timestamp, "
        "first_pickup_ts timestamp, last_dropoff_ts timestamp"
    )

    def source(self) -> DataFrame:
        return single_trip_totals(
            self.read_feed().where(self.rule.counts()), self.rule, *ARRIVAL_ORDER
        )

    def arrival(self) -> Column:
        return feed_arrival()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        schema = f"{TOTALS_SCHEMA}, received_ts timestamp, message_id bigint"
        state = KeyedTable(
            self.spark, f"{self.checkpoint_dir}/progress", schema, VENDOR_WINDOW_KEY
        )
        previous_state = state.read(
            batch_id - 1, changed_keys_filter(batch, VENDOR_WINDOW_KEY)
        )
        state.write(self._advance(previous_state, batch), batch_id)

        alerts = state.read_version(batch_id).where(
            self.rule.is_reported(F.col("total"))
        )
        self.table.write(
            alerts.withColumnsRenamed(
                {name: f"alert_{name}" for name in ARRIVAL_ORDER}
            ),
            batch_id,
        )

    def _advance(self, previous_state: DataFrame, batch: DataFrame) -> DataFrame:
        """Return updated state for the windows this batch changes, with the arrival of each one's last counted trip."""
        window = Window.partitionBy(*VENDOR_WINDOW_KEY)
        # Spark applies this limit within each task first, so a hot key shuffles only a few rows.
        ranked = batch.withColumn(
            "place", F.row_number().over(window.orderBy(*ARRIVAL_ORDER))
        )
        first_trips = ranked.where(F.col("place") <= self.rule.min_trips)
        return (
            first_trips.unionByName(previous_state.withColumn("place", F.lit(0)))
            .withColumn("reached", F.sum("total").over(window.orderBy("place")))
            .where(F.col("reached") <= self.rule.min_trips)
            .groupBy(*VENDOR_WINDOW_KEY)
            .agg(
                *merged_metric_aggregates(),
                F.max(F.struct("place", *ARRIVAL_ORDER)).alias("last"),
            )
            .where("last.place > 0")
            .select("*", "last.*")
        )


@dataclass(frozen=True, kw_only=True)
class VendorSilences(OrderedJob, UpsertJob):
    """Record the gaps in which a vendor sent no messages for longer than the `patience` timeout.

    Stream time is the latest arrival across all vendors. A gap is recorded as soon as stream time passes the timeout,
    and its `resumed_ts` is set when the vendor resumes. State holds each vendor's last-seen timestamp.
    """

    patience: timedelta = 3 * HOUR

    FEED_COLUMNS = ("vendor_id", "received_ts")
    SCHEMA = "vendor_id int, last_seen_ts timestamp, resumed_ts timestamp"
    KEYS = ("vendor_id", "last_seen_ts")

    def source(self) -> DataFrame:
        return self.read_feed().where("vendor_id IS NOT NULL")

    def arrival(self) -> Column:
        return F.unix_micros("received_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.carried("last_heard", "vendor_id int, received_ts timestamp")
        events = batch.unionByName(state.before(batch_id))
        last_seen = state.save(
            events.groupBy("vendor_id").agg(F.max("received_ts").alias("received_ts")),
            batch_id,
        )
        stream_time = last_seen.agg(F.max("received_ts")).scalar()

        # A gap over the timeout cannot fit in a timeout-sized bucket, so only each bucket's first and last event matter.
        gaps = (
            events.groupBy(
                "vendor_id", window_start("received_ts", self.patience).alias("slot")
            )
            .agg(
                F.min("received_ts").alias("first_seen_ts"),
                F.max("received_ts").alias("last_seen_ts"),
            )
            .withColumn(
                "resumed_ts",
                F.lead("first_seen_ts").over(
                    Window.partitionBy("vendor_id").orderBy("slot")
                ),
            )
            .where(
                elapsed("last_seen_ts", F.coalesce("resumed_ts", stream_time))
                > to_micros(self.patience)
            )
        )
        self.table.write(gaps, batch_id)


def stream_long_trip_early_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert as soon as a vendor's fifth long trip in a window arrives."""
    return replay_feed(spark, sf_dir, EarlyAlerts)


def stream_vendor_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect vendors that are inactive for over three hours, which the reports hide by skipping empty windows."""
    return replay_feed(spark, sf_dir, VendorSilences)
