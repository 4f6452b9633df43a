"""Tables upserted on every micro-batch. Late data is never dropped: a late trip updates its row."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed,
    floor_to,
    to_interval_string,
    to_micros,
    shift_timestamp,
    window_start,
)
from cabtally.operators.joins import Lookup, changed_keys_filter
from cabtally.operators.ordering import preceding_rows_window
from cabtally.operators.windows import (
    TOTALS_SCHEMA,
    metric_aggregates,
    assign_report_windows,
    assign_windows,
    with_report_columns,
    time_span_aggregates,
    timed_trips,
    window_totals,
)
from cabtally.operators.zones import read_zones, with_districts
from cabtally.rules import (
    AIRPORT_RULE,
    REPORT_RULES,
    LONG_TRIP_RULE,
    AirportRule,
    ReportRule,
)
from cabtally.schema import REPORT_FIELDS, ROUTE_KEY, VENDOR_WINDOW_KEY
from cabtally.session import LARGE_STATE_SETTINGS
from cabtally.sources.scratch import materialize
from cabtally.streaming.job import UpsertJob
from cabtally.streaming.replay import replay_feed


class LiveAggregate(UpsertJob):
    """A streaming aggregation without a watermark. Spark retains all state indefinitely and emits updated groups."""

    SETTINGS = LARGE_STATE_SETTINGS


@dataclass(frozen=True, kw_only=True)
class LiveReport(LiveAggregate):
    """A report over all trips received so far."""

    rule: ReportRule

    SCHEMA = TOTALS_SCHEMA
    KEYS = VENDOR_WINDOW_KEY

    def source(self) -> DataFrame:
        return window_totals(self.read_feed(), self.rule)

    def result(self) -> DataFrame:
        return with_report_columns(self.table.read(), self.rule).select(
            *VENDOR_WINDOW_KEY, *self.rule.columns[1:]
        )


@dataclass(frozen=True, kw_only=True)
class SlidingReport(LiveAggregate):
    """A report over sliding windows, with a new window starting every `slide`."""

    rule: ReportRule
    slide: timedelta = 30 * MINUTE

    SCHEMA = TOTALS_SCHEMA
    KEYS = VENDOR_WINDOW_KEY

    def source(self) -> DataFrame:
        return (
            timed_trips(self.read_feed())
            .where(self.rule.counts())
            .groupBy(
                "vendor_id",
                F.window(
                    "pickup_ts",
                    to_interval_string(self.rule.window),
                    to_interval_string(self.slide),
                ),
            )
            .agg(*metric_aggregates(self.rule.contribution()))
            .withColumn("window_start", F.col("window.start"))
        )

    def result(self) -> DataFrame:
        window_end = shift_timestamp("window_start", self.rule.window).alias(
            "window_end"
        )
        report = with_report_columns(self.table.read(), self.rule)
        return report.select(
            *VENDOR_WINDOW_KEY,
            window_end,
            self.rule.total_column,
            "first_pickup_ts",
            "last_dropoff_ts",
        )


@dataclass(frozen=True, kw_only=True)
class DistrictTotals(LiveAggregate):
    """Airport trip and passenger totals by window, pickup district and dropoff district, across all vendors."""

    zones: Lookup
    rule: AirportRule = AIRPORT_RULE

    FEED_COLUMNS = (*UpsertJob.FEED_COLUMNS, *ROUTE_KEY)
    SCHEMA = (
        "window_start timestamp, pickup_district string, dropoff_district string, trip_count bigint, "
        "passenger_total bigint"
    )
    KEYS = ("window_start", "pickup_district", "dropoff_district")

    def source(self) -> DataFrame:
        airport_trips = assign_windows(self.read_feed(), self.rule.window).where(
            self.rule.counts()
        )
        return (
            with_districts(airport_trips, self.zones)
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("trip_count"),
                F.sum("passenger_count").alias("passenger_total"),
            )
        )


@dataclass(frozen=True, kw_only=True)
class AirportWaves(UpsertJob):
    """Group each vendor's airport pickups into sessions ("waves") separated by more than `gap` of inactivity.

    A late trip may extend a session or merge two. Pickups in the same time bucket of width `gap` always share a
    session, so each batch is pre-aggregated by vendor and bucket, then merged only with stored sessions that overlap
    those buckets or adjacent ones. Spark's built-in session window would shuffle all of a vendor's rows to one task.
    """

    rule: AirportRule = AIRPORT_RULE
    gap: timedelta = 15 * MINUTE

    SCHEMA = (
        "vendor_id int, first_pickup_ts timestamp, last_pickup_ts timestamp, last_dropoff_ts timestamp, "
        "trip_count bigint, passenger_total bigint"
    )
    KEYS = ("vendor_id", "first_pickup_ts")

    def source(self) -> DataFrame:
        return (
            timed_trips(self.read_feed())
            .where(self.rule.counts())
            .select(*REPORT_FIELDS)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_sessions = batch.groupBy(
            "vendor_id", window_start("pickup_ts", self.gap)
        ).agg(
            *time_span_aggregates(),
            F.max("pickup_ts").alias("last_pickup_ts"),
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passenger_total"),
            F.lit(True).alias("is_new"),
        )
        new_sessions = materialize(new_sessions.select(*self.table.columns, "is_new"))
        stored_sessions = self.waves_near(new_sessions, batch_id - 1).withColumn(
            "is_new", F.lit(False)
        )
        partial_sessions = self._with_wave(new_sessions.union(stored_sessions))
        upserts = (
            partial_sessions.groupBy(
                "vendor_id", F.col("wave").alias("first_pickup_ts")
            )
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("last_pickup_ts", "last_dropoff_ts", "is_new")
                ],
                *[
                    F.sum(name).alias(name)
                    for name in ("trip_count", "passenger_total")
                ],
            )
            .where("is_new")
            .withColumn("is_deleted", F.lit(False))
        )
        tombstones = partial_sessions.where(
            "NOT is_new AND first_pickup_ts != wave"
        ).withColumn("is_deleted", F.lit(True))
        self.table.write(
            upserts.unionByName(tombstones.select(*upserts.columns)), batch_id
        )

    def waves_near(
        self, partial_sessions: DataFrame, as_of: int | None = None
    ) -> DataFrame:
        """Return stored sessions that may merge with `partial_sessions`, filtering before any shuffle or sort.

        Sessions only grow and tombstones retain their time range, so if any version matches, the latest one does too.
        """
        gap_micros = to_micros(self.gap)

        def explode_buckets(margin: int) -> Column:
            first, last = (
                floor_to(F.unix_micros(name), self.gap)
                for name in ("first_pickup_ts", "last_pickup_ts")
            )
            return F.explode(
                F.sequence(first - margin, last + margin, F.lit(gap_micros))
            ).alias("slot")

        bucket_filter = changed_keys_filter(
            partial_sessions.select("vendor_id", explode_buckets(gap_micros)),
            ["vendor_id", "slot"],
        )
        return self.table.read(
            as_of,
            lambda df: bucket_filter(df.select("*", explode_buckets(0)))
            .drop("slot")
            .distinct(),
        )

    def _with_wave(self, partial_sessions: DataFrame) -> DataFrame:
        """Add a `wave` column with the first pickup time of the merged session that each row belongs to."""
        previous_end = F.max("last_pickup_ts").over(
            preceding_rows_window(["vendor_id"], ["first_pickup_ts"])
        )
        is_within_gap = elapsed(previous_end, "first_pickup_ts") <= to_micros(self.gap)
        with_starts = partial_sessions.withColumn(
            "opens", F.when(is_within_gap, None).otherwise(F.col("first_pickup_ts"))
        )
        cumulative_window = Window.partitionBy("vendor_id").orderBy("first_pickup_ts")
        return with_starts.withColumn("wave", F.max("opens").over(cumulative_window))


class WatermarkProgress(LiveAggregate):
    """Track each report's watermark by arrival hour: the latest pickup time seen, minus one millisecond."""

    SCHEMA = "report_name string, received_hour timestamp, newest_pickup_ts timestamp"
    KEYS = ("report_name", "received_hour")

    def source(self) -> DataFrame:
        return (
            assign_report_windows(
                self.read_feed(), REPORT_RULES, lambda rule: rule.moves_clock()
            )
            .groupBy(
                "report_name", window_start("received_ts", HOUR).alias("received_hour")
            )
            .agg(F.max("pickup_ts").alias("newest_pickup_ts"))
        )

    def result(self) -> DataFrame:
        max_pickup_ts = F.max("newest_pickup_ts").over(
            Window.partitionBy("report_name").orderBy("received_hour")
        )
        return self.table.read().select(
            *self.KEYS,
            shift_timestamp(max_pickup_ts, -MILLISECOND).alias("watermark_ts"),
        )


def stream_airport_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the airport report from the feed by vendor and hour, regardless of how late a trip arrives."""
    return replay_feed(spark, sf_dir, partial(LiveReport, rule=AIRPORT_RULE))


def stream_long_trip_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the long-trip rule to the feed over three-hour windows that slide every 30 minutes."""
    return replay_feed(spark, sf_dir, partial(SlidingReport, rule=LONG_TRIP_RULE))


def stream_airport_by_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly airport passenger totals from the feed by origin and destination district."""
    return replay_feed(
        spark, sf_dir, partial(DistrictTotals, zones=read_zones(spark, sf_dir))
    )


def stream_airport_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each vendor's airport pickups from the feed into session windows instead of hourly tumbling windows."""
    return replay_feed(spark, sf_dir, AirportWaves)


def stream_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each report's watermark over the feed by hour, to detect clock skew that closes windows early."""
    return replay_feed(spark, sf_dir, WatermarkProgress)
