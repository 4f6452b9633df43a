"""Streaming jobs that deduplicate trips and match payment reversals to charges."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.amounts import is_finite
from cabtally.functions.times import DAY, floor_to, to_micros
from cabtally.operators.copies import deduplicate_keep_first
from cabtally.operators.joins import Lookup
from cabtally.operators.lateness import feed_arrival
from cabtally.operators.windows import timed_trips
from cabtally.schema import ARRIVAL_ORDER, TABLE_SCHEMAS, TRIP_FIELDS
from cabtally.session import LARGE_STATE_SETTINGS
from cabtally.sources.scratch import materialize
from cabtally.sources.versioned import VersionedTable
from cabtally.streaming.job import AppendJob, BatchStateStore, BufferingJob, OrderedJob
from cabtally.streaming.replay import replay_feed

PAYMENT_KEY = ("vendor_id", "pickup_ts", "dropoff_ts", "total_amount")
PAYMENT_LOG_SCHEMA = "message_id bigint, received bigint, vendor_id int, pickup_ts timestamp, dropoff_ts timestamp, total_amount float"


class FirstArrivals(OrderedJob, AppendJob):
    """Append the first occurrence of each distinct trip. Spark's state store retains every trip on disk indefinitely.

    `dropDuplicates` would shuffle all duplicates in a batch and keep an arbitrary one. An aggregation keeps the
    first and combines the rest map-side. A trip is new if its first occurrence arrived after all previous batches.
    """

    FEED_COLUMNS = (*ARRIVAL_ORDER, *TRIP_FIELDS)
    SCHEMA = TABLE_SCHEMAS["trip_feed"]
    SETTINGS = LARGE_STATE_SETTINGS

    def source(self) -> DataFrame:
        return deduplicate_keep_first(
            self.read_feed().select("*", feed_arrival()),
            ARRIVAL_ORDER,
            arrival=F.max("arrival"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cutoff = self.last_arrival_before(batch_id)
        self.table.write(
            batch if cutoff is None else batch.where(feed_arrival() > Decimal(cutoff)),
            batch_id,
        )


@dataclass(frozen=True, kw_only=True)
class ReversalMatches(OrderedJob, BufferingJob):
    """Match each reversal to every charge for the same trip and amount that arrives within `horizon` of it.

    A pair is appended once both sides have arrived. A reversal is appended as unmatched once the feed passes its
    horizon or ends. Each batch's payments are logged unchanged, and only the batches that overlap the horizon
    are reread. Reversals are rare, so they are usually broadcast and only their candidate charges
    are shuffled.
    """

    horizon: timedelta = DAY

    FEED_COLUMNS = (*ARRIVAL_ORDER, *PAYMENT_KEY)
    SCHEMA = "reversal_message_id bigint, charge_message_id bigint, vendor_id int, pickup_ts timestamp, total_amount float"

    def source(self) -> DataFrame:
        payments = timed_trips(self.read_feed()).where(is_finite("total_amount"))
        return payments.select(
            "message_id", F.unix_micros("received_ts").alias("received"), *PAYMENT_KEY
        )

    def arrival(self) -> Column:
        return F.col("received")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        payments, horizon_start = self._log(batch, batch_id)
        reversals = materialize(
            payments.where("total_amount < 0")
            .groupBy(
                F.col("message_id").alias("reversal_message_id"),
                "received",
                *PAYMENT_KEY,
            )
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        pairs = materialize(
            self._new_pairs(reversals, payments.where("total_amount > 0"))
        )
        unmatched = (
            self._waiting.before(batch_id)
            .where("NOT is_expired")
            .unionByName(reversals.where("is_new"), allowMissingColumns=True)
            .join(
                pairs.select("reversal_message_id").distinct(),
                "reversal_message_id",
                "anti",
            )
            .withColumn("is_expired", F.col("received") < horizon_start)
        )
        expired = self._waiting.save(unmatched, batch_id).where("is_expired")
        self.table.write(pairs.unionByName(expired.select(*pairs.columns)), batch_id)

    def held_back(self, batch_id: int) -> DataFrame:
        return self._waiting.before(batch_id).where("NOT is_expired")

    def _log(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, Column]:
        """Write a batch to the payment log. Return the new and still matchable payments, and the new horizon start."""
        log = VersionedTable(
            self.spark, f"{self.checkpoint_dir}/payments", PAYMENT_LOG_SCHEMA
        )
        log.write(batch, batch_id)

        state = self.carried("recent_batches", "version int, last_received bigint")
        batch_summary = log.read_version(batch_id).agg(
            F.lit(batch_id), F.max("received")
        )
        recent_batches = state.before(batch_id).union(batch_summary)
        oldest_id, stream_time = recent_batches.agg(
            F.min("version"), F.max("last_received")
        ).first()
        horizon_start = F.lit(stream_time).cast("bigint") - to_micros(self.horizon)
        state.save(
            recent_batches.where(F.col("last_received") >= horizon_start).coalesce(1),
            batch_id,
        )
        return (
            log.read_versions(oldest_id, batch_id).withColumn(
                "is_new", F.col("version") == batch_id
            ),
            horizon_start,
        )

    def _new_pairs(self, reversals: DataFrame, charges: DataFrame) -> DataFrame:
        """Return the reversal-charge pairs in which at least one side is new, deduplicating redelivered messages.

        The join key includes the arrival time, bucketed by `horizon`, and whether the charge is new. This avoids
        comparing payments that are far apart in time or were already compared in a previous batch.
        """
        bucket = floor_to(F.col("received"), self.horizon)
        horizon_micros = to_micros(self.horizon)
        join_keys = [*PAYMENT_KEY, "slot"]
        reversal_lookup = Lookup.of_stored(
            reversals.withColumn(
                "slot",
                F.explode(
                    F.array(bucket - horizon_micros, bucket, bucket + horizon_micros)
                ),
            )
            .withColumn("charge_is_new", F.explode(F.lit([True, False])))
            .where("is_new OR charge_is_new")
        )
        negated_charges = charges.withColumns(
            {"total_amount": -F.col("total_amount"), "slot": bucket}
        )
        candidate_charges = (
            reversal_lookup.select(*join_keys)
            .join_to(negated_charges, join_keys, "semi")
            .groupBy(
                *join_keys,
                F.col("message_id").alias("charge_message_id"),
                F.col("received").alias("charged"),
            )
            .agg(F.bool_and("is_new").alias("charge_is_new"))
        )
        pairs = reversal_lookup.join_to(
            candidate_charges, [*join_keys, "charge_is_new"]
        )
        return pairs.where(
            F.abs(F.col("received") - F.col("charged")) <= horizon_micros
        ).select(*self.table.columns)

    @property
    def _waiting(self) -> BatchStateStore:
        return self.carried(
            "unmatched", f"{self.SCHEMA}, received bigint, is_expired boolean"
        )


def stream_dedupe_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the feed's trips so that redelivered messages and resent records do not inflate the reports."""
    return replay_feed(spark, sf_dir, FirstArrivals)


def stream_reversal_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each reversal in the feed to the charge it cancels, and include unmatched reversals."""
    return replay_feed(spark, sf_dir, ReversalMatches)
