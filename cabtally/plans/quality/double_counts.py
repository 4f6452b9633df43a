"""Detect trips that are double-counted because the reports do not remove duplicates or reversals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.operators.parsing import parse_lines
from cabtally.operators.windows import assign_windows
from cabtally.rules import AIRPORT_RULE, AirportRule
from cabtally.schema import TRIP_FIELDS, VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_landed_lines, read_table


def compute_net_airport_passengers(
    trips: DataFrame, rule: AirportRule = AIRPORT_RULE
) -> DataFrame:
    """Break down each airport report total into resent, reversed and net passengers.

    A resent record is an exact duplicate of one already counted. A reversal (a record with a negative total) is
    excluded and also cancels one charge with the same timestamps, passenger count and absolute total, if any.
    """
    is_reversal = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    counts_by_trip = (
        assign_windows(trips, rule.window)
        .where(rule.counts())
        .groupBy("window_start", *TRIP_FIELDS)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            *VENDOR_WINDOW_KEY,
            "pickup_ts",
            "dropoff_ts",
            "passenger_count",
            F.abs("total_amount")
        )
        .agg(
            F.sum("copies").alias("records"),
            F.count_if(~is_reversal).alias("charges"),
            F.count_if(is_reversal).alias("reversals"),
        )
    )

    def sum_passengers(record_count: Column) -> Column:
        return F.sum(record_count * F.col("passenger_count"))

    distinct_count = F.col("charges") + F.col("reversals")
    net_count = F.greatest(F.col("charges") - F.col("reversals"), F.lit(0))
    return counts_by_trip.groupBy(*VENDOR_WINDOW_KEY).agg(
        sum_passengers(F.col("records")).alias("passenger_total"),
        sum_passengers(F.col("records") - distinct_count).alias("resent_passengers"),
        sum_passengers(distinct_count - net_count).alias("reversed_passengers"),
        sum_passengers(net_count).alias("net_passengers"),
    )


def find_file_overlaps(lines: DataFrame) -> DataFrame:
    """Return the count and share of each file's valid lines that first appeared in another file, per `original_file`.

    Only hashes are shuffled to find the few candidate cross-file duplicates, and only those are compared as text.
    Each line is matched only to its first occurrence, so a line repeated in many files produces one row per file.
    """
    hashed_lines = lines.withColumn("line_hash", F.xxhash64("line_text"))
    valid_hashes = materialize(
        parse_lines(hashed_lines).where("is_valid").select("file_name", "line_hash")
    )
    line_counts = Lookup.of(
        valid_hashes.groupBy("file_name").agg(F.count("*").alias("valid_lines"))
    )
    candidates = Lookup.of(
        valid_hashes.distinct()
        .groupBy("line_hash")
        .count()
        .where("count > 1")
        .select("line_hash")
    )
    occurrences = materialize(
        candidates.join_to(hashed_lines, ["line_hash"], "semi")
        .groupBy("line_text", "file_name")
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
    )
    originals = Lookup.of(
        occurrences.groupBy("line_text").agg(
            F.min_by("file_name", "first").alias("original_file")
        )
    )
    overlaps = (
        originals.join_to(occurrences, ["line_text"])
        .where("file_name != original_file")
        .groupBy("file_name", "original_file")
        .agg(
            F.sum("copies").alias("repeated_lines"),
            F.min("first").alias("first_line_id"),
            F.max("last").alias("last_line_id"),
        )
    )
    return line_counts.join_to(overlaps, ["file_name"]).withColumn(
        "repeated_share", F.expr("repeated_lines / valid_lines")
    )


def airport_net_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicates and reversals inflate each row of the archive's airport report."""
    return compute_net_airport_passengers(read_table(spark, sf_dir, "trips"))


def resent_file_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landed files that repeat an earlier file's trips under a new name, bypassing deduplication by file name."""
    return find_file_overlaps(read_landed_lines(spark, sf_dir))
