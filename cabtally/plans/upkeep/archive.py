"""Deduplicate resent trips in the archive, since both reports count every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.copies import deduplicate_keep_first, find_new_trips
from cabtally.schema import ARRIVAL_ORDER, TRIP_FIELDS, TRIP_SCHEMA
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import publish_table, read_table
from cabtally.sources.versioned import NO_VERSION, AppendTable


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the lowest `trip_id` and recording the number of occurrences in `copy_count`."""
    return deduplicate_keep_first(trips, ["trip_id"], copy_count=F.count("*"))


class DeduplicatedArchive:
    """An append-only trip table that skips existing trips. Each row has either a `trip_id` or a `message_id`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(
            spark, path, f"trip_id bigint, message_id bigint, {TRIP_SCHEMA}"
        )

    def seed(self, trips: DataFrame) -> None:
        """Initialize the archive with `trips`, including duplicates. No-op if it is already initialized."""
        if self._table.latest_version() == NO_VERSION:
            self._table.write(
                trips.withColumn("message_id", F.lit(None).cast("bigint")), 0
            )

    def offer(self, feed: DataFrame) -> DataFrame:
        """Append and return the first-received record of each new trip. Existing files are not modified."""
        version = self._table.latest_version() + 1
        new_trips = find_new_trips(feed, self._table.read(version - 1), ARRIVAL_ORDER)
        self._table.write(
            new_trips.withColumn("trip_id", F.lit(None).cast("bigint")), version
        )
        return self._table.read_version(version).select("message_id", *TRIP_FIELDS)

    def read(self) -> DataFrame:
        """Return all rows in the archive."""
        return self._table.read()


def dedupe_trips(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated archive, overwriting any existing output."""
    return publish_table(deduplicate_trips(read_table(spark, sf_dir, "trips")), output)


def append_new_trips(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Append new trips from the feed to a copy of the archive and return the appended trips."""
    archive = DeduplicatedArchive(
        spark, output or create_scratch_folder(spark, "archive")
    )
    archive.seed(read_table(spark, sf_dir, "trips"))
    return archive.offer(read_table(spark, sf_dir, "trip_feed"))
