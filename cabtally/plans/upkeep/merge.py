"""Incrementally merge batches of new trips into a stored report without rescanning the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import changed_keys_filter
from cabtally.operators.windows import (
    TOTALS_SCHEMA,
    merged_metric_aggregates,
    with_report_columns,
    window_totals,
)
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE, ReportRule
from cabtally.schema import REPORT_FIELDS, VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize, create_scratch_folder
from cabtally.sources.tables import read_table
from cabtally.sources.versioned import AppendTable, KeyedTable


class MergedReport:
    """A report's window totals, including those below its threshold, and a commit log of the merged batches.

    A merge writes the window totals first and the log entry last, under the same version. The log determines which
    versions are committed, so an interrupted merge has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, rule: ReportRule) -> None:
        self._spark, self._rule = spark, rule
        schema = f"{TOTALS_SCHEMA}, earlier_total bigint, merged_in int"
        self._windows = KeyedTable(spark, f"{path}/windows", schema, VENDOR_WINDOW_KEY)
        self._ledger = AppendTable(spark, f"{path}/deliveries", "delivery string")

    def merge(self, trips: DataFrame, batch_id: str) -> bool:
        """Merge a batch of trips, upserting only the affected windows. Return False if it was already merged."""
        version = self._ledger.latest_version() + 1
        if (
            not self._ledger.read(version - 1)
            .where(F.col("delivery") == batch_id)
            .isEmpty()
        ):
            return False
        batch_totals = materialize(window_totals(trips, self._rule))
        existing = self._windows.read(
            version - 1, changed_keys_filter(batch_totals, VENDOR_WINDOW_KEY)
        )
        merged = (
            batch_totals.unionByName(
                existing.withColumn("earlier_total", F.col("total")),
                allowMissingColumns=True,
            )
            .groupBy(*VENDOR_WINDOW_KEY)
            .agg(
                *merged_metric_aggregates(),
                F.max("earlier_total").alias("earlier_total"),
            )
        )
        self._windows.write(merged.withColumn("merged_in", F.lit(version)), version)
        self._ledger.write(
            self._spark.sql("SELECT :delivery AS delivery", {"delivery": batch_id}),
            version,
        )
        return True

    def read(self) -> DataFrame:
        """Return the report with `window_start` and `merge_action`, the latest batch's effect on each row."""
        version = self._ledger.latest_version()
        action = (
            F.when(F.col("merged_in") < version, "kept")
            .when(self._rule.is_reported(F.col("earlier_total")), "updated")
            .otherwise("inserted")
        )
        report = with_report_columns(self._windows.read(version), self._rule)
        return report.select(
            *VENDOR_WINDOW_KEY, *self._rule.columns[1:], action.alias("merge_action")
        )


def _merge_archive_and_feed(
    spark: SparkSession, sf_dir: str, rule: ReportRule, output: str | None
) -> DataFrame:
    report = MergedReport(spark, output or create_scratch_folder(spark, "merged"), rule)
    report.merge(read_table(spark, sf_dir, "trips"), "archive")
    report.merge(
        read_table(spark, sf_dir, "trip_feed")
        .select("message_id", *REPORT_FIELDS)
        .distinct(),
        "feed",
    )
    return report.read()


def merge_airport_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archive's airport report, merge in the deduplicated feed messages, and return the report."""
    return _merge_archive_and_feed(spark, sf_dir, AIRPORT_RULE, output)


def merge_long_trip_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archive's long-trip window totals, merge in the deduplicated feed messages, and return the report."""
    return _merge_archive_and_feed(spark, sf_dir, LONG_TRIP_RULE, output)
