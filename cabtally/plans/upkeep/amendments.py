"""Apply corrections and cancellations to archived trips and restate the published reports.

The cost of both operations scales with what the amendments change. The archive is never rewritten, and only the
report windows that an amended trip leaves or enters are re-aggregated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup, changed_keys_filter
from cabtally.operators.windows import (
    METRIC_COLUMNS,
    TOTALS_SCHEMA,
    metric_aggregates,
    assign_report_windows,
    filter_by_time_range,
)
from cabtally.rules import REPORT_RULES, select_by_report_rule
from cabtally.schema import REPORT_FIELDS, TABLE_SCHEMAS, TRIP_FIELDS, VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize, create_scratch_folder
from cabtally.sources.tables import read_table
from cabtally.sources.versioned import NO_VERSION, AppendTable, KeyedTable

REPORT_ROW_KEY = ("report_name", *VENDOR_WINDOW_KEY)


def is_applicable() -> Column:
    """Return a predicate for amendments whose `change_kind` exactly matches a supported value."""
    return F.expr("coalesce(change_kind IN ('replace', 'void'), false)")


def get_rejected_amendments(amendments: DataFrame) -> DataFrame:
    """Return the amendments with an unsupported `change_kind`, deduplicated by `amendment_id`."""
    return amendments.where(~is_applicable()).dropDuplicates(["amendment_id"])


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest applicable amendment per trip. Each task keeps one row per trip before the shuffle."""
    latest_first = Window.partitionBy("trip_id").orderBy(
        F.desc("issued_ts"), F.desc("amendment_id")
    )
    ranked = amendments.where(is_applicable()).withColumn(
        "place", F.row_number().over(latest_first)
    )
    return ranked.where("place = 1").drop("place")


class AmendableArchive:
    """A merge-on-read trip table that applies amendments idempotently and in any order.

    The base table is read-only. The latest amendment of each trip is stored separately and overrides that trip at
    read time. Each merge writes one row per affected trip as a new version, so a failed merge leaves the previous
    version readable. Stored amendments, including cancellations, keep their issue timestamp, so a late-arriving older
    amendment cannot overwrite a newer one.
    """

    def __init__(self, base_trips: DataFrame, path: str) -> None:
        spark = base_trips.sparkSession
        schema = TABLE_SCHEMAS["trip_amendments"]
        self._original = base_trips
        self._winners = KeyedTable(spark, f"{path}/trips_amended", schema, ["trip_id"])
        self._quarantine = AppendTable(spark, f"{path}/quarantine", schema)

    def amend(self, amendments: DataFrame) -> None:
        """Upsert and delete trips, and quarantine unsupported amendments that are not already quarantined."""
        quarantined_ids = self._quarantine.read().select("amendment_id")
        newly_rejected = get_rejected_amendments(amendments).join(
            quarantined_ids, "amendment_id", "anti"
        )
        self._quarantine.write(newly_rejected, self._quarantine.latest_version() + 1)

        version = self._winners.latest_version()
        existing = self._winners.read(
            version, changed_keys_filter(amendments, ["trip_id"])
        )
        self._winners.write(
            get_latest_amendments(amendments.unionByName(existing)), version + 1
        )

    def read(self) -> DataFrame:
        """Return the current trips, each with the `amendment_id` that last replaced it, if any."""
        latest = self._winners.read()
        unamended = Lookup.of_stored(latest.select("trip_id")).join_to(
            self._original, ["trip_id"], "anti"
        )
        current_trips = unamended.unionByName(
            latest.where("change_kind = 'replace'"), allowMissingColumns=True
        )
        return current_trips.select("trip_id", *TRIP_FIELDS, "amendment_id")

    def editions(self, amendments: DataFrame) -> DataFrame:
        """Return the `REPORT_FIELDS` of all current and past versions of the trips referenced by `amendments`."""
        trip_versions = self._original.unionByName(
            self._winners.history(), allowMissingColumns=True
        )
        return changed_keys_filter(amendments, ["trip_id"])(
            trip_versions.select("trip_id", *REPORT_FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the amendments that could not be applied."""
        return self._quarantine.read()


class PublishedReports:
    """A versioned table that holds both reports and supports restatement."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, f"report_name string, {TOTALS_SCHEMA}", REPORT_ROW_KEY
        )

    def publish(self, trips: DataFrame) -> None:
        """Write the initial version of the reports. No-op if a version already exists."""
        if self._table.latest_version() == NO_VERSION:
            self._table.write(build_report_rows(trips), 0)

    def restate(self, trips: DataFrame, changed_trips: DataFrame) -> DataFrame:
        """Update the reports to match `trips`, writing only the rows that differ, and return those changes.

        `changed_trips` holds the old and new versions of each changed trip. Only their windows are recomputed.
        """
        changed_trips = materialize(changed_trips)
        key_filter = changed_keys_filter(
            _filter_counted_trips(changed_trips), REPORT_ROW_KEY
        )
        candidates = filter_by_time_range(
            trips, changed_trips, max(rule.window for rule in REPORT_RULES)
        )
        version = self._table.latest_version()
        old = self._table.read(version, key_filter).select(
            *REPORT_ROW_KEY, F.struct(*METRIC_COLUMNS).alias("old")
        )
        new = build_report_rows(candidates, key_filter).select(
            *REPORT_ROW_KEY, F.struct(*METRIC_COLUMNS).alias("new")
        )
        changes = materialize(
            old.join(new, list(REPORT_ROW_KEY), "full").where(
                "old IS DISTINCT FROM new"
            )
        )
        self._table.write(
            changes.selectExpr(*REPORT_ROW_KEY, "new.*", "new IS NULL AS is_deleted"),
            version + 1,
        )
        return changes.selectExpr(
            *REPORT_ROW_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS restatement",
            "old.total AS old_total",
            "new.total AS new_total",
            "new.first_pickup_ts",
            "new.last_dropoff_ts",
        )

    def read(self) -> DataFrame:
        """Return the current rows of both reports."""
        return self._table.read()


def _filter_counted_trips(trips: DataFrame) -> DataFrame:
    return assign_report_windows(trips, REPORT_RULES, lambda rule: rule.counts())


def build_report_rows(
    trips: DataFrame, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Build both reports in a single scan. `key_filter` may drop entire windows before aggregation."""
    totals = (
        key_filter(_filter_counted_trips(trips))
        .groupBy(*REPORT_ROW_KEY)
        .agg(*metric_aggregates(F.col("contribution")))
    )
    return totals.where(
        select_by_report_rule(lambda rule: rule.is_reported(F.col("total")))
    )


def apply_trip_amendments(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the amendments into the stored archive and return the resulting trips."""
    archive = AmendableArchive(
        read_table(spark, sf_dir, "trips"),
        output or create_scratch_folder(spark, "archive"),
    )
    archive.amend(read_table(spark, sf_dir, "trip_amendments"))
    return archive.read()


def restate_reports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both reports from the archive, restate them for the amendments, and return the changed rows."""
    trips = read_table(spark, sf_dir, "trips")
    amendments = read_table(spark, sf_dir, "trip_amendments")
    output_dir = output or create_scratch_folder(spark, "restated")
    archive = AmendableArchive(trips, output_dir)
    reports = PublishedReports(spark, f"{output_dir}/reports")
    reports.publish(trips)
    archive.amend(amendments)
    return reports.restate(archive.read(), archive.editions(amendments))
