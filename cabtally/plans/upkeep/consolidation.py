"""Consolidate all sources into one deduplicated trip table and build both reports from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.plans.ingest.load import classify_lines
from cabtally.plans.reports.file_job import QUARANTINE_DIR, DEFAULT_REPORT_CONFIG
from cabtally.plans.upkeep.amendments import (
    get_rejected_amendments,
    build_report_rows,
    get_latest_amendments,
)
from cabtally.schema import TRIP_FIELDS
from cabtally.sources.parquet import write_parquet
from cabtally.sources.scratch import materialize, create_scratch_folder, short_lived
from cabtally.sources.tables import publish_table, read_landed_lines, read_table
from cabtally.sources.text import write_lines


def build_consolidated_trips(
    archive: DataFrame, amendments: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the distinct trips from the amended archive and `incoming`, which may replay archived records.

    A replay never restores a voided or replaced trip. A single aggregation handles both replays and deduplication,
    combining duplicates before the shuffle. A trip is kept if it is in the amended archive or was never archived.
    """
    latest_amendments = materialize(get_latest_amendments(amendments))
    amended_ids = Lookup.of_stored(
        latest_amendments.selectExpr("trip_id", "true AS is_amended")
    )
    archived = amended_ids.join_to(archive, ["trip_id"], "left")
    records = (
        archived.selectExpr(
            *TRIP_FIELDS, "is_amended IS NULL AS stands", "true AS was_archived"
        )
        .union(
            latest_amendments.where("change_kind = 'replace'").selectExpr(
                *TRIP_FIELDS, "true", "false"
            )
        )
        .union(incoming.selectExpr(*TRIP_FIELDS, "false", "false"))
    )
    trips = records.groupBy(*TRIP_FIELDS).agg(
        F.expr("bool_or(stands) OR NOT bool_or(was_archived)").alias("remains")
    )
    return trips.where("remains").drop("remains")


def consolidate(
    archive: DataFrame,
    amendments: DataFrame,
    feed: DataFrame,
    lines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the consolidated `trips` table, the derived `reports` table and both report files. Return `reports`.

    Invalid lines and unsupported amendments go to the `quarantine` subfolder. Existing output is overwritten.
    """
    with short_lived(archive.sparkSession):
        outcomes = materialize(classify_lines(lines))
        write_lines(
            outcomes.where("outcome = 'quarantined'").hint("rebalance"),
            f"{output_dir}/{QUARANTINE_DIR}/lines",
        )
        write_parquet(
            get_rejected_amendments(amendments),
            f"{output_dir}/{QUARANTINE_DIR}/amendments",
        )
        incoming = feed.select(*TRIP_FIELDS).union(
            outcomes.where("outcome = 'loaded'").select(*TRIP_FIELDS)
        )
        trips = publish_table(
            build_consolidated_trips(archive, amendments, incoming),
            f"{output_dir}/trips",
        )
    reports = publish_table(build_report_rows(trips), f"{output_dir}/reports")
    for rule in DEFAULT_REPORT_CONFIG.rules:
        DEFAULT_REPORT_CONFIG.write(
            reports.where(F.col("report_name") == rule.name), rule, output_dir
        )
    return reports.withColumnRenamed("total", "report_total")


def consolidate_and_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the amended archive, the feed and the landed lines into one trip table and publish both reports."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("trips", "trip_amendments", "trip_feed")
    )
    return consolidate(
        *tables,
        read_landed_lines(spark, sf_dir),
        output or create_scratch_folder(spark, "consolidated"),
    )
