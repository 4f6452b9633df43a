"""Store the airport report partitioned by day so that individual days can be backfilled."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import DAY, calendar_day, utc_midnight
from cabtally.plans.reports.batch import airport
from cabtally.rules import AIRPORT_RULE, AirportRule
from cabtally.schema import TRIP_FIELDS
from cabtally.sources import files
from cabtally.sources.parquet import write_parquet
from cabtally.sources.scratch import materialize, create_scratch_folder
from cabtally.sources.tables import create_empty_df, read_table

HOURLY_REPORT_SCHEMA = "vendor_id int, first_pickup_ts timestamp, last_dropoff_ts timestamp, passenger_total bigint"


@dataclass(frozen=True)
class DailyAirportReport:
    """The airport report table, partitioned by UTC pickup day."""

    spark: SparkSession
    path: str
    rule: AirportRule = AIRPORT_RULE

    def __post_init__(self) -> None:
        if DAY % self.rule.window:
            raise ValueError(
                f"Windows of {self.rule.window} cross midnight and cannot be stored by day"
            )

    def write(self, trips: DataFrame) -> None:
        """Write the report for all trips, overwriting the entire table."""
        self._save(self._report(trips), keep_other_days=False)

    def backfill(self, trips: DataFrame, first_day: date, last_day: date) -> None:
        """Recompute an inclusive date range from deduplicated trips, leaving other partitions unchanged."""
        if last_day < first_day:
            raise ValueError(f"The range {first_day} to {last_day} runs backward")
        in_range = (F.col("pickup_ts") >= utc_midnight(first_day)) & (
            F.col("pickup_ts") < utc_midnight(last_day + DAY)
        )
        report = materialize(
            self._report(trips.where(in_range).select(*TRIP_FIELDS).distinct())
        )
        self._save(report, keep_other_days=True)

        # Dynamic partition overwrite skips days with no new rows, so clear those partitions explicitly.
        days = {
            first_day + offset * DAY
            for offset in range((last_day - first_day).days + 1)
        }
        for day in days - set(report.agg(F.collect_set("trip_day")).first()[0]):
            partition_path = f"{self.path}/trip_day={day.isoformat()}"
            if files.exists(self.spark, partition_path):
                write_parquet(
                    create_empty_df(self.spark, HOURLY_REPORT_SCHEMA), partition_path
                )

    def read(self) -> DataFrame:
        """Read the stored report."""
        report = self.spark.read.schema(
            f"{HOURLY_REPORT_SCHEMA}, trip_day date"
        ).parquet(self.path)
        return report.select("trip_day", *self.rule.columns)

    def _report(self, trips: DataFrame) -> DataFrame:
        return airport(trips, self.rule).withColumn(
            "trip_day", calendar_day("first_pickup_ts")
        )

    def _save(self, report: DataFrame, keep_other_days: bool) -> None:
        rebalanced = report.hint("rebalance", "trip_day")
        write_parquet(
            rebalanced,
            self.path,
            partition_by="trip_day",
            keep_other_partitions=keep_other_days,
        )


def backfill_airport_days(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 10, 28),
    last_day: date = date(2024, 11, 3),
    output: str | None = None,
) -> DataFrame:
    """Backfill a date range of the stored airport report from deduplicated trips and return the full report.

    If the report does not exist yet, it is first built from the archive.
    """
    trips = read_table(spark, sf_dir, "trips")
    report = DailyAirportReport(
        spark, output or create_scratch_folder(spark, "airport-days")
    )
    if not files.is_complete(spark, report.path):
        report.write(trips)
    report.backfill(trips, first_day, last_day)
    return report.read()
