"""Atomic, idempotent loading of input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.operators.parsing import parse_lines
from cabtally.operators.windows import time_span_aggregates
from cabtally.schema import TRIP_SCHEMA
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import read_landed_lines
from cabtally.sources.versioned import AppendTable

LEDGER_SCHEMA = "file_name string, line_count bigint, invalid_count bigint, first_invalid_line_id bigint, load_status string"


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's invalid line count and `load_status`. A file with any invalid line is rejected."""
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(NOT is_valid) AS invalid_count"),
            F.expr("min(line_id) FILTER (WHERE NOT is_valid) AS first_invalid_line_id"),
        )
        .withColumn(
            "load_status", F.expr("IF(invalid_count = 0, 'loaded', 'rejected')")
        )
    )


class StrictLoader:
    """Loads files into a trip table and tracks processed files in a ledger.

    Each load writes its trips first, then commits by writing its ledger entries under the same version.
    Trips from an interrupted load are therefore never visible, and the next load overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._trips = AppendTable(
            spark, f"{path}/trips", f"file_name string, line_id bigint, {TRIP_SCHEMA}"
        )
        self._ledger = AppendTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def offer(self, lines: DataFrame) -> None:
        """Validate and load files from (line_id, file_name, line_text) rows, skipping names already in the ledger."""
        version = self._ledger.latest_version() + 1
        processed_files = Lookup.of_stored(
            self._ledger.read(version - 1).select("file_name")
        )
        validation_results = Lookup.of(
            validate_files(processed_files.join_to(lines, ["file_name"], "anti"))
        )
        if validation_results.table.isEmpty():
            return
        valid_files = validation_results.where("load_status = 'loaded'").select(
            "file_name"
        )
        self._trips.write(
            parse_lines(valid_files.join_to(lines, ["file_name"], "semi")), version
        )
        self._ledger.write(validation_results.table, version)

    def trips(self) -> DataFrame:
        """Return the committed trips with their source file names and line IDs."""
        return self._trips.read(self._ledger.latest_version())

    def statement(self) -> DataFrame:
        """Return the ledger joined with each file's actual trip count and time span, for reconciliation."""
        file_stats = (
            self.trips()
            .groupBy("file_name")
            .agg(F.count("*").alias("loaded_trips"), *time_span_aggregates())
        )
        return (
            self._ledger.read()
            .join(file_stats, "file_name", "left")
            .fillna({"loaded_trips": 0})
        )


def strict_file_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run a strict load of the landed files and report which were loaded and which were rejected."""
    loader = StrictLoader(spark, output or create_scratch_folder(spark, "strict-load"))
    loader.offer(read_landed_lines(spark, sf_dir))
    return loader.statement()
