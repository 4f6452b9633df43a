"""Load trip files into a typed table and quarantine invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabtally.operators.parsing import find_invalid_lines, parse_lines, require_valid
from cabtally.schema import TRIP_FIELDS, TRIP_SCHEMA
from cabtally.sources.parquet import write_parquet
from cabtally.sources.replay import stage_lines_as_files
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import publish_table, read_landed_lines
from cabtally.sources.text import read_lines


def classify_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Assign each line an `outcome`: 'loaded' with its typed fields, or 'quarantined' with only its raw text."""
    return parse_lines(lines, zone).selectExpr(
        "IF(is_valid, 'loaded', 'quarantined') AS outcome",
        "IF(is_valid, NULL, line_text) AS line_text",
        *[f"IF(is_valid, {name}, NULL) AS {name}" for name in TRIP_FIELDS],
    )


@dataclass(frozen=True)
class LoadedTrips:
    """A typed trip table and its quarantined lines.

    They are stored as the `outcome=loaded` and `outcome=quarantined` partitions of one directory, so a single
    pass over the input writes both, and every line belongs to exactly one partition.
    """

    spark: SparkSession
    path: str

    def outcomes(self) -> DataFrame:
        """Return all input lines in the format produced by `classify_lines`."""
        return self.spark.read.schema(
            f"line_text string, {TRIP_SCHEMA}, outcome string"
        ).parquet(self.path)

    def trips(self) -> DataFrame:
        """Return the 18 typed fields of the valid lines."""
        return self.outcomes().where("outcome = 'loaded'").select(*TRIP_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the `line_text` of the invalid lines."""
        return self.outcomes().where("outcome = 'quarantined'").select("line_text")


def load_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    zone: str = "UTC",
    strict: bool = False,
) -> LoadedTrips:
    """Load a trip file or a directory of trip files into `output_dir`, overwriting existing output.

    Strict mode validates the files in a separate pass and raises `InvalidLineError` before modifying any output.
    """
    lines = read_lines(spark, input_path)
    if strict:
        require_valid(lines)
    write_parquet(classify_lines(lines, zone), output_dir, partition_by="outcome")
    return LoadedTrips(spark, output_dir)


def ingest_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed lines as text files, load them into a typed table and return its rows."""
    return load_files(
        spark,
        stage_lines_as_files(spark, sf_dir),
        create_scratch_folder(spark, "ingest"),
    ).trips()


def validate_trips(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a quarantine table of the landed lines that fail strict validation, with failure reasons."""
    return publish_table(find_invalid_lines(read_landed_lines(spark, sf_dir)), output)
