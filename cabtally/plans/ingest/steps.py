"""Individual trip line parsing steps, for debugging upstream formatting errors."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.line_format import field_text, parse_field, split_line
from cabtally.schema import TRIP_FIELDS, get_fields_by_type
from cabtally.sources.replay import stage_lines_as_files
from cabtally.sources.tables import read_landed_lines
from cabtally.sources.text import read_lines


def raw_fields(lines: DataFrame) -> DataFrame:
    """Return each line's 18 fields as strings, with nulls where the line has too few fields."""
    split_lines = lines.withColumn("fields", split_line("line_text"))
    return split_lines.select(
        "line_id", *[field_text(name).alias(name) for name in TRIP_FIELDS]
    )


def typed_fields(lines: DataFrame, field_type: str) -> DataFrame:
    """Parse each field of the given type independently, returning null for missing or malformed values."""
    split_lines = lines.withColumn("fields", split_line("line_text"))
    return split_lines.select(
        "line_id",
        *[parse_field(name).alias(name) for name in get_fields_by_type(field_type)]
    )


def scan_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the landed lines as text files and read them back as the jobs would."""
    return read_lines(spark, stage_lines_as_files(spark, sf_dir))


def split_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split every landed line into 18 string fields."""
    return raw_fields(read_landed_lines(spark, sf_dir))


def cast_int_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the six integer fields of every landed line, including invalid lines."""
    return typed_fields(read_landed_lines(spark, sf_dir), "int")


def cast_float_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the nine float fields of every landed line, including invalid lines."""
    return typed_fields(read_landed_lines(spark, sf_dir), "float")


def parse_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the pickup and dropoff timestamps of every landed line, including invalid lines."""
    return typed_fields(read_landed_lines(spark, sf_dir), "timestamp")
