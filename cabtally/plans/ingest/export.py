"""Export trips as text files that the report jobs can read."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.amounts import is_plausible
from cabtally.functions.evaluation import evaluate_once
from cabtally.functions.line_format import format_trip_line
from cabtally.functions.times import (
    DAY,
    MICROSECOND,
    calendar_day,
    utc_midnight,
    shift_timestamp,
)
from cabtally.operators.ordering import sort_with_row_number
from cabtally.operators.parsing import parse_valid_trips
from cabtally.schema import TRIP_FIELDS, get_fields_by_type
from cabtally.sources.parquet import write_parquet
from cabtally.sources.scratch import materialize, create_scratch_folder
from cabtally.sources.tables import (
    estimate_partition_count,
    read_landed_lines,
    read_table,
)
from cabtally.sources.text import write_lines

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000


def export_rejection_reason() -> Column:
    """Return the reason a trip cannot be serialized as a valid line, or null if it can."""
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in TRIP_FIELDS))
    has_plausible_floats = reduce(and_, map(is_plausible, get_fields_by_type("float")))
    min_ts = utc_midnight(date.min)
    max_ts = shift_timestamp(utc_midnight(date.max), DAY - MICROSECOND)
    has_valid_years = reduce(
        and_,
        (
            F.col(name).between(min_ts, max_ts)
            for name in get_fields_by_type("timestamp")
        ),
    )
    return (
        F.when(has_null, "null_field")
        .when(~has_plausible_floats, "implausible_float")
        .when(F.col("store_and_fwd_flag").rlike(r"[,\r\n]"), "separator_in_flag")
        .when(~has_valid_years, "year_out_of_range")
    )


def export_trips(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write valid trips as text to the `lines` subdirectory and rejected trips to `quarantine`, overwriting both.

    Returns the `trip_id` and `line_text` of the exported trips.
    """
    validated = trips.select("*", evaluate_once({"reason": export_rejection_reason()}))
    lines = validated.where("reason IS NULL").select(
        "trip_id", format_trip_line().alias("line_text")
    )
    write_lines(lines, f"{output_dir}/lines")
    write_parquet(validated.where("reason IS NOT NULL"), f"{output_dir}/quarantine")
    return lines


def write_in_pickup_order(
    lines: DataFrame, output_dir: str, file_count: int
) -> DataFrame:
    """Write valid lines sorted by pickup, dropoff and `line_id` to files whose names sort in the same order.

    Overwrites existing output. Returns the lines with their 1-based `replay_no` and their `pickup_day`.
    """
    sort_cols = ("pickup_ts", "dropoff_ts", "line_id")
    valid_lines = materialize(parse_valid_trips(lines).select(*sort_cols, "line_text"))
    sorted_lines = sort_with_row_number(
        valid_lines, sort_cols, "replay_no", min(file_count, MAX_ORDERED_FILES)
    )
    write_lines(sorted_lines, output_dir)
    return sorted_lines.select(
        "replay_no",
        "line_id",
        calendar_day("pickup_ts").alias("pickup_day"),
        "line_text",
    )


def export_trip_lines(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export archived trips in the report job's text input format and return the exported lines."""
    return export_trips(
        read_table(spark, sf_dir, "trips"),
        output_dir or create_scratch_folder(spark, "export"),
    )


def sort_lines_for_replay(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the landed lines in ascending pickup order, so a streaming replay drops none as late data."""
    lines = read_landed_lines(spark, sf_dir)
    output_dir = output_dir or create_scratch_folder(spark, "sorted")
    return write_in_pickup_order(
        lines, output_dir, estimate_partition_count(spark, sf_dir, "trip_lines")
    )
