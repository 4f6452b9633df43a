"""Profile input files against the format and ordering that the jobs expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.line_format import parses_as, split_line
from cabtally.functions.times import HOUR, MILLISECOND, elapsed, whole, window_start
from cabtally.operators.ordering import with_preceding_max
from cabtally.operators.parsing import parse_lines, parse_valid_trips
from cabtally.schema import TRIP_FIELDS
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_landed_lines

PARSE_STATES = ("missing", "empty", "parsed", "malformed")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count missing, empty, parsed and malformed values per field position, and the files with malformed values.

    Lines in which every field parses are counted in bulk. Only the remaining lines are checked field by field.
    """
    irregular_text = F.expr(
        "IF(is_valid AND store_and_fwd_flag != '', NULL, line_text)"
    )
    state_counts = [
        F.expr(f"sum(lines) FILTER (WHERE state = '{state}') AS {state}_count")
        for state in PARSE_STATES
    ]
    field_stats = (
        parse_lines(lines)
        .groupBy("file_name", irregular_text.alias("odd_text"))
        .agg(F.count("*").alias("lines"))
        .select("file_name", "lines", split_line("odd_text").alias("fields"))
        .select(
            "*",
            F.posexplode(F.lit(list(TRIP_FIELDS.values()))).alias(
                "field_position", "kind"
            ),
        )
        .withColumn("state", _parse_state())
        .groupBy("field_position", "state", "file_name")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("field_position")
        .agg(*state_counts, F.expr("count_if(state = 'malformed') AS malformed_files"))
    )
    field_names = lines.sparkSession.tvf.posexplode(F.lit(list(TRIP_FIELDS))).toDF(
        "field_position", "field_name"
    )
    return field_names.join(field_stats, "field_position", "left").fillna(0)


def _parse_state() -> Column:
    raw_value = F.get("fields", F.col("field_position"))
    return (
        F.when(F.isnull("fields"), "parsed")
        .when(F.isnull(raw_value), "missing")
        .when(raw_value == "", "empty")
        .when(parses_as(raw_value, F.col("kind")), "parsed")
        .otherwise("malformed")
    )


def audit_pickup_order(lines: DataFrame) -> DataFrame:
    """Count, per file, the valid lines with out-of-order pickups and those that arrive after their window closes."""
    pickups = materialize(
        parse_valid_trips(lines).select("file_name", "line_id", "pickup_ts")
    )
    lag = elapsed("pickup_ts", "mark")

    def count_late_rows(hours: int) -> Column:
        return F.count_if(window_start("mark", hours * HOUR) > F.col("pickup_ts"))

    return (
        with_preceding_max(pickups, ["file_name"], ["line_id"], "pickup_ts", "mark")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(lag > 0).alias("behind_count"),
            whole(F.greatest(F.max(lag), F.lit(0)), MILLISECOND).alias(
                "max_lag_millis"
            ),
            count_late_rows(1).alias("past_hour_count"),
            count_late_rows(3).alias("past_three_hour_count"),
        )
    )


def line_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the 18 field positions of the landed lines to identify upstream formatting errors."""
    return profile_fields(read_landed_lines(spark, sf_dir))


def pickup_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each landed file is sorted by pickup time, as a stream with no watermark delay assumes."""
    return audit_pickup_order(read_landed_lines(spark, sf_dir))
