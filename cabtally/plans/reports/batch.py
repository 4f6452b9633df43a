"""Batch airport and long-trip reports over typed trips."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from cabtally.operators.literal_count import literal_totals
from cabtally.operators.parsing import parse_valid_trips
from cabtally.operators.windows import to_report, window_totals
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE, AirportRule, LongTripRule
from cabtally.sources.tables import publish_table, read_landed_lines, read_table


class Reading(StrEnum):
    """How long trips are counted: by the documented rule, or with the quirks described in `operators.literal_count`."""

    DOCUMENTED = "documented"
    LITERAL = "literal"


def airport(trips: DataFrame, rule: AirportRule = AIRPORT_RULE) -> DataFrame:
    """Return the first pickup, last dropoff and passenger total of airport-rate group trips per vendor and window."""
    return to_report(window_totals(trips, rule), rule)


def long_trips(
    trips: DataFrame,
    rule: LongTripRule = LONG_TRIP_RULE,
    reading: Reading = Reading.DOCUMENTED,
    zone: str = "UTC",
) -> DataFrame:
    """Return vendor windows that meet the long-trip threshold. `zone` affects the reported date, not window bounds."""
    compute_totals = (
        literal_totals if Reading(reading) is Reading.LITERAL else window_totals
    )
    return to_report(compute_totals(trips, rule), rule, zone)


def airport_report(
    spark: SparkSession,
    sf_dir: str,
    rule: AirportRule = AIRPORT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Write and return the archive's airport report, overwriting existing output."""
    return publish_table(airport(read_table(spark, sf_dir, "trips"), rule), output)


def long_trip_report(
    spark: SparkSession,
    sf_dir: str,
    rule: LongTripRule = LONG_TRIP_RULE,
    output: str | None = None,
) -> DataFrame:
    """Write and return the archive's long-trip report in documented mode, overwriting existing output."""
    return publish_table(long_trips(read_table(spark, sf_dir, "trips"), rule), output)


def long_trip_report_literal(
    spark: SparkSession,
    sf_dir: str,
    rule: LongTripRule = LONG_TRIP_RULE,
    output: str | None = None,
) -> DataFrame:
    """Write and return the archive's long-trip report in literal mode, overwriting existing output."""
    return publish_table(
        long_trips(read_table(spark, sf_dir, "trips"), rule, Reading.LITERAL), output
    )


def long_trip_report_local_zone(
    spark: SparkSession, sf_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build the long-trip report from lines with local timestamps. Durations account for DST transitions."""
    return long_trips(
        parse_valid_trips(read_landed_lines(spark, sf_dir), zone), zone=zone
    )
