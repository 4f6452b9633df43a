"""Parse text lines into typed trips, entirely in generated JVM code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtally.functions.evaluation import evaluate_once
from cabtally.functions.line_format import (
    FIELD_COUNT,
    LINE_PATTERN,
    cast_field,
    parses_as,
    split_line,
)
from cabtally.schema import TRIP_FIELDS, get_fields_by_type

# Rejection reason by field type. The flag accepts any string, so it never fails to parse.
PARSE_ERROR_REASONS = {
    "int": "bad_integer",
    "timestamp": "bad_timestamp",
    "float": "bad_float",
}


class InvalidLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a trip."""


def parse_lines(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse `line_text`, adding `is_valid` and the 18 typed fields. Field values are undefined for invalid lines.

    One regex validates the format of the whole line. After that only integer and timestamp casts can fail, so a
    query that reads no float columns still validates them all without casting any.
    """
    fallible_fields = get_fields_by_type("int", "timestamp")
    fields = F.when(F.col("line_text").rlike(LINE_PATTERN), split_line("line_text"))
    return (
        lines.select("*", evaluate_once({"fields": fields}))
        .select(
            "*",
            evaluate_once(
                {name: cast_field(name, time_zone) for name in fallible_fields}
            ),
        )
        .withColumns(
            {name: cast_field(name) for name in get_fields_by_type("float", "string")}
        )
        .withColumn(
            "is_valid",
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fallible_fields)),
        )
        .select(*lines.columns, "is_valid", *TRIP_FIELDS)
    )


def parse_valid_trips(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the valid lines with their 18 typed fields."""
    return parse_lines(lines, time_zone).where("is_valid").drop("is_valid")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their `field_count`, first `bad_field` and rejection `reason`."""
    field_names = F.lit(list(TRIP_FIELDS))
    field_types = F.lit(list(TRIP_FIELDS.values()))
    valid_flags = F.transform(
        field_types,
        lambda field_type, index: parses_as(F.get("fields", index), field_type),
    )
    has_all_fields = F.col("field_count") >= FIELD_COUNT
    bad_field_index = F.col("at_fault")
    reason = (
        F.when(~has_all_fields, "too_few_fields")
        .when(F.get("fields", bad_field_index) == "", "empty_field")
        .otherwise(
            F.get(
                F.lit(
                    [
                        PARSE_ERROR_REASONS.get(field_type)
                        for field_type in TRIP_FIELDS.values()
                    ]
                ),
                bad_field_index,
            )
        )
    )
    # Invalid lines are usually sparse across partitions. Rebalance to avoid writing many small quarantine files.
    return (
        parse_lines(lines)
        .where("NOT is_valid")
        .hint("rebalance")
        .withColumns(
            {
                "fields": split_line("line_text"),
                "field_count": F.regexp_count("line_text", F.lit(",")) + 1,
            }
        )
        .withColumn(
            "at_fault",
            F.when(
                has_all_fields, F.array_position(valid_flags, False).cast("int") - 1
            ),
        )
        .select(
            *lines.columns,
            "field_count",
            F.get(field_names, bad_field_index).alias("bad_field"),
            reason.alias("reason"),
        )
    )


def require_valid(lines: DataFrame) -> None:
    """Raise `InvalidLineError` with details of one invalid line, if there are any."""
    invalid_row = find_invalid_lines(lines).first()
    if invalid_row is not None:
        field_suffix = f" in {invalid_row.bad_field}" if invalid_row.bad_field else ""
        raise InvalidLineError(
            f"{invalid_row.reason}{field_suffix}: {invalid_row.line_text!r}"
        )
