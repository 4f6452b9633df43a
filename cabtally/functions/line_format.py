"""Parsing and formatting for input trip lines and output report lines.

A trip line is split on every comma, with no quote handling. Spark's CSV reader cannot enforce this format:
it converts empty fields to nulls and does not validate pruned columns. Casts alone are also too lenient,
so a field must both match its type's regex and cast successfully.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from cabtally.functions.amounts import two_decimals
from cabtally.functions.times import ntz_to_utc, utc_text
from cabtally.schema import TRIP_FIELDS

FIELD_COUNT = len(TRIP_FIELDS)
FIELD_POSITIONS = {name: position for position, name in enumerate(TRIP_FIELDS)}

# Regex for each field type. Quantifiers are possessive so that long malformed input fails in linear time.
TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "timestamp": r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d{1,9})?",
    "float": r"\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[fFdD]?|NaN|Infinity)\s*+",
    "string": r"[^,]*+",
}

# Stricter patterns that match nearly all lines. Trying them first saves about half of the matching time.
FAST_PATH_PATTERNS = {
    "int": r"\d+",
    "timestamp": r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d\d\d)?",
    "float": r"(?:\d*\.)?\d+",
    "string": r"[^,]",
}

_USUAL_LINE, _ANY_LINE = (
    ",".join(patterns[dtype] for dtype in TRIP_FIELDS.values())
    for patterns in (FAST_PATH_PATTERNS, TYPE_PATTERNS)
)
LINE_PATTERN = rf"\A(?:{_USUAL_LINE}\z|{_ANY_LINE}(?:,|\z))"


def split_line(line: Column | str) -> Column:
    """Split a line into an array of fields. Any text after the last trip field stays in one element."""
    return F.split(line, ",", FIELD_COUNT + 1)


def field_text(name: str) -> Column:
    """Return a trip field's raw text from the array column `fields`; null if the line has too few fields."""
    return F.get("fields", FIELD_POSITIONS[name])


def cast_text(text: Column, dtype: str, time_zone: str = "UTC") -> Column:
    """Cast text to `dtype`, assuming it already matches that type's pattern.

    Returns null on 32-bit integer overflow or an invalid date or time. Timestamps are read as local times in
    `time_zone` and truncated to milliseconds. In a DST overlap the earlier instant is used; in a gap the time
    shifts forward.
    """
    if dtype != "timestamp":
        return text.try_cast(dtype)
    parsed_as_utc = F.timestamp_millis(
        F.unix_millis(ntz_to_utc(text.try_cast("timestamp_ntz")))
    )
    return (
        parsed_as_utc
        if time_zone == "UTC"
        else F.to_utc_timestamp(parsed_as_utc, time_zone)
    )


def parse_text(text: Column, dtype: str) -> Column:
    """Validate text and cast it to `dtype`; null if it is malformed."""
    return F.when(text.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z"), cast_text(text, dtype))


def parses_as(text: Column, dtype: Column) -> Column:
    """Check whether text parses as the type given per row by the `dtype` column."""
    return F.coalesce(
        *[
            F.when(dtype == name, parse_text(text, name).isNotNull())
            for name in TYPE_PATTERNS
        ]
    )


def cast_field(name: str, time_zone: str = "UTC") -> Column:
    """Cast a trip field from the array column `fields`, assuming the line matches `LINE_PATTERN`."""
    return cast_text(field_text(name), TRIP_FIELDS[name], time_zone)


def parse_field(name: str) -> Column:
    """Validate and cast a single trip field from the array column `fields`; null if it is missing or malformed."""
    return parse_text(field_text(name), TRIP_FIELDS[name])


def format_trip_line() -> Column:
    """Format a typed trip as a line, with timestamps truncated to milliseconds and floats rounded to two decimals."""
    formatters = {
        "int": F.col,
        "string": F.col,
        "timestamp": utc_text,
        "float": two_decimals,
    }
    return F.concat_ws(
        ",", *[formatters[dtype](name) for name, dtype in TRIP_FIELDS.items()]
    )


def report_line(schema: StructType) -> Column:
    """Format a report row as `(a,b,...)`. Fractional seconds drop trailing zeros but keep at least one digit."""
    values = [
        (
            F.regexp_replace(utc_text(field.name), "0{1,2}$", "")
            if field.dataType == TimestampType()
            else field.name
        )
        for field in schema
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))
