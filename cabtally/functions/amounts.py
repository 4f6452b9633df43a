"""Exact arithmetic on fares and distances stored as 32-bit floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of this magnitude or greater are treated as meter errors.
IMPLAUSIBLE_AMOUNT_THRESHOLD = 1_000_000_000


def is_finite(name: str) -> Column:
    """Check that a float is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(name) < float("inf")


def is_negative_zero(name: str) -> Column:
    """Check whether a float is -0.0, which compares equal to 0.0 but has negative infinity as its reciprocal."""
    return F.pow(F.col(name), F.lit(-1)) == float("-inf")


def is_plausible(name: str) -> Column:
    """Check that a float's magnitude is below `IMPLAUSIBLE_AMOUNT_THRESHOLD`; null for null input."""
    return F.abs(name) < IMPLAUSIBLE_AMOUNT_THRESHOLD


def cents(name: str) -> Column:
    """Convert a float to integer hundredths, rounding half away from zero. Implausible values become null.

    A 32-bit float times 100 is exact as a double, so no decimal arithmetic is needed.
    """
    return F.when(
        is_plausible(name), F.expr(f"bigint(double({name}) * 100 + sign({name}) / 2)")
    )


def two_decimals(name: str) -> Column:
    """Format a plausible float with two decimal places, without scientific notation or negative zero."""
    return (cents(name).cast("decimal(12, 0)") * F.expr("0.01")).cast("string")
