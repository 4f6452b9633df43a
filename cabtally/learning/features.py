"""Features shared by several models. All of them handle null inputs and unseen categories."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtally.functions.times import (
    MINUTE,
    hour_of_day,
    iso_weekday,
    to_micros,
    utc_midnight,
    trip_duration_micros,
)

# Train/test split date: models train on earlier pickups and score pickups on or after it.
DEFAULT_CUTOFF = date(2024, 11, 4)

RATE_CODES = (1, 2, 3, 4, 5, 6)
ZONE_KINDS = ("airport", "airfield", "venue", "core", "outer")
AXES = ("east_miles", "north_miles")
TIME_SLOTS = 48


def is_before(cutoff: date) -> Column:
    """Check whether a trip was picked up before a UTC date; null if `pickup_ts` is null."""
    return F.col("pickup_ts") < utc_midnight(cutoff)


def trip_duration_minutes() -> Column:
    """Return a trip's duration in fractional minutes."""
    return trip_duration_micros() / to_micros(MINUTE)


def time_slot(instant: Column | str = "pickup_ts") -> Column:
    """Encode the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return hour_of_day(instant) + F.when(iso_weekday(instant) > 5, 24).otherwise(0)


def category_index(col_name: str, categories: tuple[int | str, ...]) -> Column:
    """Return the 1-based index of a column's value in `categories`; 0 for null or unseen values."""
    return F.zeroifnull(
        F.array_position(F.lit(list(categories)), F.col(col_name))
    ).cast("int")


def straight_line_miles() -> Column:
    """Return the distance between the centres of `pickup_zone` and `dropoff_zone`; null unless both have coordinates."""
    east, north = (
        F.col(f"pickup_zone.{axis}") - F.col(f"dropoff_zone.{axis}") for axis in AXES
    )
    return _finite_or_null(F.hypot(east, north))


def miles_from_centre() -> Column:
    """Return the distance from `pickup_zone` to the city centre; null if the zone has no coordinates."""
    return _finite_or_null(F.hypot(*[F.col(f"pickup_zone.{axis}") for axis in AXES]))


def _finite_or_null(distance: Column) -> Column:
    return F.when(distance < float("inf"), distance)
