"""Timestamp arithmetic that is independent of the session time zone.

Spark's calendar functions use the session time zone, and subtracting timestamps measures wall-clock time.
These helpers use epoch microseconds instead, so results are the same in every session.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WALL_CLOCK_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def whole(elapsed_micros: Column, unit: timedelta) -> Column:
    """Return the number of whole units in a duration, truncated toward zero."""
    return F.call_function("div", elapsed_micros, F.lit(to_micros(unit)))


def floor_to(epoch_micros: Column, step: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of `step`, including for times before 1970."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))


def window_start(instant: Column | str, duration: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window that contains a timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(instant), duration))


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed elapsed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def trip_duration_micros() -> Column:
    """Return a trip's duration in microseconds, negative if its dropoff precedes its pickup."""
    return elapsed("pickup_ts", "dropoff_ts")


def calendar_day(instant: Column | str, time_zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    local_ts = (
        instant if time_zone == "UTC" else F.from_utc_timestamp(instant, time_zone)
    )
    return F.date_from_unix_date(
        whole(floor_to(F.unix_micros(local_ts), DAY), DAY).cast("int")
    )


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return whole(F.pmod(F.unix_micros(instant), F.lit(to_micros(DAY))), HOUR).cast(
        "int"
    )


def iso_weekday(instant: Column | str) -> Column:
    """Return the ISO weekday of a timestamp in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(calendar_day(instant)) + 1


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_micros(F.lit(to_micros(day - date(1970, 1, 1))))


def explode_periods(day: Column | str, *grains: str) -> Column:
    """Explode a date into one (period_kind, period_start) row per requested grain: day, week or month."""
    starts = {
        "day": F.to_date(day),
        "week": F.date_sub(day, F.weekday(day)),
        "month": F.trunc(day, "month"),
    }
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(grain).alias("period_kind"),
                    starts[grain].alias("period_start"),
                )
                for grain in grains
            ]
        )
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    since_epoch = timestamp_ntz - F.expr(WALL_CLOCK_EPOCH)
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))
    )


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp in UTC with millisecond precision, such as 2024-10-07 00:05:00.250."""
    epoch_micros = F.unix_micros(instant)
    seconds = F.timestamp_add(
        "MICROSECOND", floor_to(epoch_micros, SECOND), F.expr(WALL_CLOCK_EPOCH)
    )
    millis = whole(F.pmod(epoch_micros, F.lit(to_micros(SECOND))), MILLISECOND)
    return F.concat(
        seconds.cast("string"), F.lit("."), F.lpad(millis.cast("string"), 3, "0")
    )
