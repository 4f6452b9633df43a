"""Per-message late data detection based on arrival order, without sorting the messages.

A window closes, for all vendors, on arrival of the first message whose pickup time is at or after the window's end
plus the allowed delay. Only that closing message is needed for each window: a trip is late if and only
if it arrives after the message that closed its window.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtally.functions.times import elapsed, to_micros, whole
from cabtally.operators.joins import Lookup

ZERO_DELAY = {"closing": timedelta(0)}


def arrival_number(major: Column, minor: Column) -> Column:
    """Pack two 64-bit integers into an order-preserving `arrival`. Unlike a struct, it aggregates without a sort."""
    return (
        major.cast("decimal(19, 0)") * Decimal(2**64) + minor.cast("decimal(19, 0)")
    ).alias("arrival")


def feed_arrival() -> Column:
    """Build a feed message's `arrival` sort key from `received_ts` and `message_id`."""
    return arrival_number(F.unix_micros("received_ts"), F.col("message_id"))


def window_closings(
    messages: DataFrame,
    window: timedelta,
    delays: Mapping[str, timedelta] = ZERO_DELAY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the arrival that closed each `window_start`, or null if it is still open, in one column per named delay.

    `messages` requires `window_start`, `pickup_ts` and `arrival`. Windows close independently for each value of `keys`.
    The only sort processes a single row per time window, regardless of the number of messages.
    """
    offsets = sorted({to_micros(delay % window) for delay in delays.values()} | {0})
    pickup_offset = elapsed("window_start", "pickup_ts")
    first_arrivals = messages.groupBy(*keys, "window_start").agg(
        *[
            F.min(F.when(pickup_offset >= offset, F.col("arrival"))).alias(
                f"from_{offset}"
            )
            for offset in offsets
        ]
    )
    newest_first = Window.partitionBy(*keys).orderBy(
        whole(F.unix_micros("window_start"), window).desc()
    )

    def get_closing_arrival(delay: timedelta) -> Column:
        # The deadline falls this many windows ahead. Every pickup in a later window is also past the deadline.
        windows_ahead = 1 + delay // window
        in_deadline_window = F.min(f"from_{to_micros(delay % window)}").over(
            newest_first.rangeBetween(-windows_ahead, -windows_ahead)
        )
        in_later_windows = F.min("from_0").over(
            newest_first.rangeBetween(Window.unboundedPreceding, -windows_ahead - 1)
        )
        return F.least(in_deadline_window, in_later_windows)

    return first_arrivals.select(
        *keys,
        "window_start",
        *[get_closing_arrival(delay).alias(name) for name, delay in delays.items()],
    )


def with_closings(
    messages: DataFrame,
    window: timedelta,
    delays: Mapping[str, timedelta] = ZERO_DELAY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each message to the `window_closings` columns for its window."""
    return Lookup.of(window_closings(messages, window, delays, keys)).join_to(
        messages, [*keys, "window_start"]
    )


def is_late(closing_col: str = "closing") -> Column:
    """Return whether a message arrived after its window closed, according to a `window_closings` column."""
    return F.coalesce(F.col("arrival") > F.col(closing_col), F.lit(False))
