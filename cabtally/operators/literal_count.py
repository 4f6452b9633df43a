"""The literal interpretation of the long-trip rule, for compatibility with previously published reports.

It differs from the documented rule in two ways. First, a time span is taken modulo one hour before it is compared
with the threshold, so 65 minutes is not long but 80 is. Second, each window keeps a running count that restarts
at the next trip whenever the span of the trips counted so far is not long.

The result depends on trip order, so it requires a fold rather than an aggregate. Trips are range-partitioned evenly,
regardless of window size, then sorted and folded within each partition by `literal_blocks`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, to_micros, trip_duration_micros
from cabtally.operators.literal_blocks import STATE, chain, summarise
from cabtally.operators.windows import assign_windows
from cabtally.rules import LONG_TRIP_RULE, LongTripRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize


def is_literally_long(
    span_micros: Column, rule: LongTripRule = LONG_TRIP_RULE
) -> Column:
    """Check whether a span is positive and, modulo one hour, meets the threshold."""
    return (span_micros > 0) & (span_micros % to_micros(HOUR) >= rule.min_micros)


def single_trip_states(
    trips: DataFrame, rule: LongTripRule, *extra_cols: Column | str
) -> DataFrame:
    """Map each trip with a vendor and both timestamps to an initial fold state: its span and a total of 1 or 0."""
    return assign_windows(trips, rule.window).select(
        *VENDOR_WINDOW_KEY,
        is_literally_long(trip_duration_micros(), rule).cast("bigint").alias("total"),
        F.col("pickup_ts").alias("first_pickup_ts"),
        F.col("dropoff_ts").alias("last_dropoff_ts"),
        *extra_cols,
    )


def literal_totals(trips: DataFrame, rule: LongTripRule = LONG_TRIP_RULE) -> DataFrame:
    """Compute totals per vendor and window by folding trips in order of pickup, then dropoff."""
    return fold_states(materialize(single_trip_states(trips, rule)), rule)


def fold_states(
    states: DataFrame,
    rule: LongTripRule,
    keys: Sequence[str] = VENDOR_WINDOW_KEY,
    order: Sequence[str] = (),
) -> DataFrame:
    """Fold single-trip states per window (identified by `keys`), sorted by the `order` columns, pickup and dropoff.

    `states` is read more than once, so materialize it first. A window's first state may come from an earlier fold.
    """
    time_cols = F.unix_micros("first_pickup_ts").alias("start"), F.unix_micros(
        "last_dropoff_ts"
    ).alias("finish")
    trip_states = states.select(*keys, *order, *time_cols, "total")
    order = [*order, "start", "finish"]

    # A short trip can only reset a count that the next long trip would restart anyway, so keep only the last one.
    last_short_trips = (
        trip_states.where("total = 0")
        .groupBy(*keys)
        .agg(F.max(F.struct(*order, "total")).alias("last"))
    )
    pruned_states = trip_states.where("total > 0").unionByName(
        last_short_trips.select(*keys, "last.*")
    )

    # Sort by hash first: Spark sorts fastest when the first key resolves the comparison. The input partition ID breaks
    # ties, so even duplicates of one trip can be spread across range partitions.
    window_keys = [F.xxhash64(*keys), *keys]
    schema = trip_states.select(*keys, *STATE).schema.toNullable().toDDL()
    fold_kwargs = {"keys": list(keys), "min_micros": rule.min_micros}
    return (
        pruned_states.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*window_keys, *order, "origin")
        .sortWithinPartitions(*window_keys, *order)
        .select(*keys, *STATE, F.monotonically_increasing_id().alias("serial"))
        .mapInArrow(
            partial(summarise, **fold_kwargs), f"{schema}, serial bigint, turns binary"
        )
        .repartition(*keys)
        .sortWithinPartitions(*window_keys, "serial")
        .mapInArrow(partial(chain, **fold_kwargs), schema)
        .select(
            *keys,
            "total",
            F.timestamp_micros("start").alias("first_pickup_ts"),
            F.timestamp_micros("finish").alias("last_dropoff_ts"),
        )
    )
