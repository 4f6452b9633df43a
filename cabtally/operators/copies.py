"""Trip deduplication.

Trips have no primary key. Rows are duplicates if all 18 fields are equal, where null equals null, NaN
equals NaN and -0.0 equals 0.0. This matches how Spark compares grouping keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.amounts import is_negative_zero
from cabtally.functions.times import HOUR, window_start
from cabtally.operators.joins import Lookup
from cabtally.schema import TRIP_FIELDS, get_fields_by_type


def deduplicate_keep_first(
    df: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns and fields of each trip's first row, plus aggregates over all of its rows.

    Duplicates are combined map-side, so a trip that was resent a billion times shuffles only one row per task.
    """
    # Grouping normalizes -0.0 to 0.0, so store a bit per float column alongside the sort key to restore the sign.
    sign_bits = {
        name: 1 << index for index, name in enumerate(get_fields_by_type("float"))
    }
    zero_signs = sum(
        F.when(is_negative_zero(name), bit).otherwise(0)
        for name, bit in sign_bits.items()
    )
    restored_floats = {
        name: F.when(
            F.col("first.zero_signs").bitwiseAND(bit) != 0, -F.abs(name)
        ).otherwise(F.col(name))
        for name, bit in sign_bits.items()
    }
    # Put a hash first in the grouping key so that the aggregation's sort rarely has to compare the other 18 columns.
    return (
        df.withColumn("zero_signs", zero_signs)
        .groupBy(F.xxhash64(*TRIP_FIELDS), *TRIP_FIELDS)
        .agg(
            F.min(F.struct(*order_by, "zero_signs")).alias("first"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumns(restored_floats)
        .select(*[f"first.{name}" for name in order_by], *TRIP_FIELDS, *aggregates)
    )


def find_new_trips(
    incoming_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first occurrence of each incoming trip that is not in `existing_df`, which may be far larger.

    A single aggregation both deduplicates the trips and checks whether each one already exists.
    """
    candidates = _filter_duplicate_candidates(
        existing_df.select(*TRIP_FIELDS), incoming_df
    ).withColumn("is_held", F.lit(True))
    combined_df = incoming_df.withColumn("is_held", F.lit(False)).unionByName(
        candidates, allowMissingColumns=True
    )
    return (
        deduplicate_keep_first(combined_df, order_by, is_held=F.bool_or("is_held"))
        .where("NOT is_held")
        .drop("is_held")
    )


def _filter_duplicate_candidates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Prefilter `existing_df` without shuffling it, using the most selective incoming key that can be broadcast."""
    ride_key = F.xxhash64("vendor_id", "pickup_ts", "dropoff_ts")
    vendor_hour_key = F.xxhash64("vendor_id", window_start("pickup_ts", HOUR))
    for join_key in (ride_key, vendor_hour_key):
        incoming_keys = Lookup.of(
            incoming_df.select(join_key.alias("trait")).distinct()
        )
        if incoming_keys.is_small:
            return incoming_keys.join_to(
                existing_df.withColumn("trait", join_key), ["trait"], "semi"
            ).drop("trait")
    return existing_df
