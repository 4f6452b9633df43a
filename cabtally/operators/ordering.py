"""Running aggregates over ordered groups that are too large for a single task.

A window function sorts each group in one task. These operators instead range-partition the rows into blocks of similar
size, aggregate each block, and join back the aggregate of the preceding blocks. That carry-over table has at most one
row per block, so it is bounded by the number of partitions and can be broadcast.

Spark reads the input twice, first to sample the range boundaries, so materialize expensive input beforehand.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabtally.functions.times import MINUTE
from cabtally.sources.scratch import materialize, checkpoint_partitions

# For time-ordered rows that are pre-aggregated per timestamp, time slices of this length serve as the blocks.
# The row count of a slice is then bounded by the meters' timestamp resolution, regardless of vendor skew.
TIME_SLICE = 5 * MINUTE


def group_window(*keys: Column | str) -> WindowSpec:
    """Return a window spec for many small groups. The hash comes first, as a selective leading key sorts fastest."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window spec covering all rows before the current row in its group."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum of `value_col` over the group's preceding rows (null for the first row).

    `order` must be unique within a group. If `keys` is empty, all rows form one group.
    """
    running = _with_running_aggregate(df, keys, order, value_col, F.max)
    return running.select(
        *df.columns, F.greatest("_within", "_carried").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the group's preceding rows (0 for the first row).

    Ties in `order` are broken arbitrarily. If `keys` is empty, all rows form one group.
    """
    running = _with_running_aggregate(df, keys, order, value_col, F.sum)
    return running.select(
        *df.columns,
        (F.zeroifnull("_within") + F.zeroifnull("_carried")).alias(output_col)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add aggregates over the preceding rows in the same block (`_within`) and over preceding blocks (`_carried`)."""
    blocks = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    join_key = F.struct(*keys, "_block")
    carry_over = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias(value_col))
        .select(
            join_key.alias("_segment"),
            agg_func(value_col)
            .over(preceding_rows_window(keys, ["_block"]))
            .alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    local_agg = agg_func(value_col).over(
        preceding_rows_window([*keys, "_block"], order)
    )
    return blocks.withColumns({"_within": local_agg, "_segment": join_key}).join(
        F.broadcast(carry_over), "_segment", "left"
    )


def sort_with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, num_partitions: int
) -> DataFrame:
    """Range-partition and sort by `order`, which must be unique, adding a global 1-based row number as `output_col`."""
    sorted_df = checkpoint_partitions(
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(preceding_rows_window([], ["_block"])), F.lit(0)
    )
    offsets = (
        sorted_df.groupBy("_block")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_block", (preceding_count + 1 - F.col("_first")).alias("_shift"))
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_block")
    return with_offsets.select(
        (F.col("_serial") + F.col("_shift")).alias(output_col), *df.columns
    )
