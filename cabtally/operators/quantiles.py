"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute each group's `row_count` and exact percentiles using the nearest-rank method.

    Results are not interpolated; the 50th percentile is the lower of two middle values. Rows are counted per value
    before the shuffle, so cost scales with a group's distinct values rather than its rows. This suits discrete
    values, such as whole seconds. `extra_aggs` can reference `value_col` and its count, `occurrences`.
    """
    # Put the group hash first: Spark sorts fastest when the first key resolves the comparison.
    group_cols = ["_hash", *keys]
    by_value = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("_hash", F.xxhash64(*keys))
        .withColumns(
            {
                "_through": F.sum("occurrences").over(running_window),
                "_all": F.sum("occurrences").over(full_window),
            }
        )
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("_through") * 100 >= F.col("_all") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        histogram.groupBy(*group_cols)
        .agg(F.sum("occurrences").alias("row_count"), *percentile_aggs, *extra_aggs)
        .drop("_hash")
    )
