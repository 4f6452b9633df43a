"""Partial aggregates for the report job, computed in a single pass over the input lines.

Parsing dominates the job's cost, and three outputs depend on it. Instead of caching the parsed trips for each
output, a single aggregation reduces the lines to one row per vendor and window and one row per distinct invalid
line. Partial aggregates from separate inputs can be combined with a plain union.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.times import window_start
from cabtally.operators.parsing import parse_lines
from cabtally.operators.windows import (
    METRIC_COLUMNS,
    merged_metric_aggregates,
    single_trip_metrics,
)
from cabtally.rules import ReportRule
from cabtally.schema import REPORT_FIELDS, TRIP_FIELDS, VENDOR_WINDOW_KEY

REPORT_INPUT_SCHEMA = ", ".join(
    [*(f"{name} {TRIP_FIELDS[name]}" for name in REPORT_FIELDS), "line_text string"]
)

# Duplicates of an invalid line are re-expanded in chunks of this size, so they can be spread across tasks.
COPIES_PER_RUN = 10_000

_PARTIAL_AGGREGATE_TYPE = (
    "struct<total:bigint,first_pickup_ts:timestamp,last_dropoff_ts:timestamp>"
)


def parse_report_input(
    lines_df: DataFrame, zone: str, *passthrough_cols: str
) -> DataFrame:
    """Parse and validate all 18 fields, keeping the report fields for valid lines and `line_text` for invalid ones."""
    field_exprs = [f"IF(is_valid, {name}, NULL) AS {name}" for name in REPORT_FIELDS]
    return parse_lines(lines_df, zone).selectExpr(
        *field_exprs, "IF(is_valid, NULL, line_text) AS line_text", *passthrough_cols
    )


def build_partial_aggregate_schema(rules: Sequence[ReportRule]) -> str:
    """Return the output schema of `compute_partial_aggregates` as a DDL string."""
    rule_fields = ", ".join(f"{rule.name} {_PARTIAL_AGGREGATE_TYPE}" for rule in rules)
    return f"vendor_id int, line_text string, line_count bigint, {rule_fields}"


def compute_partial_aggregates(
    parsed_df: DataFrame, rules: Sequence[ReportRule]
) -> DataFrame:
    """Aggregate `parse_report_input` rows by vendor, invalid line and every rule's window, with one struct per rule."""
    window_cols = [window_start("pickup_ts", rule.window) for rule in rules]
    return (
        parsed_df.groupBy("vendor_id", "line_text", *window_cols)
        .agg(
            F.count("*").alias("line_count"),
            *[_build_partial_aggregate(rule).alias(rule.name) for rule in rules],
        )
        .select("vendor_id", "line_text", "line_count", *[rule.name for rule in rules])
    )


def _build_partial_aggregate(rule: ReportRule) -> Column:
    contribution, pickup, dropoff = single_trip_metrics(rule)
    aggregates = F.sum(contribution), F.min(pickup), F.max(dropoff)
    return F.struct(
        *[
            aggregate.alias(name)
            for aggregate, name in zip(aggregates, METRIC_COLUMNS, strict=True)
        ]
    )


def merge_partial_aggregates(tallies: DataFrame, rule: ReportRule) -> DataFrame:
    """Merge one rule's partial aggregates into totals per vendor and window."""
    return (
        tallies.select("vendor_id", f"{rule.name}.*")
        .where("total IS NOT NULL")
        .withColumn("window_start", window_start("first_pickup_ts", rule.window))
        .groupBy(*VENDOR_WINDOW_KEY)
        .agg(*merged_metric_aggregates())
    )


def compacted(tallies: DataFrame, rules: Sequence[ReportRule]) -> DataFrame:
    """Compact partial aggregates to one row per rule, vendor and window, keeping totals and dropping invalid lines."""
    rule_dfs = [
        merge_partial_aggregates(tallies, rule).select(
            "vendor_id", F.struct(*METRIC_COLUMNS).alias(rule.name)
        )
        for rule in rules
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rule_dfs)


def extract_invalid_lines(tallies: DataFrame) -> DataFrame:
    """Return the `line_text` of each invalid line, with one row per occurrence in the input."""
    chunk_offsets = F.sequence(F.lit(0), F.col("line_count") - 1, F.lit(COPIES_PER_RUN))
    chunk_size = F.least(
        F.col("line_count") - F.col("run_start"), F.lit(COPIES_PER_RUN)
    )
    return (
        tallies.where("line_text IS NOT NULL")
        .select("line_text", "line_count", F.explode(chunk_offsets).alias("run_start"))
        .hint("rebalance", "line_text", "run_start")
        .select("line_text", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select("line_text")
    )
