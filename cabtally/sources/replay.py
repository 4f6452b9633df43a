"""Replay landed tables as input files so that file-based jobs can reprocess historical data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.sources.parquet import write_parquet
from cabtally.sources.scratch import create_scratch_folder
from cabtally.sources.tables import read_table
from cabtally.sources.text import write_lines

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` on a timestamp or integer column into consecutive ranges of similar size, with nulls in the first.

    Each row is in exactly one split. The filters are simple comparisons, so scans skip the row groups of other splits.
    """
    split_col = F.col(column)
    data_type = df.schema[column].dataType
    fractions = [i / num_splits for i in range(num_splits)]
    quantiles = (
        df.agg(F.percentile_approx(split_col.cast("bigint"), fractions, 100)).first()[0]
        or []
    )
    splits, remaining = [], df
    for quantile in sorted(set(quantiles[1:])):
        bound = F.lit(quantile).cast(data_type)
        splits.append(remaining.where(split_col.isNull() | (split_col < bound)))
        remaining = df.where(split_col >= bound)
    return [*splits, remaining]


def deliver_feed(messages: DataFrame, inbox: str) -> None:
    """Append messages to `inbox` as Parquet files."""
    write_parquet(messages, inbox, "append")


def deliver_lines(lines: DataFrame, inbox: str) -> None:
    """Append lines to `inbox` as text files that round-trip exactly."""
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    write_lines(lines.select(_escape_leading_bom(is_first_line)), inbox, mode="append")


def write_landed_files(lines: DataFrame, inbox: str) -> None:
    """Recreate the source files of landed lines in `inbox`. Preserving line order requires one writer per file.

    A source file name may not be a valid path, so each file goes in `landed=DIGEST`, using the SHA-1 of its name.
    """
    line_number = F.row_number().over(Window.partitionBy("landed").orderBy("line_id"))
    ordered = lines.withColumn("landed", F.sha1("file_name")).select(
        "landed", _escape_leading_bom(line_number == 1)
    )
    ordered.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "landed"
    ).text(inbox)


def restore_file_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each `file_name` path written by `write_landed_files` back to the original file name in `lines`."""
    name_lookup = Lookup.of(
        lines.select("file_name").distinct().withColumn("landed", F.sha1("file_name"))
    )
    with_digest = df.withColumn(
        "landed", F.regexp_extract("file_name", r"^landed=(\w+)", 1)
    ).drop("file_name")
    return name_lookup.join_to(with_digest, ["landed"]).select(*df.columns)


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a byte-order mark (BOM) at the start of a file, since text readers strip the first one."""
    prefix = F.when(
        is_first_line & F.startswith("line_text", F.lit(BYTE_ORDER_MARK)),
        BYTE_ORDER_MARK,
    ).otherwise("")
    return F.concat(prefix, "line_text").alias("line_text")


def stage_lines_as_files(spark: SparkSession, data_dir: str) -> str:
    """Write the `trip_lines` table from `data_dir` as text files in a scratch folder and return its path."""
    inbox = create_scratch_folder(spark, "lines")
    deliver_lines(read_table(spark, data_dir, "trip_lines"), inbox)
    return inbox
