"""Read and publish Parquet tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from cabtally.schema import TABLE_SCHEMAS, parse_column_types
from cabtally.sources import files
from cabtally.sources.parquet import write_parquet
from cabtally.sources.scratch import create_scratch_folder

# Compressed bytes per partition. Smaller partitions are not worth the task overhead; larger ones strain executor memory.
MIN_PARTITION_BYTES = 512 * 1024
MAX_PARTITION_BYTES = 64 * 1024 * 1024

# A table up to this size is often a single row group, which Spark reads in one task.
UNSPLIT_TABLE_BYTES = 8 * 1024 * 1024


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in parse_column_types(schema).items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def estimate_partition_count(
    spark: SparkSession, data_dir: str, table_name: str
) -> int:
    """Estimate a partition count for an input table: one per core, subject to the partition size limits."""
    table_bytes = files.get_total_bytes(spark, get_table_path(data_dir, table_name))
    max_count, min_count = (
        math.ceil(table_bytes / limit)
        for limit in (MIN_PARTITION_BYTES, MAX_PARTITION_BYTES)
    )
    return max(1, min_count, min(spark.sparkContext.defaultParallelism, max_count))


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trip_lines`. Parsing is expensive enough to justify repartitioning a table that Spark would not split."""
    lines = read_table(spark, data_dir, "trip_lines")
    if (
        2 * MIN_PARTITION_BYTES
        < files.get_total_bytes(spark, get_table_path(data_dir, "trip_lines"))
        < UNSPLIT_TABLE_BYTES
    ):
        return lines.repartition(
            estimate_partition_count(spark, data_dir, "trip_lines"), "line_id"
        )
    return lines


def publish_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a table, overwriting any existing output, and read it back. `path` defaults to a scratch folder."""
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'result')}/rows"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
