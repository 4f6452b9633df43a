"""The Parquet writer shared by all batch jobs."""

from pyspark.sql import DataFrame

from cabtally.session import PARQUET_SETTINGS, overridden
from cabtally.sources import files


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> None:
    """Write a Parquet table with a `_SUCCESS` marker, regardless of the session defaults.

    Overwrite mode replaces the entire table, or only the partitions present in `df` if `keep_other_partitions` is set.
    """
    if mode == "overwrite":
        files.require_replaceable(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    with overridden(df.sparkSession, PARQUET_SETTINGS):
        writer.parquet(path, mode=mode, partitionBy=partition_by)
