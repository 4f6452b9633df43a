"""Read and write headerless text files: trip lines and report files."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.lateness import arrival_number
from cabtally.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory, into a `line_text` column.

    A byte-order mark at the start of a file is stripped from its first line.
    """
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding the relative `file_name` and an `arrival` that increases within each file.

    Files are still split across tasks: lines are ordered by split offset, then by position within the split.
    """
    base_uri_pattern = rf"^[^:]*:(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, path)}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", base_uri_pattern, "")
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        arrival_number(
            F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
        ),
        F.col("value").alias("line_text"),
    )


def write_lines(lines: DataFrame, output_dir: str, mode: str = "overwrite") -> None:
    """Write `line_text` as one text file per partition, named in partition order. Overwrites by default."""
    if mode == "overwrite":
        files.require_replaceable(lines.sparkSession, output_dir)
    lines.select("line_text").write.mode(mode).option("maxRecordsPerFile", 0).text(
        output_dir
    )


def write_file_per_key(lines: DataFrame, keys: DataFrame, output_dir: str) -> None:
    """Overwrite `output_dir` with one partition directory per row of `keys`, each with one file of its `line_text`.

    Lines must not contain tabs or quotes. The CSV writer is used because it creates a file for a null line
    without writing to it, so a key with no lines still gets an empty file.
    """
    files.require_replaceable(lines.sparkSession, output_dir)
    per_key = keys.unionByName(lines, allowMissingColumns=True).repartition(
        *keys.columns
    )
    writer = per_key.write.options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    ).partitionBy(*keys.columns)
    writer.csv(output_dir, mode="overwrite", sep="\t")


def write_report_file(
    lines: DataFrame, output_dir: str, file_name: str, single_file: bool = True
) -> None:
    """Write a report's `line_text`, overwriting the previous output even if the report is empty.

    A report has one line per vendor and window regardless of trip volume. It is computed and formatted in
    parallel, and only the formatted lines go through a single write task. If the report is too large for one
    task, `single_file=False` writes a directory of part files under the same name.
    """
    spark = lines.sparkSession
    if not single_file:
        write_lines(lines, f"{output_dir}/{file_name}")
        return
    with files.staging_folder(spark, output_dir) as staging_dir:
        write_lines(lines.repartition(1), staging_dir)
        (part_file,) = (
            name
            for name in files.list_names(spark, staging_dir)
            if name.startswith(files.PART_PREFIX)
        )
        files.replace_file(
            spark, f"{staging_dir}/{part_file}", f"{output_dir}/{file_name}"
        )


def read_report_files(
    spark: SparkSession, report_dir: str, file_names: Iterable[str]
) -> DataFrame:
    """Read report files into `report_file` and `report_line` columns."""
    reports = [
        spark.read.text(f"{report_dir}/{name}").select(F.lit(name), "value")
        for name in file_names
    ]
    return reduce(DataFrame.union, reports).toDF("report_file", "report_line")
