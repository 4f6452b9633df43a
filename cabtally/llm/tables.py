"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return _read_table(
        spark,
        data_dir,
        "documents",
        doc_id="bigint",
        text="string",
        lang="string",
        source="string",
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled web pages: `page_id`, `url` and `html`."""
    return _read_table(
        spark, data_dir, "pages", page_id="bigint", url="string", html="string"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (1 for good, 0 for poor)."""
    return _read_table(spark, data_dir, "labels", doc_id="bigint", quality="int")


def _read_table(
    spark: SparkSession, data_dir: str, name: str, **dtypes: str
) -> DataFrame:
    """Read a table with all its columns, casting to `dtypes` so that columns stored as all null get the right type."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    return df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in dtypes.items()
            if name in df.columns
        }
    )
