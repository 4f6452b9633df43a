"""Apply an operator's filtering and replication decisions to documents, avoiding a shuffle where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique. Only duplicates share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def replicate_documents(
    documents: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Repeat each document, with all its columns, `num_copies` times according to `decisions`, joined on `row_key`.

    For duplicate rows, the output count is the sum over all their decisions.
    """
    return _apply_decisions(documents, decisions, F.sum(num_copies))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one copy, with all columns, of each document whose `row_key` is marked as `kept` in `decisions`."""
    return _apply_decisions(documents, decisions, F.max(F.col("kept").cast("int")))


def _apply_decisions(
    documents: DataFrame, decisions: DataFrame, target_count: Column
) -> DataFrame:
    """Join only the decisions that change a row count, which are often few enough to avoid shuffling the texts."""
    changes = Lookup.of(
        decisions.groupBy("row_key")
        .agg(target_count.alias("wanted"), F.count("*").alias("present"))
        .where("wanted != present")
        .selectExpr(
            "row_key",
            "int(wanted DIV present) AS each",
            "int(wanted % present) AS rest",
        )
    )
    keyed = documents.select(row_key(), F.struct("*").alias("row"))
    copies = changes.join_to_few(keyed, ["row_key"], "left").selectExpr(
        "row", "coalesce(each, 1) AS copies"
    )
    remainders = changes.where("rest > 0")
    if not remainders.table.isEmpty():
        copies = copies.union(
            remainders.join_to_few(keyed, ["row_key"])
            .dropDuplicates(["row_key"])
            .select("row", "rest")
        )
    return copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")
