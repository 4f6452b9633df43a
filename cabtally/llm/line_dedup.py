"""Remove boilerplate: lines that appear on a large fraction of a host's pages. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.tables import read_pages
from cabtally.llm.web import pages_to_documents
from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import materialize


def _line_key(line: Column) -> Column:
    """Return the 64-bit hash used to compare lines, ignoring leading and trailing whitespace."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def find_boilerplate_lines(
    documents: DataFrame, ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Return each (`host`, `line_key`) found on more than `ratio` of the host's pages and at least `min_pages` pages.

    Only hashes are shuffled, after map-side aggregation, so large hosts and frequent lines do not cause skew.
    """
    pages = documents.where(F.col("host").isNotNull())
    host_totals = Lookup.of(pages.groupBy("host").agg(F.count("*").alias("host_pages")))
    line_keys = F.array_remove(
        F.array_distinct(F.transform(F.split("text", "\n"), _line_key)),
        _line_key(F.lit("")),
    )
    lines = pages.select("host", F.explode(line_keys).alias("line_key"))
    line_counts = (
        lines.groupBy("host", "line_key")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    return host_totals.join_to(line_counts, ["host"]).where(
        F.col("pages") / F.col("host_pages") > ratio
    )


def remove_boilerplate(
    documents: DataFrame, ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove lines from each page (`doc_id`, `host`, `text`) that appear on more than `ratio` of its host's pages.

    Returns one row per input row: `doc_id`, `host`, the cleaned `text`, and the `kept_lines` and `dropped_lines`
    counts. A line counts once per page and must appear on at least `min_pages` pages, so small sites keep their
    content. A host's boilerplate line count is bounded by its mean lines per page divided by `ratio`, regardless of
    page count. The line keys are therefore joined as one array per host, which avoids exploding and regrouping pages.

    Blank lines and lines exactly at the `ratio` threshold are always kept. Null text stays null and has no lines, but
    counts as a page, as does each duplicate row. Pages with a null host are unchanged. Texts are processed in full
    regardless of length, and empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"The ratio must be above 0 and at most 1, not {ratio}")
    lines_by_host = find_boilerplate_lines(documents, ratio, min_pages).groupBy("host")
    boilerplate_lookup = Lookup.of(
        lines_by_host.agg(F.sort_array(F.collect_list("line_key")).alias("boilerplate"))
    )
    strides = F.expr(
        "transform(sequence(int(ceil(log2(size(boilerplate)))), 0, -1), power -> shiftleft(1, power))"
    )
    pages = documents.select("doc_id", "host", F.split("text", "\n").alias("lines"))
    joined = boilerplate_lookup.select("*", strides.alias("strides")).join_to(
        pages, ["host"], "left"
    )
    filtered = joined.withColumn(
        "kept", F.filter("lines", lambda line: ~_is_boilerplate(_line_key(line)))
    )
    return filtered.select(
        "doc_id",
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.zeroifnull(F.array_size("kept")).alias("kept_lines"),
        F.zeroifnull(F.array_size("lines") - F.array_size("kept")).alias(
            "dropped_lines"
        ),
    )


def _is_boilerplate(line_key: Column) -> Column:
    """Binary search the host's sorted boilerplate keys. A linear scan would be quadratic for long, identical pages."""

    def advance(state: Column, stride: Column) -> Column:
        next_idx = state["at"] + stride
        return F.when(
            F.get("boilerplate", next_idx) <= state["key"],
            state.withField("at", next_idx),
        ).otherwise(state)

    initial = F.struct(line_key.alias("key"), F.lit(0).alias("at"))
    found = F.aggregate(
        "strides",
        initial,
        advance,
        lambda state: F.get("boilerplate", state["at"]) == state["key"],
    )
    return F.coalesce(found, F.lit(False))


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of every crawled page and remove its host's boilerplate lines."""
    pages = materialize(pages_to_documents(read_pages(spark, sf_dir)).drop("section"))
    return remove_boilerplate(pages).withColumnRenamed("doc_id", "page_id")
