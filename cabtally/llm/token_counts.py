"""Token statistics from an exact histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is comparatively tiny. Once it is
stored, totals, quantiles and the effect of any context limit can be derived from its suffix sums without retokenizing.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.blocks import limit_arrow_batch_size, decodable_text
from cabtally.llm.encoding import read_tokenizer, task_encoder
from cabtally.llm.tables import read_documents
from cabtally.operators.ordering import with_preceding_sum
from cabtally.sources.scratch import materialize

DEFAULT_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Count the tokens in the full text, returning 0 for null."""
    tokenizer_definition = read_tokenizer(tokenizer_path)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(tokenizer_definition) as encoder:
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            np.diff(offsets)
                            for _, _, offsets in encoder.encode_blocks(texts)
                        ]
                    )
                )

    limit_arrow_batch_size()
    return count(decodable_text(text))


def length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct token `length`, with statistics for a context limit of that length.

    `documents` counts documents of exactly that length and `longer_documents` those above it. `truncated_tokens` is the
    total after truncating every document to that length. `total_documents` and `total_tokens` are corpus-wide totals.

    Null or empty text has length 0, text is always tokenized in full, and duplicate rows are all counted. Empty
    input gives an empty histogram. Other columns are ignored, regardless of their names.
    """
    lengths = documents.select(token_count("text", tokenizer_path).alias("length"))
    counts = materialize(
        lengths.groupBy("length")
        .agg(F.count("*").alias("documents"), F.sum("length").alias("tokens"))
        .withColumn("longest_first", -F.col("length"))
    )
    total_documents, total_tokens = counts.agg(
        F.sum("documents"), F.sum("tokens")
    ).first()
    suffix_sums = with_preceding_sum(
        counts, [], ["longest_first"], "documents", "longer_documents"
    )
    suffix_sums = with_preceding_sum(
        suffix_sums, [], ["longest_first"], "tokens", "longer_tokens"
    )
    total = F.lit(total_tokens).cast("bigint")
    return suffix_sums.select(
        "length",
        "documents",
        "longer_documents",
        (
            total - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")
        ).alias("truncated_tokens"),
        F.lit(total_documents).cast("bigint").alias("total_documents"),
        total.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the tokens retained (`truncated_tokens`) and documents truncated (`longer_documents`) per `context_limit`.

    Between consecutive observed lengths, the total grows by one token per longer document. This piecewise linear
    function is concave, so it equals the minimum over its linear pieces. An empty histogram gives no rows.
    """
    limit = F.explode(F.lit(sorted(set(limits))).cast("array<bigint>")).alias(
        "context_limit"
    )
    slope = "longer_documents + if(context_limit < length, documents, 0)"
    return (
        histogram.select("*", limit)
        .groupBy("context_limit")
        .agg(
            F.expr(
                f"min(truncated_tokens + (context_limit - length) * ({slope}))"
            ).alias("truncated_tokens"),
            F.expr(f"max(if(context_limit < length, {slope}, 0))").alias(
                "longer_documents"
            ),
        )
    )


def quantiles_at_length(quantiles: Sequence[float] = DEFAULT_QUANTILES) -> Column:
    """Return the quantiles that fall in each histogram bin, using the nearest-rank method."""
    cumulative_count = F.col("total_documents") - F.col("longer_documents")

    def is_in_bin(quantile: Column) -> Column:
        rank = F.greatest(F.ceil(quantile * F.col("total_documents")), F.lit(1))
        return (rank > cumulative_count - F.col("documents")) & (
            rank <= cumulative_count
        )

    return F.filter(
        F.lit([Decimal(str(quantile)) for quantile in quantiles]), is_in_bin
    ).cast("array<double>")


def length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Return the exact document `length` at each `quantile`."""
    return histogram.select(
        F.explode(quantiles_at_length(quantiles)).alias("quantile"), "length"
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the tokens retained at each context limit."""
    return length_histogram(read_documents(spark, sf_dir)).withColumn(
        "quantiles", quantiles_at_length()
    )
