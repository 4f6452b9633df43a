"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.tables import read_documents
from cabtally.operators.joins import Lookup
from cabtally.operators.ordering import preceding_rows_window, with_preceding_sum
from cabtally.sources.scratch import IterationStore, materialize

WORD = r"[^\x20\x09-\x0D]+"

# Runs of symbols that are rare in prose. One run per BYTES_PER_SYMBOL_RUN bytes halves a text's sampling weight.
SYMBOL_RUN = r"[!#$%&*<=>@\\^_{|}~]+"
BYTES_PER_SYMBOL_RUN = 50

MIN_QUALITY = 1e-9


def prose_quality(text: Column | str = "text") -> Column:
    """Return a heuristic sampling weight: 1 for plain prose, approaching 0 as symbol density increases."""
    density = F.try_divide(
        F.regexp_count(text, F.lit(SYMBOL_RUN)), F.octet_length(text)
    )
    return 1 / (1 + BYTES_PER_SYMBOL_RUN * density)


def sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponentially distributed key with rate `quality`, derived from a hash of the document id and text."""
    rate = F.least(
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY)),
        F.lit(1 / MIN_QUALITY),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return -F.log(uniform) / rate


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = materialize(
        documents.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "1 AS one")
    )
    ranked = with_preceding_sum(sources, [], ["last", "source"], "one", "place")
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Compute the number of copies of each document so that each `source` fills its weighted share of a budget.

    `size` measures a document and defaults to its word count. `budget` defaults to the corpus size. Each source is
    capped at `max_epochs` times its size, and any shortfall is redistributed to the other sources. A source is first
    repeated for as many full epochs as its target allows. To fill the remainder, its documents are ordered by
    exponential keys with rate `quality`, and each is selected if it still fits the target. Finally, the shortest
    unselected document is added if that brings the source closer to its target.

    Returns one row per input row: `doc_id`, `size`, `source_size`, `target`, `taken` (size times copies), `source`,
    `copies` and the `carry` columns. The keys depend only on the seed and the rows, so the result is deterministic.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. A null or empty
    text has size 0 and cannot fill a gap, so it is sampled only if it precedes the first document that does not fit.
    Documents with null or non-positive quality sort last. Duplicate rows and rows with a null id count as separate
    documents. Documents are never split, however long. Empty input returns an empty result. Ties between keys are
    broken by id. Other columns are ignored, regardless of their names.
    """
    size = F.regexp_count("text", F.lit(WORD)) if size is None else size
    rows = materialize(
        documents.select(
            "doc_id",
            F.struct("source").alias("origin"),
            F.zeroifnull(size).cast("bigint").alias("size"),
            sampling_key(prose_quality() if quality is None else quality, seed).alias(
                "key"
            ),
            F.monotonically_increasing_id().alias("serial"),
            *carry,
        )
    )
    targets = _allocate_source_budgets(rows, weights, budget, max_epochs)
    return (
        _sample_remainders(rows, targets)
        .withColumn("copies", F.expr("epochs + int(is_drawn)"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "copies",
            *rows.columns[5:],
        )
    )


def _sample_remainders(rows: DataFrame, targets: Lookup) -> DataFrame:
    """Greedily fill each source's `remainder` in key order, flagging the selected documents as `is_drawn`.

    Each source's keys are bucket-sorted on a log scale, which avoids skew for any distribution of rates. The number of
    buckets roughly equals the documents per bucket. `serial` makes the sort key `place` unique even for duplicate rows.
    """
    bucket = F.expr("floor(ln(key) * sqrt(documents) / 8)")
    sort_key = F.struct("key", "doc_id", "size", "serial")
    bucketed = targets.join_to(rows, ["origin"]).withColumns(
        {"bucket": bucket, "place": sort_key}
    )
    fits = F.expr(
        "forall(stops, each -> place < each.stop OR size BETWEEN 1 AND each.gap)"
    )
    with_cutoffs = _find_cutoffs(bucketed, targets).join_to(
        bucketed, ["origin"], "left"
    )
    return _round_to_target(
        with_cutoffs.withColumn("is_drawn", F.coalesce(fits, F.col("remainder") > 0)),
        targets,
    )


def _find_cutoffs(bucketed: DataFrame, targets: Lookup) -> Lookup:
    """Return each source's cutoffs as `stops`. From each `stop` on, only documents that fit its `gap` are eligible.

    Each iteration sums the pending documents' sizes until one does not fit. A running sum over the buckets locates that
    document's bucket, so only one bucket needs a full sort. Later documents that fit the gap carry over to the next
    iteration. The gap shrinks with every iteration, and the loop ends when no document fits.
    """
    pending = bucketed.where("remainder > 0").selectExpr(
        "origin", "bucket", "place", "size", "remainder AS gap"
    )
    store, cutoff_dfs = IterationStore(), []
    while True:
        documents = pending.drop("gap")
        buckets = pending.groupBy("origin", "gap", "bucket").agg(
            F.sum("size").alias("size")
        )
        boundary = _find_first_overflow(buckets, "bucket", targets).join_to(
            documents, ["origin", "bucket"]
        )
        cutoffs = _find_first_overflow(boundary, "place", targets).select(
            "origin", F.col("place").alias("stop"), "gap"
        )
        cutoff_dfs.append(cutoffs.table)
        eligible = cutoffs.join_to(documents, ["origin"]).where(
            "place > stop AND size BETWEEN 1 AND gap"
        )
        pending = store.materialize(eligible.drop("stop"))
        if pending.isEmpty():
            break
    by_source = reduce(DataFrame.union, cutoff_dfs).groupBy("origin")
    return Lookup.of(
        by_source.agg(F.collect_list(F.struct("stop", "gap")).alias("stops"))
    )


def _find_first_overflow(items: DataFrame, order_col: str, targets: Lookup) -> Lookup:
    """Return, per source, the first `order_col` value where cumulative `size` exceeds `gap`, and the `gap` left."""
    gap = F.col("gap") - F.zeroifnull(
        F.sum("size").over(preceding_rows_window(["origin"], [order_col]))
    )
    first_overflow = items.withColumn("gap", gap).where("gap >= 0 AND size > gap")
    return targets.no_larger(
        materialize(first_overflow.select("origin", order_col, "gap"))
    )


def _round_to_target(flagged: DataFrame, targets: Lookup) -> DataFrame:
    """Add each source's shortest unselected document if it overshoots the target by less than the remaining gap."""
    gap = F.first("remainder") - F.sum(F.expr("IF(is_drawn, size, 0)"))
    shortest = F.min(
        F.when(F.expr("NOT is_drawn AND size > 0"), F.struct("size", "place"))
    )
    sources = flagged.groupBy("origin").agg(
        gap.alias("gap"), shortest.alias("shortest")
    )
    additions = sources.where("shortest.size / 2 < gap").selectExpr(
        "origin", "shortest.place.serial AS closing"
    )
    joined = targets.no_larger(materialize(additions)).join_to(
        flagged, ["origin"], "left"
    )
    return joined.withColumn("is_drawn", F.expr("is_drawn OR serial <=> closing"))


def _allocate_source_budgets(
    rows: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> Lookup:
    """Allocate the budget by weighted water-filling, redistributing the shortfall of exhausted sources to the rest."""
    positive_weights = weights.where("weight > 0").selectExpr(
        "struct(source) AS origin", "double(weight) AS weight"
    )
    aggs = (
        F.sum("size").alias("source_size"),
        F.count("size").alias("documents"),
        F.sum("weight").alias("weight"),
    )
    sizes_and_weights = rows.select("origin", "size").unionByName(
        positive_weights, allowMissingColumns=True
    )
    sources = Lookup.of(
        sizes_and_weights.groupBy("origin").agg(*aggs).where("documents > 0")
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.zeroifnull("weight")
    size_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * size_per_weight
        corpus_size, exhausted_size, active_weight = sources.table.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if not active_weight:
            break
        next_size_per_weight = (
            (corpus_size if budget is None else budget) - (exhausted_size or 0)
        ) / active_weight
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(weight * size_per_weight, capacity)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    remainder = F.greatest(target - epochs * F.col("source_size"), F.lit(0.0))
    allocation_cols = {"target": target, "epochs": epochs, "remainder": remainder}
    return sources.select(
        "*", *[column.alias(name) for name, column in allocation_cols.items()]
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to its original word count, with cyclic source weights 1, 2, 3 and at most three epochs."""
    documents = read_documents(spark, sf_dir)
    return mix_sources(documents, assign_cyclic_weights(documents))
