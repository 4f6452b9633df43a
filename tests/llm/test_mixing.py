"""Tests comparing source mixing with hand-computed targets and expected sampling probabilities."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabtally.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    prose_quality,
    sampling_key,
    source_mix,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus, prose


def make_weights_df(spark, **weights):
    return spark.sql(
        f"VALUES {', '.join(map(str, weights.items()))} AS weights(source, weight)"
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark, as_if_huge):
    sources = ["", "B", "a", "a10", "a2", "\N{FULLWIDTH TILDE}", "😀", None]
    weights_df = assign_cyclic_weights(
        corpus(spark, [""] * 16, source=sources[::-1] * 2)
    )
    assert dict(collect_sorted_rows(weights_df)) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3, 1, 2])
    )


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    # Of the 1,000-word budget, "c" is capped at 30. That raises "b" from 333 to 647, capped at 390, leaving 580 for "a".
    sources = ["a"] * 86 + ["b"] * 13 + ["c"]
    documents = corpus(spark, [prose(seed, 10) for seed in range(100)], source=sources)
    mix_df = mix_sources(documents, make_weights_df(spark, a=1, b=2, c=3))
    stats_df = mix_df.groupBy("source", "source_size", F.round("target", 6)).agg(
        F.sum("taken"), F.max("copies")
    )
    assert collect_sorted_rows(stats_df) == [
        ("a", 860, 580, 580, 1),
        ("b", 130, 390, 390, 3),
        ("c", 10, 30, 30, 3),
    ]


def test_takes_full_epochs_then_samples_by_quality_regardless_of_partitioning(spark):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'a' AS source"
    )
    settings = {"budget": 24_600, "quality": F.expr("IF(doc_id % 2 = 0, 4D, 1D)")}
    baseline, repartitioned = (
        collect_sorted_rows(
            mix_sources(df, make_weights_df(spark, a=1), **settings), "doc_id", "copies"
        )
        for df in (documents, documents.repartition(5))
    )
    assert baseline == repartitioned
    assert Counter(copies for _, copies in baseline) == {2: 5700, 3: 300}
    assert sum(
        doc_id % 2 == 0 for doc_id, copies in baseline if copies == 3
    ) == pytest.approx(238, abs=25)


def test_sample_matches_global_sort_with_skewed_quality_scores(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = F.pow(10, F.col("doc_id") % 5)
    sampled_df = mix_sources(
        documents, make_weights_df(spark, a=1), budget=7777, quality=quality
    ).where("copies = 1")
    expected_df = documents.orderBy(sampling_key(quality, seed=0)).limit(7777)
    assert collect_sorted_rows(sampled_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )


def test_handles_edge_cases_and_skips_oversized_document(spark, as_if_huge):
    # Each row is (doc_id, text, source).
    rows = [
        *[
            (0, prose(0, 50_000), "a"),
            *[(doc_id, "ka\tmo\xa0ki", "a") for doc_id in range(1, 41)],
        ],
        *[(41, None, "b"), (42, " ", "b"), (43, "not weighted", "c")],
        *[(44, "twice", None), (44, "twice", None), (None, "no id", None)],
    ]
    ids, texts, sources = zip(*rows)
    weights_df = make_weights_df(spark, a=1, b=1).union(spark.sql("SELECT NULL, 1"))
    mix_df = mix_sources(
        corpus(spark, texts, ids, source=sources), weights_df, budget=62
    )
    stats_df = mix_df.groupBy("source", "source_size", "target").agg(
        F.count("*"), F.sum("taken")
    )
    assert collect_sorted_rows(stats_df) == [
        (None, 4, 12, 3, 12),
        ("a", 50_080, 50, 41, 50),
        ("b", 0, 0, 2, 0),
        ("c", 2, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("long_sizes", "short_size"),
    [
        ([2_000_000], "20"),
        ([700_000], "20"),
        ([2_000_000, 350_000, 350_000], "20"),
        ([700_000], "40 * (doc_id % 2)"),
    ],
    ids=["far too long", "just too long", "several long", "half empty"],
)
def test_short_documents_fill_budget_left_by_long_documents(
    spark, long_sizes, short_size
):
    # The long documents have the lowest IDs and a quality score high enough to sort first.
    documents = spark.range(50_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    long_size = F.get(F.lit(long_sizes), F.col("doc_id").cast("int"))
    size = F.coalesce(long_size, F.expr(short_size))
    quality = F.when(long_size.isNull(), 1.0).otherwise(1e9)
    mix_df = mix_sources(
        documents,
        make_weights_df(spark, a=1),
        budget=600_000,
        size=size,
        quality=quality,
    )
    assert collect_sorted_rows(mix_df.agg(F.count("*"), F.sum("taken"))) == [
        (50_000, 600_000)
    ]


def sample_sequentially(documents, remaining_budget):
    """Greedily take key-ordered (id, size) pairs that fit, plus the shortest skipped one if it gets closer to the budget."""
    sampled, skipped = [], []
    for doc_id, size in documents:
        if size > remaining_budget:
            skipped.append((doc_id, size))
        elif size or not skipped:
            sampled.append((doc_id, size))
            remaining_budget -= size
    shortest = min(skipped, key=lambda document: document[1])
    return [*sampled, shortest] if shortest[1] / 2 < remaining_budget else sampled


def test_sample_matches_sequential_reference_with_skewed_sizes_and_duplicate_rows(
    spark,
):
    documents = spark.range(12_000).selectExpr(
        "IF(id % 4000 < 200, NULL, id % 4000) AS doc_id",
        "string(id % 8000) AS text",
        "chr(97 + id % 4) AS source",
    )
    size = F.expr(
        "IF(hash(text) % 10 = 0, 0, 5 + bigint(pow(1.01, pmod(xxhash64(text), 1200))))"
    )
    mix_df = mix_sources(
        documents,
        make_weights_df(spark, a=1, b=2, c=3, d=7),
        budget=20_000_000,
        size=size,
    )
    actual = collect_sorted_rows(mix_df, "source", "target", "doc_id", "size", "copies")
    sorted_rows = (
        documents.orderBy(sampling_key(prose_quality(), seed=0))
        .select("source", "doc_id", size)
        .collect()
    )
    assert len(actual) == 12_000
    for source, target in {row[:2] for row in actual}:
        expected = sample_sequentially(
            [row[1:] for row in sorted_rows if row[0] == source], target
        )
        assert Counter(
            row[2:4] for row in actual if row[0] == source and row[4]
        ) == Counter(expected)


def test_empty_input_returns_empty_mix(spark):
    documents = corpus(spark, [], source=[])
    assert mix_sources(documents, assign_cyclic_weights(documents)).isEmpty()


def test_symbols_lower_default_quality_score(spark):
    # The second text is deliberately garbled.
    (_, clean_score), (_, garbled_score) = collect_sorted_rows(
        corpus(spark, ["Ka mo, ki.", "ka### mo$$$"]).select("doc_id", prose_quality())
    )
    assert clean_score == 1 and garbled_score < 0.2


def test_each_source_is_close_to_target_on_sample_corpus(spark, small_dir):
    grouped_by_source = source_mix(spark, small_dir).groupBy(
        "source", "source_size", "target"
    )
    _, source_sizes, targets, sampled_sizes, max_copies = zip(
        *collect_sorted_rows(grouped_by_source.agg(F.sum("taken"), F.max("copies")))
    )
    assert sum(targets) == pytest.approx(sum(source_sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.05) and max(max_copies) <= 3
