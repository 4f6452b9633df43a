"""Tests for content-defined chunking, chunk recipes and exact deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabtally.llm.exact_dedup import (
    build_chunk_recipes,
    content_chunks,
    find_exact_duplicates,
    exact_duplicates,
)
from cabtally.sql_statements import load_sql
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import corpus, prose, make_near_duplicate


def get_chunk_bytes(text, chunks):
    return [
        text.encode()[chunk["start"] : chunk["start"] + chunk["length"]]
        for chunk in chunks
    ]


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = prose(1, 20_000, "cc")
    texts = [text, f"a new start {text}", "x" * 5000, "", "é"]
    actual = collect_sorted_rows(
        corpus(spark, texts).select("doc_id", content_chunks("text", chunk_bytes=256))
    )
    chunks = [get_chunk_bytes(texts[doc_id], spans) for doc_id, spans in actual]
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == texts
    assert all(
        64 <= len(chunk) <= 2048 for doc_chunks in chunks for chunk in doc_chunks[:-1]
    )
    assert len(chunks[0]) > 300 and len(set(chunks[0]) - set(chunks[1])) <= 2


def test_chunk_ids_map_one_to_one_to_chunks_despite_digest_collisions(spark):
    texts = [
        prose(1, 200),
        make_near_duplicate(prose(1, 200), 100),
        prose(2, 200),
        prose(2, 200),
    ]
    passthrough_cols = [content_chunks("text", 64).alias("pieces")]
    recipes = collect_sorted_rows(
        build_chunk_recipes(
            corpus(spark, texts), chunk_bytes=64, digest_bits=3, carry=passthrough_cols
        )
    )
    id_chunk_pairs = {
        (tuple(chunk_id.values()), chunk)
        for doc_id, recipe, spans in recipes
        for chunk_id, chunk in zip(
            recipe, get_chunk_bytes(texts[doc_id], spans), strict=True
        )
    }
    chunk_ids, chunks = map(set, zip(*id_chunk_pairs))
    assert len(id_chunk_pairs) == len(chunk_ids) == len(chunks) > 8


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_handles_edge_cases_and_keeps_near_duplicates_separate(
    spark, as_if_huge, digest_bits
):
    long_text = prose(1, 50_000)
    # Each row is (doc_id, text, expected keep_id, expected group_size).
    rows = [
        *[(0, None, 1, 2), (1, "", 1, 2), (2, " ", 2, 1)],
        *[
            (3, "é", 3, 1),
            (4, "e\N{COMBINING ACUTE ACCENT}", 4, 1),
            (5, "É", 5, 1),
            (6, "é ", 6, 1),
        ],
        *[(-7, long_text, 8, 2), (8, long_text, 8, 2), (9, f"{long_text}.", 9, 1)],
        *[(10, "twice", 10, 3), (10, "twice", 10, 3), (None, "twice", 10, 3)],
        *[(None, "no id", None, 1), (10, "same id", 10, 1)],
    ]
    ids, texts, *_ = zip(*rows)
    actual = collect_sorted_rows(
        find_exact_duplicates(corpus(spark, texts, ids), digest_bits=digest_bits)
    )
    assert Counter(actual) == Counter(
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in rows
    )


def test_handles_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 0, prose(1, 500)).otherwise(
        F.col("id").cast("string")
    )
    groups_df = find_exact_duplicates(
        spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_sorted_rows(
        groups_df.groupBy("group_size").agg(F.count_if("kept"), F.max("keep_id"))
    ) == [
        (1, 6000, 8999),
        (3000, 1, 8997),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, small_dir):
    query = f"WITH documents AS (FROM '{small_dir}/documents.parquet') {load_sql('exact_duplicates')}"
    assert_matches_sql(exact_duplicates(spark, small_dir), small_dir, query)
