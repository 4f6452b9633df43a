"""Tests comparing SimHash fingerprints and duplicate groups with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.buckets import with_components
from cabtally.llm.shingles import word_shingles
from cabtally.llm.simhash import (
    find_hamming_edges,
    covering_masks,
    simhash_classes,
    simhash_components,
)
from cabtally.llm.tables import read_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    corpus,
    prose,
    make_shingles,
    label_connected_components,
    make_near_duplicate,
)


def fingerprint(text):
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in make_shingles(text, 4)
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def are_close(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\v\r\x00\xa0", max_size=25), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingles_and_hashes_are_independent_of_other_texts_in_batch(texts, size):
    shingles = word_shingles(pa.array(["skipped", *texts])[1:], size)
    spans = [
        shingles.data[start:end].tobytes().decode()
        for start, end in zip(shingles.starts, shingles.ends)
    ]
    assert [
        spans[start:end] for start, end in zip(shingles.offsets, shingles.offsets[1:])
    ] == [make_shingles(text, size) for text in texts]
    assert (
        len(set(spans))
        == len(set(shingles.hashes()))
        == len(set(zip(spans, shingles.hashes())))
    )


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = np.array(covering_masks(radius)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_tiling_skewed_bucket_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(2)]
    nodes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(14), 2))
        for centre in centres * 150
    }
    nodes |= {
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(63), 5))
        for _ in range(150)
    }
    nodes = sorted(nodes)
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    edges_df = find_hamming_edges(nodes_df, radius=4, slice_rows=16)
    expected = [
        (node, nodes[label])
        for node, label in zip(nodes, label_connected_components(nodes, are_close))
    ]
    assert collect_sorted_rows(with_components(nodes_df, edges_df)) == expected
    assert (
        edges_df.distinct().count()
        < sum(are_close(*pair) for pair in combinations(nodes, 2)) / 2
    )


def test_handles_edge_cases_and_groups_near_duplicates(spark, as_if_huge):
    long_text = prose(1, 60_000)
    # Each row is (doc_id, text, expected class ID, expected class size).
    rows = [
        *[(doc_id, text, 0, 3) for doc_id, text in enumerate([None, "", " \n"])],
        *[(3, "One", 3, 2), (4, "one  ", 3, 2), (5, "É", 5, 1), (6, "é", 6, 1)],
        *[(7, long_text, 7, 2), (8, make_near_duplicate(long_text, 7), 7, 2)],
        *[
            (9, prose(2), 9, 3),
            (9, prose(2), 9, 3),
            (None, prose(2), 9, 3),
            (None, prose(3), None, 1),
        ],
    ]
    ids, texts, *_ = zip(*rows)
    actual = [
        (doc_id, signed_hash % 2**64, *rest)
        for doc_id, signed_hash, *rest in collect_sorted_rows(
            simhash_classes(corpus(spark, texts, ids))
        )
    ]
    assert Counter(actual) == Counter(
        (doc_id, fingerprint(text), class_id, size, doc_id == class_id)
        for doc_id, text, class_id, size in rows
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_classes(corpus(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, small_dir), "doc_id", "text")
    )
    fingerprints = list(map(fingerprint, texts))
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[label])
        for n, label in enumerate(label_connected_components(fingerprints, are_close))
    ]
    assert (
        collect_sorted_rows(
            simhash_components(spark, small_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
