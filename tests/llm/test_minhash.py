"""Tests comparing MinHash estimates and verified duplicate groups with exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtally.llm.minhash import MinHash, compare_texts, minhash_classes
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    corpus,
    prose,
    make_shingles,
    label_connected_components,
    make_near_duplicate,
)


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def shingle_set(text):
    return set(make_shingles(text, 5))


def test_jaccard_estimate_is_unbiased(spark):
    texts = [prose(seed, 300) for seed in range(200)]
    edited_texts = [
        make_near_duplicate(text, *range(0, 300, 6 + seed))
        for seed, text in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        compare_texts(corpus(spark, texts, edit=edited_texts), "text", ["edit"]),
        "doc_id",
        "edit_likeness",
    )
    errors = np.array(
        [
            similarity - jaccard(shingle_set(texts[n]), shingle_set(edited_texts[n]))
            for n, similarity in actual
        ]
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_fingerprint_covers_full_text_and_ignores_case_and_spacing(spark):
    long_text = prose(1, 80_000)
    pairs = [
        (None, " "),
        ("Ka  MO", "ka mo\n"),
        (long_text, long_text),
        ("", "ka"),
        (long_text, f"{long_text} {prose(2, 80_000, 'bb')}"),
    ]
    texts, other_texts = zip(*pairs)
    comparison_df = compare_texts(
        corpus(spark, texts, other=other_texts), "text", ["other"]
    )
    actual = collect_sorted_rows(
        comparison_df.selectExpr("doc_id", "text = other", "other_likeness")
    )
    assert [row[1:] for row in actual] == [
        *[(True, 1.0)] * 3,
        (False, 0.0),
        (False, pytest.approx(0.5, abs=0.15)),
    ]


@pytest.mark.parametrize("slice_bytes", [2**20, 12_000], ids=["whole buckets", "tiles"])
def test_groups_match_connected_components_of_similar_pairs(spark, slice_bytes):
    rng, passage = random.Random(1), prose(0, 150)
    near_duplicates = [
        make_near_duplicate(passage, *rng.sample(range(150), rng.randint(1, 6)))
        for _ in range(90)
    ]
    sliding_windows = [
        " ".join(prose(1, 400).split(" ")[start : start + 200])
        for start in range(0, 200, 20)
    ]
    prefixed_texts = [f"{passage} {prose(seed, 60)}" for seed in range(2, 12)]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *prefixed_texts,
        *[make_near_duplicate(text, 200) for text in prefixed_texts],
        *[passage] * 30,
    ]
    rng.shuffle(texts)
    expected = label_connected_components(
        list(map(shingle_set, texts)), lambda left, right: jaccard(left, right) >= 0.8
    )
    groups_df = minhash_classes(corpus(spark, texts), slice_bytes=slice_bytes)
    assert collect_sorted_rows(groups_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )
    assert 12 < len(set(expected)) < 80


def test_handles_edge_cases_and_groups_pairs_at_similarity_threshold(spark):
    nine_words, eight_words, seven_words = (
        " ".join(letters) for letters in ("abcdefghi", "abcdefgh", "cdefghi")
    )
    texts = [
        None,
        "",
        " ",
        nine_words,
        eight_words,
        seven_words,
        seven_words,
        nine_words,
        "alone",
    ]
    ids = [0, 1, 2, 3, 4, 5, 5, None, None]
    groups_df = minhash_classes(
        corpus(spark, texts, ids), carry=[F.length("text").alias("chars")]
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "class_id", "class_size", "kept", "chars"
    ) == [
        (None, None, 1, True, 5),
        (None, 3, 3, False, 17),
        (0, 0, 3, True, None),
        (1, 0, 3, False, 0),
        (2, 0, 3, False, 1),
        (3, 3, 3, True, 17),
        (4, 3, 3, False, 15),
        *[(5, 5, 2, True, 13)] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert minhash_classes(corpus(spark, [])).isEmpty()


def test_rejects_band_wider_than_signature():
    with pytest.raises(ValueError, match="band"):
        MinHash(permutations=4)
