"""Tests for secret scanning. All keys and passwords here are fake test values made from random characters."""

import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from cabtally.llm.secret_scan import (
    common_words,
    find_candidates,
    scan_secrets,
    train_secret_forest,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus, prose


def make_labelled_documents(spark, seeds):
    """Build documents with one candidate each, which is a secret only when the document ID is divisible by 3."""
    texts, paths = [], []
    for seed in seeds:
        rng = random.Random(seed)
        alphabets = ascii_letters + digits, "0123abcd"
        key, hex_token = (
            "".join(rng.choices(alphabet, k=20 + seed % 17)) for alphabet in alphabets
        )
        variants = [
            (f'token = "{hex_token}"', "src/main.py"),
            (f"commit {hex_token}", "src/main.py"),
            (prose(seed, 12).replace(" ", ""), None),
            (f"password={key}", "app/.env"),
            (f"password={key}", "tests/fixtures/login.txt"),
            (f"api_key: {'x' * len(key)}", "app/.env"),
        ]
        text, path = variants[seed % len(variants)]
        texts.append(f"{prose(seed, 10)} {text} {prose(-seed, 10)}")
        paths.append(path)
    return corpus(spark, texts, seeds, path=paths)


@pytest.fixture(scope="module")
def forest(spark):
    documents = make_labelled_documents(spark, range(600))
    training_df = find_candidates(documents).withColumn(
        "is_secret", F.expr("IF(doc_id > 5, doc_id % 3 = 0, NULL)")
    )
    return train_secret_forest(training_df, common_words(documents, 200), trees=9)


def test_candidates_include_offset_and_surrounding_context(spark):
    text = "é😀 pwd='s3cret!', see https://a.example/b and ABCDEFGHIJKLMNOP== then short=abc"
    assert collect_sorted_rows(
        find_candidates(corpus(spark, [text], path=[None])),
        "start",
        "candidate",
        "before",
        "after",
    ) == [
        (8, "s3cret!", "é😀 pwd='", "', see https://a.example/b and "),
        (
            text.index("ABC"),
            "ABCDEFGHIJKLMNOP==",
            "', see https://a.example/b and ",
            " then short=abc",
        ),
    ]


def test_common_words_ranks_by_frequency_then_alphabetically(spark):
    documents = corpus(
        spark, ["zulu zulu, alfa the the the Echo Echo x9abcd", None, "kilo bravo."]
    )
    assert common_words(documents, 3) == ["zulu", "alfa", "bravo"]


def test_forest_separates_unseen_secrets_from_false_positives_without_python_udfs(
    spark, forest, capsys
):
    secrets_df = scan_secrets(make_labelled_documents(spark, range(1000, 1300)), forest)
    secrets_df.explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)
    assert collect_sorted_rows(secrets_df, "doc_id") == [
        (doc_id,) for doc_id in range(1002, 1300, 3)
    ]


def test_handles_edge_cases_and_long_text_with_many_secrets(spark, forest):
    secret = "password=q7GhT2mZx9LpR4vNw8KdY3"
    filler = prose(1, 30)
    long_text = f"{filler} {secret} " * 5000
    texts = [None, "", secret, secret, secret, long_text]
    ids = [0, 1, None, 2, 2, 3]
    actual = collect_sorted_rows(
        scan_secrets(
            corpus(spark, texts, ids, path=[None, None, *["app/.env"] * 4]), forest
        )
    )
    assert [
        (doc_id, start, length, hint) for doc_id, _, start, length, _, hint in actual
    ] == [
        *[(doc_id, 9, 22, "q7Gh") for doc_id in (None, 2, 2)],
        *[(3, match.start(), 22, "q7Gh") for match in re.finditer("q7Gh", long_text)],
    ]


def test_keeps_all_candidates_when_training_data_is_empty(spark):
    empty_df = corpus(spark, [], path=[])
    forest = train_secret_forest(
        find_candidates(empty_df).withColumn("is_secret", F.lit(True)),
        common_words(empty_df),
    )
    assert scan_secrets(empty_df, forest).isEmpty()
    assert scan_secrets(make_labelled_documents(spark, range(12)), forest).count() == 12
