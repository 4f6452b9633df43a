"""Tests for language identification: codewords, decoding and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from cabtally.llm.language import (
    LanguageModel,
    build_codewords,
    document_languages,
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from cabtally.llm.tables import read_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, corpus, prose


@pytest.fixture(scope="module")
def model(spark):
    langs = [*["aa"] * 200, *[*SYLLABLES] * 8, None, "unseen"]
    texts = [
        *[prose(seed, 60, lang) for seed, lang in enumerate(langs[:-2])],
        "no language",
        None,
    ]
    return train_language_model(
        corpus(spark, texts, lang=langs), documents_per_language=20
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 32, 33, 200])
def test_codewords_differ_in_over_half_their_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageModel("abcd", np.empty(0), np.ones_like(codewords))
    for lang_index, codeword in enumerate(codewords):
        assert (
            uniform_model.distances(codeword * (1 - 2 * np.eye(7))).argmin(axis=1)
            == lang_index
        ).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = codewords[:1].copy()
    weights = np.ones_like(codewords)
    margins[0, flipped_bits] *= -1
    weights[0, flipped_bits] = 0.1
    assert uniform_model.distances(margins).argmin() == 1
    assert (
        LanguageModel("abcd", np.empty(0), weights / weights.mean(1, keepdims=True))
        .distances(margins)
        .argmin()
        == 0
    )


def test_identifies_language_of_unseen_short_long_and_garbled_texts(spark, model):
    langs = [lang for lang in SYLLABLES for _ in range(4)]
    # Every fourth text is deliberately garbled.
    texts = [
        (
            prose(1000 + n, [4, 100, 50_000][n % 4], lang)
            if n % 4 < 3
            else prose(n, 30, lang).upper().replace(" ", "#1 ")
        )
        for n, lang in enumerate(langs)
    ]
    mislabelled_df = corpus(spark, texts, lang=["aa"] * len(texts))
    actual = collect_sorted_rows(
        identify_languages(mislabelled_df, model), "doc_id", "lang_pred", "is_ambiguous"
    )
    assert model.languages == sorted(SYLLABLES)
    assert actual == [(doc_id, lang, False) for doc_id, lang in enumerate(langs)]


def test_mixed_text_gets_dominant_language_with_lower_confidence(spark, model):
    texts = [f"{prose(1, 3000, 'bb')} {prose(2, 9000, 'cc')}", prose(2, 9000, "cc")]
    mixed, monolingual = collect_sorted_rows(
        identify_languages(corpus(spark, texts), model),
        "doc_id",
        "lang_pred",
        "runner_up",
        "score",
    )
    assert mixed[1:3] == ("cc", "bb") and 0 < mixed[3] < monolingual[3] <= 1


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 + 3 → €", "αβγδ εζηθ ικλμ νξοπ", prose(1), prose(1)]
    documents = corpus(spark, texts, [0, 1, 2, 3, None, None])
    actual = collect_sorted_rows(
        identify_languages(documents, model),
        "doc_id",
        "lang_pred",
        "score",
        "is_ambiguous",
    )
    assert (
        actual[2:5] == [(doc_id, "und", 0.0, True) for doc_id in range(3)]
        and actual[5][3]
    )
    assert collect_sorted_rows(
        filter_identified_documents(documents, model)
    ) == collect_sorted_rows(documents.where("doc_id IS NULL"))


@pytest.mark.parametrize(
    ("langs", "expected"),
    [([], ("und", 0.0)), (["aa"], ("aa", 1.0)), (["y", "x"], ("x", 0.5))],
)
def test_model_handles_no_languages_single_language_and_ties(spark, langs, expected):
    model = train_language_model(corpus(spark, [prose(1)] * len(langs), lang=langs))
    assert collect_sorted_rows(
        identify_languages(corpus(spark, [prose(2)]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(corpus(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    predictions_df = document_languages(spark, small_dir).join(
        read_documents(spark, small_dir), "doc_id"
    )
    held_out = collect_sorted_rows(
        predictions_df.where("held_out"), "lang", "lang_pred"
    )
    assert (
        150 < len(held_out) < 250
        and np.mean([lang == lang_pred for lang, lang_pred in held_out]) >= 0.98
    )
