"""Tests for the quality classifier's held-out accuracy and the effect of site-level pooling on document scores."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cabtally.llm.quality import page_quality, pool_evidence, score_quality
from cabtally.llm.quality_model import text_features, train_quality_model
from cabtally.llm.tables import read_documents, read_labels
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus, prose


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_quality_model(
        read_documents(spark, small_dir),
        read_labels(spark, small_dir).where("doc_id % 3 > 0"),
    )


def compute_pooled_scores(spark, section_counts):
    """Return pooled scores for one neutral document per (host, section), given its (good, poor) document counts."""
    rows = [
        (int(log_odds == 0), host, section, log_odds)
        for (host, section), (good_count, poor_count) in section_counts.items()
        for log_odds in [20.0] * good_count + [-20.0] * poor_count + [0.0]
    ]
    evidence_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "host", "section", "log_odds"])
    )
    return {
        (row.host, row.section): row
        for row in pool_evidence(evidence_df, 0.0).where("doc_id = 1").collect()
    }


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "Ka mo.", " ", "ka mo ki " * 10, "É" * 100, prose(1)]
    unbatched_features = np.vstack([text_features(pa.array([text])) for text in texts])
    np.testing.assert_allclose(text_features(pa.array(texts)), unbatched_features)


def test_held_out_accuracy_on_sample_corpus(spark, small_dir, model):
    documents = read_documents(spark, small_dir).selectExpr(
        "*", "source AS host", "lang AS section"
    )
    held_out_df = read_labels(spark, small_dir).where("doc_id % 3 = 0")
    results = np.array(
        collect_sorted_rows(
            score_quality(documents, model).join(held_out_df, "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        results[results[:, 0] == 1, 1].mean() >= 0.98
        and results[results[:, 0] == 0, 1].mean() <= 0.2
    )


def test_large_groups_match_observed_rates_and_sparse_groups_shrink_to_prior(spark):
    section_counts = {
        (host, section): (90, 10) for host in ("good", "fine") for section in "abcd"
    }
    section_counts |= {
        (host, section): (10, 90) for host in ("poor", "bad") for section in "abcd"
    }
    section_counts |= {
        ("good", "ads"): (20, 80),
        ("good", "new"): (0, 0),
        ("poor", "new"): (0, 0),
    }
    section_counts |= {("sparse", "a"): (2, 0), ("unknown", "a"): (0, 0)}
    scores = {
        key: row.quality_score
        for key, row in compute_pooled_scores(spark, section_counts).items()
    }
    assert scores["good", "a"] == pytest.approx(0.9, abs=0.02) and scores[
        "good", "ads"
    ] == pytest.approx(0.2, abs=0.04)
    assert scores["poor", "new"] < 0.2 and scores["good", "new"] > 0.7
    assert scores["unknown", "a"] == pytest.approx(0.5, abs=0.05)
    assert scores["unknown", "a"] < scores["sparse", "a"] < 0.9


def test_posteriors_outperform_raw_rates_and_approach_true_prior_accuracy(spark):
    rng = random.Random(1)
    host_rates = [rng.betavariate(6, 3) for _ in range(30)]
    true_rates = {
        (f"h{n}", section): rng.betavariate(20 * p, 20 - 20 * p)
        for n, p in enumerate(host_rates)
        for section in "abcde"
    }
    good_counts = {
        key: sum(rng.random() < rate for _ in range(12))
        for key, rate in true_rates.items()
    }
    scores = compute_pooled_scores(
        spark, {key: (count, 12 - count) for key, count in good_counts.items()}
    )

    def mean_squared_error(estimator):
        return np.mean(
            [(estimator(key) - rate) ** 2 for key, rate in true_rates.items()]
        )

    def estimate_with_true_priors(key):
        sibling_rates = [
            (count + 0.5) / 13
            for other_key, count in good_counts.items()
            if other_key[0] == key[0] and other_key != key
        ]
        effective_sample_size = 13 * 20 / (13 + 20)
        return (
            good_counts[key]
            + 0.5
            + 20
            * (effective_sample_size * sum(sibling_rates) + 6)
            / (effective_sample_size * len(sibling_rates) + 9)
        ) / (13 + 20)

    assert mean_squared_error(
        lambda key: scores[key].section_posterior
    ) < 1.2 * mean_squared_error(estimate_with_true_priors)
    assert 1.5 * mean_squared_error(estimate_with_true_priors) < mean_squared_error(
        lambda key: good_counts[key] / 12
    )


def test_handles_edge_cases(spark, small_dir, model, as_if_huge):
    high_quality_df = read_documents(spark, small_dir).join(
        read_labels(spark, small_dir).where("quality = 1"), "doc_id"
    )
    text = "\n".join(text for (text,) in collect_sorted_rows(high_quality_df, "text"))
    # The last text is deliberately garbled after a long clean prefix.
    texts = [
        None,
        " \n",
        text,
        text,
        text[:5000],
        text[:50_000] + text.replace(" ", "### "),
    ]
    documents = corpus(
        spark,
        texts,
        [0, 1, 2, 2, None, 3],
        host=[None, *"aaab", None],
        section=[None, None, *"xxyz"],
    )
    actual = collect_sorted_rows(
        score_quality(documents, model), "doc_id", "kept", "quality_score"
    )
    assert [row[:2] for row in actual] == [
        (None, True),
        (0, False),
        (1, False),
        (2, True),
        (2, True),
        (3, False),
    ]
    assert all(0 <= score <= 1 for *_, score in actual)


@pytest.mark.parametrize("texts", [[], ["ka mo"]], ids=["no document", "one document"])
def test_model_returns_neutral_score_without_usable_labels(spark, texts):
    documents = corpus(spark, texts, host=texts, section=texts)
    model = train_quality_model(
        documents,
        spark.sql("VALUES (0, NULL), (NULL, 1), (5, 0) AS labels(doc_id, quality)"),
    )
    assert collect_sorted_rows(
        score_quality(documents, model), "text_score", "kept"
    ) == [(0.5, True)] * len(texts)


def test_scores_pages_by_host_and_first_path_segment(spark, small_dir):
    scores = page_quality(spark, small_dir).toPandas()
    assert scores["page_id"].is_unique and scores["host"].nunique() > 10
    assert (
        set(scores["section"]) == {"de", "en", "es", "fr"}
        and 0.7 < scores["kept"].mean() < 0.95
    )
