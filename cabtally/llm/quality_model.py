"""Logistic regression for text quality. It uses structural features, not vocabulary, so it is language-agnostic."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import (
    SPACE,
    to_byte_buffer,
    to_list_array,
    map_text_blocks,
    segment_histograms,
    segment_ids,
)
from cabtally.llm.shingles import word_shingles

register_pickle_by_value(__name__)

# Byte classes used for the structural features. Any byte not listed belongs to class 0.
BYTE_KINDS = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'`",
    b"()[]{}<>",
    b"-_/\\=+",
    b"|",
    b"#$%&*@^~",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
)
KINDS = len(BYTE_KINDS) + 1
KIND_OF_BYTE = bytes(
    sum(kind for kind, members in enumerate(BYTE_KINDS, 1) if byte in members)
    for byte in range(256)
)

WORD_LENGTHS = 24
PHRASE_WORDS = 3
FEATURES = KINDS * KINDS + WORD_LENGTHS + 4

# Log odds are clipped to this magnitude. Texts without words get the lower bound.
MAX_LOG_ODDS = 20.0

NEWTON_STEPS = 50


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract features per text: byte-class bigram and word-length distributions, repetition, length and intercept."""
    data, offsets = to_byte_buffer(texts, suffix="\n")
    byte_classes = np.frombuffer(
        (b"\n" + data.tobytes()).translate(KIND_OF_BYTE), np.uint8
    )
    bigram_counts = segment_histograms(
        byte_classes[:-1] * KINDS + byte_classes[1:], offsets, KINDS * KINDS
    )

    shingles = word_shingles(texts, PHRASE_WORDS)
    word_ends = np.flatnonzero(shingles.data == SPACE)
    word_offsets = np.searchsorted(
        word_ends, np.append(shingles.starts, len(shingles.data))[shingles.offsets]
    )
    word_lengths = np.minimum(np.diff(word_ends, prepend=-1) - 1, WORD_LENGTHS) - 1
    length_counts = segment_histograms(word_lengths, word_offsets, WORD_LENGTHS)
    n_words = length_counts.sum(axis=1)

    # Pack the text index above the hash bits so a repeated shingle sorts right after its first occurrence in that text.
    keys = np.sort(
        segment_ids(shingles.offsets) << 40 | (shingles.hashes() >> 24).astype(np.int64)
    )
    repeats = np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts))

    hists = [
        np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))
        for counts in (bigram_counts, length_counts)
    ]
    return np.column_stack(
        [
            *hists,
            repeats / n_words.clip(1),
            np.log1p(n_words) / 10,
            (1 + n_words) ** -0.5,
            n_words > 0,
        ]
    )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Fitted feature `weights` and the prior log odds of a high-quality text in the training set."""

    weights: np.ndarray
    prior_log_odds: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that the full text is high quality. Texts that are null or have no words score lowest."""

        def score(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            log_odds = (
                (features * self.weights).sum(axis=1).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
            )
            return pa.array(np.where(features[:, -1], log_odds, -MAX_LOG_ODDS))

        return map_text_blocks(score, text, "double")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Fit the classifier on at most `max_examples` documents whose `quality` in `labels` is 0 or 1.

    Spark samples examples by id hash and computes their features, so texts are never collected to the driver. Labels
    that are null or have no matching document are skipped. With no examples, the model predicts log odds of 0 for every
    text with words.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = F.broadcast(
        valid_labels.orderBy(id_hash, "quality").limit(max_examples)
    )
    features = map_text_blocks(
        lambda texts: to_list_array(text_features(texts).astype(np.float32)),
        "text",
        "array<float>",
    )
    joined = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = (
        joined.select("doc_id", "quality", features.alias("features"))
        .limit(max_examples)
        .toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    is_positive = examples["quality"].to_numpy().astype(float)
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURES)
        .astype(float)
    )
    prior_log_odds = float(
        np.log((is_positive.sum() + 1) / ((1 - is_positive).sum() + 1))
    )
    return QualityModel(
        _fit_logistic(feature_matrix, is_positive, l2_penalty), prior_log_odds
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + l2_penalty * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
