"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary naive Bayes classifier over byte n-grams. A text is assigned
the language whose codeword is nearest to the classifier outputs, using loss-weighted decoding (Escalera, Pujol and
Radeva, 2010): for each language, a classifier is weighted by its training accuracy on that language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.evaluation import evaluate_once
from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import (
    SPACE,
    to_list_array,
    to_word_buffer,
    block_ranges,
    decodable_text,
    map_text_blocks,
)
from cabtally.llm.tables import read_documents
from cabtally.sources.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 256
FOLDS = 5

# ASCII non-letters carry no language signal, so map them to spaces. All non-ASCII bytes are preserved.
LETTER_FOLDING = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else SPACE for byte in range(256)
)

# N-grams of 2 to MAX_NGRAM_LENGTH bytes are hashed into 2**BUCKET_BITS buckets using an odd multiplier.
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NGRAM_HASH_MULTIPLIER = 0x9E3779B1

# Expected fraction of a language's n-grams that are unseen in training.
SMOOTHING_WEIGHT = 0.05

# Margins are mean log odds per byte. Adding this pseudocount to the length lowers confidence for short texts.
SHRINKAGE_BYTES = 8

# Codewords have at most 2**CODE_BITS - 1 bits, unless more are needed to distinguish all the languages.
CODE_BITS = 5


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, such that any two differ in more than half of their bits.

    Codewords are rows of a Hadamard matrix, chosen so that every binary split has a bit for up to six languages.
    """
    log2_order = min(
        max(n_languages - 1, 0), max(CODE_BITS, (n_languages - 1).bit_length())
    )
    row_indices = np.array(
        sorted(range(2**log2_order), key=int.bit_count)[:n_languages], np.int64
    )
    return 1.0 - 2 * (
        np.bitwise_count(row_indices[:, None] & np.arange(1, 2**log2_order)) % 2
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each byte (padded at word starts), and the text offsets."""
    data, offsets = to_word_buffer(pc.utf8_lower(texts), LETTER_FOLDING)
    prefix_multiplier = (data[:-1] != SPACE) * np.uint32(256)
    buckets = np.empty((len(data), MAX_NGRAM_LENGTH - 1), np.intp)
    ngrams = data.astype(np.uint32)
    for column in range(MAX_NGRAM_LENGTH - 1):
        ngrams[1:] = ngrams[:-1] * prefix_multiplier + data[1:]
        buckets[:, column] = (
            ngrams * np.uint32(pow(NGRAM_HASH_MULTIPLIER, column + 1, 2**32))
        ) >> (32 - BUCKET_BITS)
    return buckets, offsets


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier over `languages`, with `gram_weights` (bit x bucket) and `trust` loss weights (language x bit)."""

    languages: Sequence[str]
    gram_weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's signed margin for each text. Positive predicts 1 and negative predicts -1."""
        buckets, offsets = _hash_ngrams(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0] * buckets.shape[1]
        log_odds = np.zeros((len(texts), len(self.gram_weights)))
        for bit, weights in enumerate(self.gram_weights):
            log_odds[sizes > 0, bit] = np.add.reduceat(
                weights.take(buckets.ravel(), mode="wrap"), starts
            )
        return log_odds / (buckets.shape[1] * (sizes[:, None] + SHRINKAGE_BYTES))

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the logistic loss of each text's margins against each codeword, with bits weighted by `trust`."""
        codewords = build_codewords(len(self.languages))
        positive_weights, negative_weights = (
            self.trust * (codewords == sign) for sign in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )

    def prediction(self, text: Column | str, min_score_gap: float = 0.2) -> Column:
        """Return a struct column of `lang_pred`, its `score` from 0 to 1, `runner_up` and `is_ambiguous`.

        Scores are the softmax of the negated distances. A prediction is ambiguous if the top two scores differ by less
        than `min_score_gap`, as with an even mix of two languages, a very short text or an unknown script.
        """

        def predict(texts: pa.Array) -> pa.Array:
            # Pad with two zero-score candidates so the top two exist even if the model has fewer than two languages.
            scores = np.zeros((len(texts), len(self.languages) + 2))
            if self.languages:
                distances = self.distances(self.margins(texts))
                odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
                scores[:, 2:] = odds / odds.sum(axis=1, keepdims=True)
            scores *= pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )[:, None]
            top_idx, second_idx = np.argsort(-scores, axis=1, kind="stable").T[:2]
            top_score, second_score = (
                scores[np.arange(len(texts)), idx] for idx in (top_idx, second_idx)
            )
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
            fields = (
                labels.take(top_idx),
                top_score,
                labels.take(second_idx),
                top_score - second_score < min_score_gap,
            )
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "runner_up", "is_ambiguous"]
            )

        schema = (
            "lang_pred string, score double, runner_up string, is_ambiguous boolean"
        )
        return map_text_blocks(predict, decodable_text(text), schema)


def train_language_model(
    labelled_docs: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the full `text` and `lang` label of about `documents_per_language` rows per language.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
    N-grams are counted on the executors, and only the totals per language and bucket are collected to the driver.
    """
    sample = _balanced_sample(
        labelled_docs.where(F.col("lang").isNotNull()), documents_per_language
    )
    languages = sorted(sample.agg(F.collect_set("lang")).first()[0])
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, np.zeros((0, 2**BUCKET_BITS), np.float32), codewords
        )

    lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample = sample.select(lang_idx.alias("language"), "text")
    model = LanguageModel(
        languages,
        _compute_ngram_weights(_count_ngrams(sample, len(languages)), codewords),
        np.ones_like(codewords),
    )
    return replace(model, trust=_estimate_reliability(model, sample, codewords))


def _balanced_sample(
    labelled_docs: DataFrame, documents_per_language: int
) -> DataFrame:
    """Take a hash-based sample stratified by language, keeping only rows that contain a letter."""
    lang_counts = (
        labelled_docs.groupBy("lang")
        .agg(F.count("*").alias("size"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = F.create_map(
        *[F.lit(value) for row in lang_counts for value in row]
    ).cast("map<string, bigint>")
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), count_by_lang[F.col("lang")])
        < documents_per_language
    )
    sample = labelled_docs.where(is_sampled & F.col("text").rlike(LETTER))
    return materialize(sample.select("lang", decodable_text().alias("text")))


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
                counts = 0
                for row_slice in block_ranges(texts):
                    counts += np.bincount(
                        _hash_ngrams(texts[row_slice])[0].ravel(),
                        minlength=2**BUCKET_BITS,
                    )
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": (lang_idx.as_py() << BUCKET_BITS) + buckets,
                        "grams": counts[buckets],
                    }
                )

    totals = (
        sample.mapInArrow(count_partition, "cell bigint, grams bigint")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    counts = np.zeros((n_languages, 2**BUCKET_BITS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_ngram_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute per-bucket log odds of each bit's positive versus negative class, weighting all languages equally."""
    probs = (1 - SMOOTHING_WEIGHT) * counts / counts.sum(axis=1, keepdims=True).clip(
        1
    ) + SMOOTHING_WEIGHT / counts.shape[1]
    return np.array(
        [
            np.log(probs[bit > 0].mean(0) / probs[bit < 0].mean(0))
            for bit in codewords.T
        ],
        np.float32,
    )


def _estimate_reliability(
    model: LanguageModel, sample: DataFrame, codewords: np.ndarray
) -> np.ndarray:
    """Return each classifier's smoothed accuracy on each language, normalized to a mean of 1 per language."""
    margins = map_text_blocks(
        lambda texts: to_list_array(model.margins(texts)), "text", "array<double>"
    )
    grouped_margins = sample.select(
        "language", F.posexplode(margins).alias("bit", "margin")
    ).groupBy("language", "bit")
    positive_rates = np.full(codewords.shape, 0.5)
    for lang_idx, bit, rate in grouped_margins.agg(
        F.expr("(count_if(margin > 0) + 1) / (count(*) + 2)")
    ).collect():
        positive_rates[lang_idx, bit] = rate
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.2,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Predict each document's language from its full text alone, without a shuffle.

    Returns one row per input row, including duplicates: `doc_id`, the `carry` columns, `lang_pred`, `score`,
    `runner_up` and `is_ambiguous`. Texts that are null or contain no letters are labelled `und` with score 0 and
    flagged as ambiguous, as are all texts if the model has no languages. Ties go to the language that sorts first.
    Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    scored = documents.select(
        model.prediction("text", min_score_gap).alias("prediction"), "doc_id", *carry
    )
    return scored.select(*scored.columns[1:], "prediction.*")


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, preserving all columns.

    A model with no languages cannot classify anything, so in that case only documents with no letters are dropped.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(LETTER))
    scored = documents.select(
        F.struct("*").alias("row"),
        model.prediction("text", min_score_gap).alias("prediction"),
    )
    is_identified = ~F.col("prediction.is_ambiguous") & (
        F.col("prediction.lang_pred") != UNDETERMINED
    )
    return (
        scored.select("row", evaluate_once({"is_clear": is_identified}))
        .where("is_clear")
        .select("row.*")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% from training to measure accuracy."""
    documents = read_documents(spark, sf_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = train_language_model(documents.where(~is_held_out))
    return identify_languages(documents, model, carry=[is_held_out.alias("held_out")])
