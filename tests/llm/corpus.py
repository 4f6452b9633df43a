"""Builders for small corpora in synthetic languages, and brute-force reference implementations."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "ki", "mo", "na", "shi", "to", "ru", "ya", "ze", "ho"],
    "bb": ["ber", "sch", "ung", "keit", "pf", "ach", "über", "ein", "tz", "ge"],
    "cc": ["eau", "oi", "ée", "que", "ment", "ç", "aux", "elle", "ier", "on"],
    "dd": ["да", "ко", "ств", "ни", "ло", "пра", "же", "ый", "ть", "ре"],
}

# Column names the operators use themselves. Every operator must handle inputs that already contain them.
CLASHING_NAMES = (
    "node bucket tile component kept key size row row_key prediction recipe digest length start copies weight "
    "lines count probability log_odds site _block"
).split()


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def make_near_duplicate(text: str, *positions: int) -> str:
    """Return a copy of `text` with the words at the given positions replaced."""
    words = text.split(" ")
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with extra string `columns` and `CLASHING_NAMES`. IDs start at 0 by default."""
    table = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    table |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(table)).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("unrelated"))
    )


def make_shingles(text: str | None, size: int) -> list[str]:
    """Return the word shingles of `text` in order."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    ]


def label_connected_components(
    items: Sequence, are_linked: Callable[..., bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, using all-pairs comparison."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
