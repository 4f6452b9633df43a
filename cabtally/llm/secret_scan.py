"""Secret detection in text: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained on labelled findings with Spark ML, and its trees are then compiled to SQL expressions. A scan
therefore uses only built-in functions, and no text leaves the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtally.functions.evaluation import evaluate_once
from cabtally.sources.scratch import materialize

# A candidate is an assigned value of at least 6 characters, or a key-like string of at least 16 characters.
ASSIGNED_VALUE = r"""[=:][ \t]?["']?(?!//)(?:[^\s"'`,;:=()\[\]]{6,}+={0,2})"""
LONG_RUN = r"(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
CANDIDATE = f"{ASSIGNED_VALUE}|{LONG_RUN}"
ASSIGNMENT = r"""^[=:][ \t]?["']?"""

CONTEXT_CHARACTERS = 48
FRAGMENT_LETTERS = 4

# Keywords that indicate a credential, a harmless identifier and a placeholder, respectively.
SECRET_WORDS = (
    "auth|bearer|credential|key|pass(?:phrase|wd|word)?|private|pwd|secret|token"
)
HARMLESS_WORDS = r"build|checksum|commit|digest|etag|hash|(?:\b|_|gu|uu)id|integrity|md5|revision|sha\d*|version"
PLACEHOLDER_WORDS = (
    r"change_?me|dummy|example|fake|placeholder|redacted|sample|your|xxx|[<{]"
)

# Path patterns for files that contain dummy values or checksums, and for configuration files.
HARMLESS_PATHS = (
    r"(?:^|[/_.-])(?:docs?|examples?|fixtures?|lock|samples?|sum|tests?)(?:$|[/_.-])"
)
CONFIG_PATHS = r"conf|credentials|secrets|settings|\.(?:env|ini|properties|toml|ya?ml)$"


def find_candidates(documents: DataFrame) -> DataFrame:
    """Extract every `candidate` from `text`, with its `doc_id`, `path`, `start` and the context `before` and `after`.

    `start` is a zero-based offset in code points. The context stops at the neighbouring candidates.
    """
    split_df = documents.select(
        "doc_id",
        "path",
        F.monotonically_increasing_id().alias("row_number"),
        "text",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("matches"),
    ).withColumn("gaps", F.when(F.size("matches") > 0, F.split("text", CANDIDATE)))
    parts = F.expr("arrays_zip(matches, gaps, slice(gaps, 2, size(matches)))")
    exploded_df = split_df.select(
        "doc_id", "path", "row_number", F.posexplode(parts).alias("place", "part")
    )
    match, gap, next_gap = (F.col("part")[name] for name in ("matches", "gaps", "2"))
    assignment = F.regexp_extract(match, ASSIGNMENT, 0)
    candidates = exploded_df.where(match.isNotNull()).select(
        "doc_id",
        "path",
        "row_number",
        "place",
        (F.length(gap) + F.length(match)).alias("advance"),
        F.substr(match, F.length(assignment) + 1).alias("candidate"),
        F.right(F.concat(gap, assignment), F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.left(next_gap, F.lit(CONTEXT_CHARACTERS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("row_number").orderBy("place"))
    return candidates.select(
        "doc_id",
        "path",
        (end - F.length("candidate")).alias("start"),
        "candidate",
        "before",
        "after",
    )


def common_words(documents: DataFrame, size: int = 5000) -> list[str]:
    """Return the `size` most frequent words in the corpus that have four or more lowercase ASCII letters."""
    words = F.regexp_extract_all(
        "text", F.lit(rf"(?<!\S)[a-z]{{{FRAGMENT_LETTERS},20}}+(?![^\s.,])"), 0
    )
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def _features(dictionary: Sequence[str]) -> list[Column]:
    """Build the feature columns used to classify a candidate."""
    candidate, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "before", "after", "path")
    )

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / F.greatest(
            F.length(candidate), F.lit(1)
        )

    def has_match(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    char_stats = [
        F.length(candidate),
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[^A-Za-z0-9]"),
        match_rate("[g-zG-Z]"),
    ]
    transitions = [
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
    ]
    lexical = [
        _dictionary_coverage(dictionary),
        has_match(candidate, PLACEHOLDER_WORDS),
    ]
    path_flags = [has_match(path, HARMLESS_PATHS), has_match(path, CONFIG_PATHS)]
    context_flags = [
        has_match(before, rf"(?:{SECRET_WORDS})s?\W*$"),
        has_match(before, rf"(?:{HARMLESS_WORDS})\W*$"),
        has_match(before, r"[=:]\W*$"),
        has_match(F.concat_ws(" ", before, after), SECRET_WORDS),
        has_match(
            F.concat_ws(" ", before, after), rf"(?<![@.\w])(?:{PLACEHOLDER_WORDS})"
        ),
    ]
    return [
        feature.cast("double")
        for feature in (
            *char_stats,
            *transitions,
            *lexical,
            *path_flags,
            *context_flags,
        )
    ]


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of a candidate's 4-grams found in dictionary words. This also detects concatenated words."""
    ngram_pattern = f"(?=([a-z]{{{FRAGMENT_LETTERS}}}))"
    known_ngrams = ", ".join(
        f"'{ngram}'"
        for ngram in sorted(
            {"", *re.findall(ngram_pattern, " ".join(dictionary).lower())}
        )
    )
    ngrams = f"regexp_extract_all(lower(candidate), '{ngram_pattern}', 1)"
    match_count = F.expr(
        f"array_size(filter({ngrams}, fragment -> fragment IN ({known_ngrams})))"
    )
    return F.zeroifnull(
        match_count / F.greatest(F.length("candidate") - FRAGMENT_LETTERS + 1, F.lit(1))
    )


@dataclass(frozen=True)
class SecretForest:
    """A trained forest: its `dictionary`, and its `trees` as SQL over the features, each returning 1 for a secret."""

    dictionary: Sequence[str]
    trees: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add `probability`: the fraction of trees that classify a candidate as a secret, or 1 with no trees."""
        features = {
            f"feature_{index}": feature
            for index, feature in enumerate(_features(self.dictionary))
        }
        features_df = candidates.select(
            F.struct("*").alias("row"), evaluate_once(features)
        )
        votes = F.expr(
            f"aggregate(array({', '.join(self.trees) or '1D'}), 0D, (total, vote) -> total + vote)"
        )
        scored_df = features_df.select("row", evaluate_once({"votes": votes}))
        probability = F.col("votes") / max(len(self.trees), 1)
        return scored_df.select(
            F.col("row").withField("probability", probability).alias("row")
        ).select("row.*")


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 50_000,
) -> SecretForest:
    """Train a forest on up to `max_findings` labelled findings (`candidate`, `before`, `after`, `path`, `is_secret`).

    Unlabelled findings are skipped, and other nulls are treated as empty strings. With no labelled findings, the
    forest has no trees and filters nothing out.
    """
    labelled_df = findings.where("is_secret IS NOT NULL").select(
        "candidate", "before", "after", "path", "is_secret"
    )
    if labelled_df.isEmpty():
        return SecretForest(dictionary, [])
    sampled_df = labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(
        max_findings
    )
    features = array_to_vector(F.array(*_features(dictionary))).alias("features")
    train_df = materialize(
        sampled_df.select(features, F.col("is_secret").cast("double").alias("label"))
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
    ).fit(train_df)
    return SecretForest(
        dictionary,
        [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        ],
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of a tree's `toDebugString` to a SQL expression."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(feature_{feature} <= {threshold}D, {left}, {right})"


def scan_secrets(
    documents: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Scan documents (`doc_id`, `path`, `text`) for secrets, keeping candidates that score at least `threshold`.

    Returns one row per finding: `doc_id`, `path`, `start` (zero-based) and `length` in code points, `probability`,
    and a `hint` with its first few characters. The secret itself is omitted so that the report can be shared.

    Null or empty text yields no findings, and text is never truncated. A null path is treated as neutral. Duplicate
    rows and rows with a null id each produce their own findings. Empty input gives an empty result.
    Other columns are ignored, regardless of their names.
    """
    findings = forest.score(find_candidates(documents)).where(
        F.col("probability") >= threshold
    )
    hint = F.expr("left(candidate, least(length(candidate) DIV 4, 4))").alias("hint")
    return findings.select(
        "doc_id",
        "path",
        "start",
        F.length("candidate").alias("length"),
        "probability",
        hint,
    )
