"""MinHash signatures and near-duplicate detection with LSH banding (Broder, 1997)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import (
    to_binary_array,
    block_ranges,
    sizes_to_offsets,
    map_text_blocks,
    text_or_empty,
)
from cabtally.llm.buckets import (
    UnionFind,
    replicate_to_tiles,
    find_edges_in_tiles,
    with_duplicate_classes,
    with_components,
)
from cabtally.llm.rows import row_key
from cabtally.llm.shingles import word_shingles
from cabtally.llm.tables import read_documents
from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import materialize

register_pickle_by_value(__name__)

VALUE_BYTES = 4
EMPTY_SIGNATURE_VALUE = 2**32 - 1

# Per-row overhead added to a text's byte size when slicing a bucket. It also bounds the row count of a slice.
ROW_BYTES = 1024


@dataclass(frozen=True)
class MinHash:
    """A family of permutations of shingle hashes. A signature holds a text's minimum hash under each permutation.

    With the defaults, two texts at a Jaccard similarity of 0.8 share one of the 25 bands in all but 5 of 100,000 cases.
    """

    shingle_words: int = 5
    permutations: int = 128
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.band_rows <= self.permutations:
            raise ValueError(
                "A shingle needs a word, and a band from one to all of the permutations"
            )

    def signature(self, text: Column | str) -> Column:
        """Return the binary signature of the full text. Null, empty and blank texts get one with all bits set."""
        return map_text_blocks(self._signatures, text, "binary")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two signatures agree."""
        starts = F.sequence(
            F.lit(1), F.lit(self.permutations * VALUE_BYTES), F.lit(VALUE_BYTES)
        )
        matches = F.filter(
            starts,
            lambda i: F.substring(left, i, VALUE_BYTES)
            == F.substring(right, i, VALUE_BYTES),
        )
        return F.size(matches) / self.permutations

    def buckets(self, signature: Column | str) -> Column:
        """Return one LSH bucket hash for each band of a signature."""
        width = self.band_rows * VALUE_BYTES
        bands = range(self.permutations // self.band_rows)
        return F.array(
            *[
                F.xxhash64(F.lit(band), F.substring(signature, band * width + 1, width))
                for band in bands
            ]
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        """Compute signatures using the multiply-shift universal family: (a * x + b) mod 2**32, with odd a."""
        shingles = word_shingles(texts, self.shingle_words)
        hashes = shingles.hashes().astype(np.uint32)
        has_words = np.diff(shingles.offsets) > 0
        starts = shingles.offsets[:-1][has_words]
        factors, addends = np.random.RandomState(self.seed).randint(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        min_hashes = np.empty((self.permutations, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for factor, addend, permutation_mins in zip(factors | 1, addends, min_hashes):
            np.multiply(hashes, factor, out=permuted)
            permuted += addend
            np.minimum.reduceat(permuted, starts, out=permutation_mins)
        signatures = np.full(
            (len(texts), self.permutations), EMPTY_SIGNATURE_VALUE, ">u4"
        )
        signatures[has_words] = min_hashes.T
        return to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * self.permutations
        )


def compare_texts(
    rows: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    family: MinHash = MinHash(),
) -> DataFrame:
    """Replace text columns with their signatures and estimate the similarity of each of `other_cols` to `text_col`.

    The similarity for column NAME is written to NAME_likeness, overwriting any existing column of that name. Null texts
    are treated as empty.
    """
    signatures = rows.withColumns(
        {name: family.signature(name) for name in (text_col, *other_cols)}
    )
    return signatures.withColumns(
        {f"{name}_likeness": family.likeness(text_col, name) for name in other_cols}
    )


def minhash_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    family: MinHash = MinHash(),
    slice_bytes: int = 1024 * 1024,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Two documents have an edge if they share an LSH band and their exact Jaccard similarity is at least `threshold`.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in the cluster), `class_size`, `kept` (whether
    the row has that id) and the `carry` columns. Exact duplicates are merged first. Each bucket is then compared with
    one pivot text, which resolves large groups of near duplicates in linear time. If a bucket still spans several
    components, all its cross-component pairs are checked so that no edge is missed. A task holds about twice
    `slice_bytes` of a bucket.

    Null, empty and blank texts form one cluster. Texts are never truncated. Rows with null or duplicate ids are
    processed as is, and a cluster with only null ids has a null `class_id`. Empty input returns an empty result. Other
    columns are ignored, regardless of their names.
    """
    rows = _group_exact_duplicates(documents, family, carry)
    distinct = rows.where("node = row_number")
    entries = _shared_buckets(
        distinct.select("node", "weight", F.explode("buckets").alias("bucket"))
    )
    candidates = Lookup.of(
        distinct.join(entries.select("node").distinct(), "node").select(
            "node", "row_key"
        )
    )
    texts = _join_candidate_texts(candidates, documents)

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        tiled_texts = Lookup.of(
            assignments.select("tile", "node", "component", "probes")
        ).join_to(texts, ["node"])
        return find_edges_in_tiles(
            tiled_texts,
            partial(_find_similar_pairs, family=family, threshold=threshold),
        )

    nodes = with_components(
        candidates.table.select("node"),
        verify_candidates(_assign_pivot_tiles(entries, slice_bytes)),
    )
    nodes = candidates.no_larger(materialize(nodes))
    non_pivot_entries = nodes.join_to(entries.where("node != pivot"), ["node"])
    remaining_edges = verify_candidates(
        _assign_cross_component_tiles(non_pivot_entries, slice_bytes)
    )

    merged = nodes.join_to(rows, ["node"], "left").selectExpr(
        "doc_id", "coalesce(component, node) AS node", "carried"
    )
    classes = with_duplicate_classes(with_components(merged, remaining_edges))
    return classes.select("class_id", "class_size", "kept", "carried.*").select(
        "doc_id",
        "class_id",
        "class_size",
        "kept",
        *rows.schema["carried"].dataType.names[1:],
    )


def _group_exact_duplicates(
    documents: DataFrame, family: MinHash, carry: Sequence[Column]
) -> DataFrame:
    """Compute each row's LSH `buckets` and set its `node` to the lowest `row_number` among rows with the same text."""
    hashed = documents.select(
        "doc_id",
        row_key(),
        F.struct("doc_id", *carry).alias("carried"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        (F.zeroifnull(F.octet_length("text")) + ROW_BYTES).alias("weight"),
        family.signature("text").alias("buckets"),
    )
    derived_cols = {
        "buckets": family.buckets("buckets"),
        "row_number": F.monotonically_increasing_id(),
    }
    rows = materialize(hashed.withColumns(derived_cols))
    digest_groups = rows.groupBy("digest").agg(
        F.min("row_number").alias("node"), F.count("*").alias("rows")
    )
    merged = Lookup.of(digest_groups.where("rows > 1").drop("rows")).join_to(
        rows, ["digest"], "left"
    )
    return merged.withColumn("node", F.coalesce("node", "row_number"))


def _join_candidate_texts(candidates: Lookup, documents: DataFrame) -> DataFrame:
    """Return the `text` of each candidate `node`. Texts are shuffled only if duplicate rows have to be removed."""
    keyed = documents.select(row_key(), text_or_empty().alias("text"))
    texts = materialize(
        candidates.join_to_few(keyed, ["row_key"]).select("node", "text")
    )
    return (
        texts
        if texts.count() == candidates.table.count()
        else materialize(texts.distinct())
    )


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets with more than one text, adding each bucket's lowest node as `pivot`."""
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("texts")
    )
    return materialize(
        Lookup.of(bucket_stats.where("texts > 1").drop("texts")).join_to(
            entries, ["bucket"]
        )
    )


def _assign_pivot_tiles(entries: DataFrame, slice_bytes: int) -> DataFrame:
    """Assign each text to one tile per pivot, deduplicating across bands, and replicate each pivot to all its tiles."""
    members = materialize(
        entries.where("node != pivot").select("pivot", "node", "weight").distinct()
    )
    pivots = Lookup.of(
        members.groupBy("pivot").agg(
            F.ceil(F.sum("weight") / slice_bytes).alias("slices")
        )
    )
    sliced = pivots.join_to(members, ["pivot"]).selectExpr(
        "pivot", "node", "pmod(xxhash64(node), slices) AS slice"
    )
    pivot_replicas = pivots.table.selectExpr(
        "pivot", "pivot AS node", "explode(sequence(0, slices - 1)) AS slice"
    )
    return sliced.unionByName(pivot_replicas).selectExpr(
        "xxhash64(pivot, slice) AS tile",
        "node",
        "node AS component",
        "node = pivot AS probes",
    )


def _assign_cross_component_tiles(entries: DataFrame, slice_bytes: int) -> DataFrame:
    """Assign tiles covering all pairs in a bucket, except those within its largest component, which may be huge."""
    component_weights = entries.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    mixed_buckets = Lookup.of(
        component_weights.groupBy("bucket")
        .agg(
            F.max_by("component", "weight").alias("heaviest"),
            F.ceil((F.sum("weight") - F.max("weight")) / slice_bytes).alias(
                "probing_slices"
            ),
            F.ceil(F.max("weight") / slice_bytes).alias("resting_slices"),
            (F.sum("weight") <= 2 * slice_bytes).alias("fits"),
        )
        .where("probing_slices > 0")
    )
    flagged = mixed_buckets.join_to(entries, ["bucket"]).withColumn(
        "probes", F.expr("component != heaviest")
    )
    slice_expr = """CASE WHEN fits THEN 0 WHEN probes THEN pmod(xxhash64(node), probing_slices)
        ELSE probing_slices + pmod(xxhash64(node), resting_slices) END"""
    fanout_expr = "CASE WHEN fits THEN 1 WHEN probes THEN probing_slices + resting_slices ELSE probing_slices END"
    return replicate_to_tiles(flagged, F.expr(slice_expr), F.expr(fanout_expr))


def _find_similar_pairs(
    rows: pa.Table, family: MinHash, threshold: float
) -> np.ndarray:
    """Return edges between the components of similar texts. Each probe is compared with its whole tile at once."""
    components, component_indices = np.unique(
        rows["component"].to_numpy(), return_inverse=True
    )
    union_find = UnionFind(len(components))
    is_probe = rows["probes"].to_numpy()
    tile_starts = np.unique(rows["tile"].to_numpy(), return_index=True)[1]
    for start, end in pairwise([*tile_starts.tolist(), len(rows)]):
        tile_components = component_indices[start:end]
        if np.ptp(union_find.roots[tile_components]) == 0:
            continue
        shingle_sets = _ShingleSets(
            rows["text"][start:end].combine_chunks(), family.shingle_words
        )
        for probe in np.flatnonzero(is_probe[start:end]):
            similar = tile_components[shingle_sets.similarities(probe) >= threshold]
            union_find.unite(similar, np.full_like(similar, tile_components[probe]))
    return union_find.links(components)


class _ShingleSets:
    """Dictionary-encoded shingle sets for a small batch of texts. A text without words gets a sentinel shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        sets = []
        for block in block_ranges(texts):
            shingles = word_shingles(texts[block], shingle_words)
            hashes_per_text = np.split(shingles.hashes(), shingles.offsets[1:-1])
            sets += [
                pa.array(hashes if len(hashes) else [0], pa.uint64()).unique()
                for hashes in hashes_per_text
            ]
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._offsets = sizes_to_offsets(self._sizes)
        encoded = pa.concat_arrays(sets).dictionary_encode()
        self._shingles = encoded.indices.to_numpy().astype(np.intp)
        self._distinct = len(encoded.dictionary)

    def similarities(self, text_index: int) -> np.ndarray:
        """Return the Jaccard similarity between the text at `text_index` and every text in the batch."""
        in_text = np.zeros(self._distinct, np.int32)
        in_text[
            self._shingles[self._offsets[text_index] : self._offsets[text_index + 1]]
        ] = 1
        intersection_sizes = np.add.reduceat(
            in_text[self._shingles], self._offsets[:-1], dtype=np.int32
        )
        return intersection_sizes / (
            self._sizes + self._sizes[text_index] - intersection_sizes
        )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return minhash_classes(read_documents(spark, sf_dir))
