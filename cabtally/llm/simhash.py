"""SimHash near-duplicate detection with no false negatives, using covering LSH (Pagh, SODA 2016)."""

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import map_text_blocks, segment_ids
from cabtally.llm.buckets import (
    UnionFind,
    replicate_to_tiles,
    find_edges_in_tiles,
    with_duplicate_classes,
    with_components,
)
from cabtally.llm.shingles import word_shingles
from cabtally.llm.tables import read_documents
from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import materialize

register_pickle_by_value(__name__)

BITS = 64
SHINGLE_SEED = 42
MAX_HAMMING_RADIUS = 10

# Rows sampled per slice to detect skewed buckets. This affects only load balancing, never the result.
PROBES_PER_SLICE = 32

# Number of texts per batch when counting bit votes. Each text needs one counter per byte value.
TEXTS_PER_BATCH = 1024


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: each bit is 1 if it is set in the XXH64 of over half of the shingles."""
    return map_text_blocks(
        partial(_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles = word_shingles(texts, shingle_words)
    content = shingles.data.tobytes()
    shingle_bytes = (
        content[start:end]
        for start, end in zip(shingles.starts.data, shingles.ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(SHINGLE_SEED)),
        "<u8",
        len(shingles.starts),
    )
    batches = (
        shingles.offsets[start : start + TEXTS_PER_BATCH + 1]
        for start in range(0, len(texts), TEXTS_PER_BATCH)
    )
    return pa.array(
        np.concatenate(
            [
                _majority_bits(hashes[offsets[0] : offsets[-1]], offsets)
                for offsets in batches
            ]
        )
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Take the bitwise majority of each text's hashes. Counting bytes rather than bits is an eighth of the work."""
    counts = np.diff(offsets)
    bin_offsets = segment_ids(offsets) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def covering_masks(radius: int) -> list[int]:
    """Build signed 64-bit masks, each keeping about half the bits, so any `radius` bits are all cleared by some mask.

    Each bit position is assigned a nonzero vector of `radius + 1` bits, and the mask for a vector v keeps the
    positions whose dot product with v is odd. Any `radius` vectors are all orthogonal to some nonzero v over GF(2).
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {MAX_HAMMING_RADIUS}, since each bit of it doubles the tables"
        )
    vectors = np.arange(1, 2 ** (radius + 1))
    position_vectors = np.resize(np.random.default_rng(0).permutation(vectors), BITS)
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int, slice_rows: int = 1024
) -> DataFrame:
    """Return enough edges to connect every pair of distinct fingerprints (`node`) within Hamming distance `radius`."""
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in covering_masks(radius)
    ]
    bucket = F.explode(F.array(*buckets)).alias("bucket")
    samples_per_slice = min(PROBES_PER_SLICE, slice_rows)
    skewed_buckets = Lookup.of(
        nodes.sample(samples_per_slice / slice_rows, seed=0)
        .select(bucket)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / samples_per_slice).alias("slices"))
        .where("slices > 1")
    )
    bucketed_df = skewed_buckets.join_to(
        nodes.select("node", bucket), ["bucket"], "left"
    ).fillna({"slices": 1})
    tiled_df = replicate_to_tiles(
        bucketed_df, F.pmod(F.xxhash64("node"), "slices"), F.col("slices")
    )
    return find_edges_in_tiles(
        tiled_df.select("tile", "node"), partial(_find_hamming_pairs, radius=radius)
    )


def _find_hamming_pairs(rows: pa.Table, radius: int) -> np.ndarray:
    """Connect fingerprints within `radius` by comparing each tile's rows at growing offsets, vectorized over tiles."""
    tiles = rows["tile"].to_numpy()
    nodes = rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    union_find = UnionFind(len(nodes))
    indices = np.arange(len(nodes))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - indices - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        union_find.unite(matches, matches + offset)
    return union_find.links(nodes)


def simhash_classes(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    slice_rows: int = 1024,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint`, `class_id` (the smallest id in the cluster), `class_size`,
    `kept` (whether the row has that id) and the `carry` columns. Fingerprints are deduplicated first, so duplicates add
    no search cost. `slice_rows` limits how much of a bucket one task holds and does not affect the result.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Text is never truncated. Rows with null
    or duplicate ids are included as is, and a cluster with only null ids has a null `class_id`. Empty input gives an
    empty result. A tied vote gives a 0 bit. Other columns are ignored, regardless of their names.
    """
    hashed_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("node"), *carry)
    )
    edges = find_hamming_edges(
        materialize(hashed_df.select("node").distinct()), radius, slice_rows
    )
    classes = with_duplicate_classes(
        with_components(hashed_df, edges)
    ).withColumnRenamed("node", "fingerprint")
    return classes.select(
        "doc_id",
        "fingerprint",
        "class_id",
        "class_size",
        "kept",
        *hashed_df.columns[2:],
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    return simhash_classes(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.col("class_id").alias("component_id"),
        F.col("class_size").alias("component_size"),
        "kept",
    )
