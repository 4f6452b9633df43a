"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its *recipe*: the ordered list of its chunk ids,
under 1% of its size. Chunks with a unique digest are never read again. The rest are compared byte by byte, so equal
ids guarantee equal chunks and equal recipes guarantee equal texts.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import to_byte_buffer, map_text_blocks, text_or_empty
from cabtally.llm.rows import row_key
from cabtally.llm.tables import read_documents
from cabtally.operators.joins import Lookup
from cabtally.sources.scratch import materialize

register_pickle_by_value(__name__)

# Window size and odd multiplier of the rolling hash that determines chunk boundaries.
WINDOW_BYTES = 16
ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Minimum and maximum chunk size as multiples of the target size. The last chunk of a text may be shorter.
SHORTEST_SHARE, LONGEST_SHARE = 0.25, 8


def content_chunks(
    text: Column | str, chunk_bytes: int = 2048, digest_bits: int = 64
) -> Column:
    """Split a text's UTF-8 bytes into content-defined chunks, returning the `start`, `length` and `digest` of each."""
    chunk_fn = partial(_chunk_texts, chunk_bytes=chunk_bytes, digest_bits=digest_bits)
    return map_text_blocks(
        chunk_fn, text, "array<struct<start: int, length: int, digest: bigint>>"
    )


def _chunk_texts(texts: pa.Array, chunk_bytes: int, digest_bits: int) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    buf = data.tobytes()
    bounds = _cuts(
        _find_chunk_boundaries(buf, chunk_bytes), offsets.tolist(), chunk_bytes
    )
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(buf[start:end])
            for start, end in zip(bounds, bounds[1:])
        ],
        np.uint64,
    )
    chunk_offsets = np.searchsorted(bounds, offsets)
    starts = np.array(bounds[:-1]) - np.repeat(offsets[:-1], np.diff(chunk_offsets))
    fields = (
        starts.astype(np.int32),
        np.diff(bounds).astype(np.int32),
        (digests >> (64 - digest_bits)).view(np.int64),
    )
    return pa.ListArray.from_arrays(
        chunk_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "digest"])
    )


def _find_chunk_boundaries(content: bytes, target_size: int) -> list[int]:
    """Return candidate boundaries: the end offsets of windows that hash into the lowest 1/`target_size` of values."""
    if len(content) < WINDOW_BYTES:
        return []
    half_size = WINDOW_BYTES // 2
    multiplier = np.uint64(ROLLING_HASH_MULTIPLIER)
    half_windows = np.ndarray(len(content) - half_size + 1, "<u8", content, strides=1)
    hashes = (
        half_windows[:-half_size] * multiplier + half_windows[half_size:]
    ) * multiplier
    return (
        np.flatnonzero(hashes <= (2**64 - 1) // target_size) + WINDOW_BYTES
    ).tolist()


def _cuts(candidates: list[int], offsets: list[int], chunk_bytes: int) -> list[int]:
    """End each chunk at the first candidate that meets the minimum size, capped by the maximum size and the text end.

    The minimum is at least one hash window, so a selected window never spans two texts.
    """
    min_size = max(int(chunk_bytes * SHORTEST_SHARE), WINDOW_BYTES)
    max_size = max(chunk_bytes * LONGEST_SHARE, min_size)
    bounds = [0]
    candidate_iter = iter(candidates)
    candidate = 0
    for text_end in offsets[1:]:
        while bounds[-1] < text_end:
            while candidate < bounds[-1] + min_size:
                candidate = next(candidate_iter, offsets[-1] + min_size)
            bounds.append(min(candidate, bounds[-1] + max_size, text_end))
    return bounds


def build_chunk_recipes(
    documents: DataFrame,
    chunk_bytes: int = 2048,
    digest_bits: int = 64,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `recipe` and `carry` columns. Chunks share an id if and only if they are equal.

    A chunk id consists of a `digest` and a `variant`, which is 0 unless different chunks collide on that digest.
    """
    chunks = content_chunks("text", chunk_bytes, digest_bits).alias("chunks")
    chunked_docs = materialize(
        documents.select(row_key().alias("owner"), chunks, "doc_id", *carry)
    )
    chunk_refs = chunked_docs.select("owner", F.inline("chunks"))
    duplicate_digests = Lookup.of(
        chunk_refs.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = Lookup.of(
        duplicate_digests.join_to(chunk_refs, ["digest"], "semi").distinct()
    )

    contents = documents.select(
        row_key().alias("owner"), F.col("text").cast("binary").alias("content")
    )
    candidate_chunks = candidates.join_to_few(contents, ["owner"]).selectExpr(
        "owner", "start", "digest", "substring(content, start + 1, length) AS bytes"
    )
    docs_with_variants = _resolve_digest_collisions(candidate_chunks).join_to(
        chunked_docs, ["owner"], "left"
    )
    recipe_sql = "transform(chunks, chunk -> struct(chunk.digest, coalesce(variants[chunk.start], 0) AS variant))"
    return docs_with_variants.select(
        "doc_id", F.expr(recipe_sql).alias("recipe"), *chunked_docs.columns[3:]
    )


def _resolve_digest_collisions(chunks: DataFrame) -> Lookup:
    """Return a map from chunk start to variant for each `owner`, covering only colliding chunks with variant > 0.

    Chunks are deduplicated map-side, so each task shuffles a distinct chunk once. Only digests are shuffled after that.
    """
    distinct_chunks = chunks.select("digest", "bytes").distinct()
    collisions = Lookup.of(
        distinct_chunks.groupBy("digest").count().where("count > 1").select("digest")
    )
    # In the common case of no collisions, Catalyst prunes this second scan of the texts from the plan.
    colliding_chunks = collisions.join_to(
        chunks.where(F.lit(not collisions.table.isEmpty())), ["digest"], "semi"
    )
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("bytes")) - 1
    ranked_chunks = (
        colliding_chunks.select("digest", "bytes")
        .distinct()
        .withColumn("variant", variant)
    )
    variant_chunks = colliding_chunks.join(
        ranked_chunks.where("variant > 0"), ["digest", "bytes"]
    )
    variants = F.collect_set(F.struct("start", "variant")).alias("variants")
    variants_by_owner = Lookup.of(variant_chunks.groupBy("owner").agg(variants))
    return variants_by_owner.select(
        "owner", F.map_from_entries("variants").alias("variants")
    )


def find_exact_duplicates(
    documents: DataFrame,
    chunk_bytes: int = 2048,
    digest_bits: int = 64,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns. Neither
    `chunk_bytes` nor `digest_bits` affects the result, since hash collisions are detected and resolved.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows each count
    towards the group size, and are all `kept` if they have the largest id. A null id is kept only if its group has no
    non-null id. Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    recipes = build_chunk_recipes(documents, chunk_bytes, digest_bits, carry)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        Lookup.of(groups.where("group_size > 1"))
        .join_to(recipes, ["recipe"], "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            *recipes.columns[2:],
        )
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicate documents and report which one to keep in each group."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_documents(spark, sf_dir), carry=[digest])
