"""Packing documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

The algorithm keeps the counts of open sequences small and balanced across fill levels, so that nearly every document
fits an existing gap. It runs online: each task packs its own documents as it tokenizes them, and neither texts nor
token ids are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import (
    to_binary_array,
    limit_arrow_batch_size,
    decodable_text,
    sizes_to_offsets,
    concat_ranges,
)
from cabtally.llm.encoding import read_tokenizer, task_encoder
from cabtally.llm.tables import read_documents

register_pickle_by_value(__name__)

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
ID_BYTES = 4

# The low bits of a sequence id are a per-task counter, and the high bits hold the partition id.
TASK_SHIFT = 33


class SumOfSquaresPacker:
    """Online bin packer that greedily minimizes the sum of squared open-sequence counts per fill level."""

    def __init__(self, window: int) -> None:
        self.window = window
        self._opened = 0
        self._sequences_at: list[list[int]] = [[] for _ in range(window)]
        # Increase in the sum when a sequence reaches each level: (n + 1)**2 - n**2. Full sequences are not counted.
        self._growth = np.ones(window + 1, np.int64)
        self._growth[window] = 0
        # Decrease when a sequence leaves each level. New sequences leave level 0; a sentinel excludes empty levels.
        self._barred = np.iinfo(np.int64).min // 2
        self._relief = np.full(window, self._barred)
        self._relief[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and offset. Ties go to the highest fill level."""
        max_level = self.window - length
        level = max_level - int(
            (self._growth[length:] - self._relief[: max_level + 1])[::-1].argmin()
        )
        if level:
            sequence_id = self._sequences_at[level].pop()
            self._recount(level)
        else:
            sequence_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._sequences_at[level + length].append(sequence_id)
            self._recount(level + length)
        return sequence_id, level

    def _recount(self, level: int) -> None:
        count = len(self._sequences_at[level])
        self._growth[level] = 2 * count + 1
        self._relief[level] = 2 * count - 1 if count else self._barred


def pack(
    documents: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack it into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `ids` as
    little-endian 32-bit integers, its `sequence_id`, and its `offset` in that sequence. Only documents longer than the
    window are split, into full sequences and one remainder. Each partition is sorted longest first, so that short
    documents fill the remaining gaps and task retries produce the same packing regardless of input row order.

    A null or empty text produces one piece containing only `end_id`. Every row is packed, including duplicates and rows
    with a null id. Empty input returns no pieces. Other columns are ignored, regardless of their names.
    """
    if window < 1:
        raise ValueError(f"A sequence must hold a token, not {window}")
    limit_arrow_batch_size()
    texts = documents.select(
        F.col("doc_id").cast("bigint"), decodable_text().alias("text")
    )
    sorted_texts = texts.sortWithinPartitions(
        F.octet_length("text").desc(), "doc_id", "text"
    )
    pack_fn = partial(
        _pack_partition,
        definition=read_tokenizer(tokenizer_path),
        window=window,
        end_id=end_id,
    )
    first_sequence_id = F.shiftleft(F.spark_partition_id().cast("bigint"), TASK_SHIFT)
    return sorted_texts.withColumn("first_sequence", first_sequence_id).mapInArrow(
        pack_fn, PIECE_SCHEMA
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], definition: str, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(window)
    with task_encoder(definition) as encoder:
        for batch in batches:
            for block, ids, offsets in encoder.encode_blocks(batch["text"]):
                yield _place_pieces(
                    batch[block],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    packer,
                )


def _place_pieces(
    documents: pa.RecordBatch,
    ids: np.ndarray,
    token_counts: np.ndarray,
    packer: SumOfSquaresPacker,
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // packer.window)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * packer.window
    lengths = np.minimum(token_counts[doc_indices] - starts, packer.window)
    sequence_ids, offsets = np.array(
        [packer.place(length) for length in lengths.tolist()]
    ).T
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
            ),
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": documents["first_sequence"][0].as_py() + sequence_ids,
            "offset": offsets,
        }
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, unpadded token `length`, `piece_offsets` and `ids`.

    The ids are padded to `window` unless the length is a power of two, which already batches efficiently.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(window) * ID_BYTES
    )
    padded = F.rpad(
        ids, padded_bytes.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids with their CRC-32 checksum, producing a manifest for verifying a training set."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position and checksum of each piece."""
    return with_checksums(pack(read_documents(spark, sf_dir)))
