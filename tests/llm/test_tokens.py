"""Test encoding, token statistics and sequence packing against reference tokenization of each full text."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabtally.llm import encoding
from cabtally.llm.encoding import Encoder, read_tokenizer
from cabtally.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack,
    packed_pieces,
)
from cabtally.llm.tables import read_documents
from cabtally.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_length_histogram,
    truncated_totals,
)
from cabtally.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import corpus, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'-!s1é語😀",
    " ",
    " ",
    "the",
    "'ll",
    "...",
    "<|endoftext|>",
    "<|end",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one",
    "one",
    prose(1, 40_000, "bb"),
    "x" * 30_000,
    *map(prose, range(20)),
]


@cache
def tokenizer(path=None):
    return Tokenizer.from_str(read_tokenizer(path))


@cache
def shared_encoder():
    return Encoder(read_tokenizer())


def ids_of(text, path=None):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    blocks = encoder.encode_blocks(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for _, ids, offsets in blocks
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(shared_encoder(), texts) == list(map(ids_of, texts))


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_under_cache_eviction(monkeypatch, file_name):
    monkeypatch.setattr(encoding, "ENCODING_BLOCK_BYTES", 500)
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 100)
    path = f"{os.environ['TOKENIZER_DIR']}/{file_name}"
    texts = [prose(seed % 7, 50, "cc") for seed in range(30)]
    assert encode_texts(Encoder(read_tokenizer(path)), texts) == [
        ids_of(text, path) for text in texts
    ]


def test_histogram_yields_totals_quantiles_and_truncation_stats(spark, as_if_huge):
    lengths = sorted(len(ids_of(text)) for text in EDGE_CASE_TEXTS)
    histogram = materialize(
        length_histogram(corpus(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)))
    )
    assert collect_sorted_rows(histogram, "length", "documents") == sorted(
        Counter(lengths).items()
    )
    assert set(collect_sorted_rows(histogram, "total_documents", "total_tokens")) == {
        (len(lengths), sum(lengths))
    }

    limits = [*range(260), 2048, lengths[-1], 10**9]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(min(length, limit) for length in lengths),
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]
    quantiles = [0.0, 0.1, 0.5, 0.9, 1.0]
    expected = [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)), 1) - 1])
        for quantile in quantiles
    ]
    assert collect_sorted_rows(length_quantiles(histogram, quantiles)) == expected


def test_quantile_at_integer_rank_is_not_rounded_up(spark, small_dir):
    lengths = sorted(
        len(ids_of(text))
        for (text,) in collect_sorted_rows(read_documents(spark, small_dir), "text")
    )
    actual = dict(
        collect_sorted_rows(
            token_length_histogram(spark, small_dir).selectExpr(
                "explode(quantiles)", "length"
            )
        )
    )
    assert [actual[percent / 100] for percent in (10, 50, 90)] == [
        lengths[-(-len(lengths) * percent // 100) - 1] for percent in (10, 50, 90)
    ]


def test_empty_corpus_yields_empty_statistics_and_packing(spark):
    histogram = length_histogram(corpus(spark, []))
    assert (
        histogram.isEmpty()
        and truncated_totals(histogram, [5]).isEmpty()
        and pack(corpus(spark, [])).isEmpty()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(levels):
        return sum(count**2 for level, count in Counter(levels).items() if level < 12)

    packer, fill_levels = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = [
            {**fill_levels, key: level + length}
            for key, level in {**fill_levels, "new": 0}.items()
            if level + length <= 12
        ]
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length
        assert fill_levels[sequence_id] <= 12 and sum_of_squares(
            fill_levels.values()
        ) == min(sum_of_squares(candidate.values()) for candidate in candidates)


def test_online_packing_has_low_padding_overhead():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(128)
    lengths = [rng.randint(1, 80) for _ in range(20_000)]
    assert len({packer.place(length)[0] for length in lengths}) * 128 < 1.005 * sum(
        lengths
    )


def test_sequences_round_trip_and_are_padded_unless_length_is_power_of_two(
    spark, as_if_huge
):
    doc_ids = [0, 1, 2, 3, 3, None, *range(6, len(EDGE_CASE_TEXTS))]
    pieces = materialize(pack(corpus(spark, EDGE_CASE_TEXTS, doc_ids), window=100))
    sequences = {}
    for sequence_id, length, _, content in collect_sorted_rows(
        assemble_sequences(pieces, window=100, pad_id=7)
    ):
        tokens = np.frombuffer(content, "<u4").tolist()
        assert tokens[length:] == (
            [] if length.bit_count() == 1 else [7] * (100 - length)
        )
        sequences[sequence_id] = tokens[:length]

    restored = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        pieces, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    for doc_id, text in zip(doc_ids, EDGE_CASE_TEXTS):
        expected[doc_id] += [*ids_of(text), 1]
    assert restored == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))
    assert pieces.where("doc_tokens <= 100 AND length != doc_tokens").isEmpty()


def test_packing_is_independent_of_row_order_within_partition(spark):
    texts = [prose(seed, 5 + seed % 9) for seed in range(60)]
    forward_df = corpus(spark, texts)
    reversed_df = corpus(spark, texts[::-1], range(59, -1, -1))
    assert collect_sorted_rows(pack(forward_df.coalesce(1), 64)) == collect_sorted_rows(
        pack(reversed_df.coalesce(1), 64)
    )


def test_sample_corpus_packs_contiguously_with_little_padding(spark, small_dir):
    documents = collect_sorted_rows(read_documents(spark, small_dir), "doc_id", "text")
    tokens_by_doc = {doc_id: [*ids_of(text), 1] for doc_id, text in documents}
    pieces = packed_pieces(spark, small_dir)
    fill_levels = Counter()
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
    )
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
    ) in collect_sorted_rows(pieces, *columns):
        assert (offset, doc_tokens) == (
            fill_levels[sequence_id],
            len(tokens_by_doc[doc_id]),
        )
        assert crc == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        fill_levels[sequence_id] += length
    assert max(fill_levels.values()) <= 2048
    assert (
        sum(map(len, tokens_by_doc.values()))
        == fill_levels.total()
        > 0.97 * 2048 * len(fill_levels)
    )
