"""Encode texts to token ids that exactly match the `tokenizers` library with `add_special_tokens=False`.

Tokenization is by far the most expensive step of counting and packing, and nearly all words are repeats.
A byte-level BPE tokenizer never merges across word boundaries, so texts are split into words and each task caches
the token ids of every distinct word. For any other kind of tokenizer, texts are encoded without splitting.
"""

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import (
    to_binary_array,
    to_byte_buffer,
    block_ranges,
    release_freed_memory,
)

register_pickle_by_value(__name__)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

ENCODING_BLOCK_BYTES = 2 * 1024 * 1024
TOKENIZER_CALL_BYTES = 32 * 1024

# A task's word cache is cleared when it exceeds either of these limits.
REMEMBERED_WORDS = 1_000_000
WORD_CACHE_BYTES = 16 * 1024 * 1024

# Byte classes used to find word boundaries. Non-ASCII whitespace starts with one of four UTF-8 lead bytes.
OTHER, BLANK, MAYBE_BLANK, LETTER, STOP = range(5)
_KINDS = {
    **dict.fromkeys([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3], MAYBE_BLANK),
    **dict.fromkeys(b" ", BLANK),
    **dict.fromkeys(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", LETTER),
    **dict.fromkeys(b'!"#$%&()*+,-./:;=?', STOP),
}
BYTE_KINDS = bytes(_KINDS.get(byte, OTHER) for byte in range(256))


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level tokenizer in TOKENIZER_DIR.

    Only the driver needs the file, since the definition is serialized with the tasks.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


class Encoder:
    """A tokenizer with a cache of encoded words. Each task creates one and reuses it for all its texts."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts_words = _never_merges_across_words(config)
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile(
            b"|".join(map(re.escape, added_tokens)) or b"(?!)"
        )
        self._forget()

    def encode_blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and per-text token offsets for each block of texts."""
        for row_slice in block_ranges(texts, ENCODING_BLOCK_BYTES):
            data, offsets = to_byte_buffer(texts[row_slice])
            bounds = self._cuts(data, offsets)
            words = to_binary_array(data, bounds).dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices)
            release_freed_memory()
            yield row_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[
                np.searchsorted(bounds, offsets)
            ].astype(np.int64)

    def close(self) -> None:
        """Release the tokenizer and the word cache."""
        del self._tokenizer, self._words, self._ids

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: at text boundaries, before a word's leading space and at punctuation after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            content = data.tobytes()
            byte_kinds = np.frombuffer(content.translate(BYTE_KINDS), np.uint8)
            current_kind = byte_kinds[:-1]
            next_kind = byte_kinds[1:]
            is_boundary[:-2] = (
                (current_kind == BLANK)
                & (next_kind != BLANK)
                & (next_kind != MAYBE_BLANK)
            )
            is_boundary[1:-1] |= (current_kind == LETTER) & (next_kind == STOP)
            for match in self._added_token.finditer(content):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS or self._words.nbytes > WORD_CACHE_BYTES:
            self._forget()
        # Build the hash table from the block's words and probe it with the cache, so the block size bounds the table.
        block_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._tokenize(new_words[row_slice])
            for row_slice in block_ranges(new_words, TOKENIZER_CALL_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


@contextmanager
def task_encoder(definition: str) -> Iterator[Encoder]:
    """Yield an encoder that defaults to one thread to match the task's single core, and release its memory on exit."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Use the system allocator so Arrow, the tokenizer and NumPy share a heap and can reuse each other's freed memory.
    encoder = Encoder(definition)
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield encoder
    finally:
        encoder.close()
        pa.set_memory_pool(previous_pool)
        release_freed_memory()


def _never_merges_across_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
