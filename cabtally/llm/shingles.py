"""Word shingles (n-grams) for near-duplicate detection."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.llm.blocks import SPACE, to_word_buffer, sizes_to_offsets, concat_ranges

register_pickle_by_value(__name__)

ASCII_FOLDING = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)

# The odd base of the polynomial hash, and the multipliers of the SplitMix64 finalizer that mixes its output.
POLYNOMIAL_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Shingles:
    """The shingles of a block of texts, stored as spans of `data`. `offsets` delimits the shingles of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each shingle from a single prefix sum over the bytes."""
        size = len(self.data)
        powers = np.full(size + 1, POLYNOMIAL_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.data * powers[:-1], out=prefix_sums[1:])
        inverse_powers = powers[size - self.starts] * np.uint64(
            pow(POLYNOMIAL_BASE, -size, 2**64)
        )
        hashes = (
            prefix_sums[self.ends] - prefix_sums[self.starts]
        ) * inverse_powers + (self.ends - self.starts).astype(np.uint64)
        for multiplier in HASH_MIX_MULTIPLIERS:
            hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
        return hashes ^ (hashes >> np.uint64(31))


def word_shingles(texts: pa.Array, size: int) -> Shingles:
    """Return all shingles of `size` words, including duplicates, with A-Z lowercased and single spaces between words.

    Words are split on ASCII whitespace. A shorter text yields one shingle of all its words, or none if it has no words.
    """
    data, text_offsets = to_word_buffer(texts, ASCII_FOLDING)
    word_ends = np.flatnonzero(data == SPACE)
    word_starts = np.concatenate([[0], word_ends + 1])
    word_offsets = np.searchsorted(word_ends, text_offsets)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(widths - 1, shingle_counts)
    return Shingles(
        data,
        word_starts[first_words],
        word_ends[last_words],
        sizes_to_offsets(shingle_counts),
    )
