"""Helpers for processing text as NumPy byte arrays within a task, in blocks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays take a few dozen times the block size. At this size they still fit in the CPU cache.
BLOCK_BYTES = 256 * 1024

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024

SPACE = ord(" ")


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    Spark's default suits short rows. With long texts, the JVM and each worker would hold several 64 MB batches.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def block_ranges(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `block_bytes` each. Longer texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_text_blocks(
    block_fn: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `block_fn` to blocks of texts in an Arrow UDF, returning one value per row. Nulls are treated as empty."""

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [block_fn(texts[row_slice]) for row_slice in block_ranges(texts)]
        )
        release_freed_memory()
        return values

    limit_arrow_batch_size()
    return process_batch(text_or_empty(text))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def decodable_text(text: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(text_or_empty(text))


def to_byte_buffer(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text and return the concatenated UTF-8 bytes and the text boundary offsets."""
    texts = texts.cast(pa.string())
    if suffix:
        texts = pc.binary_join_element_wise(texts, suffix, "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_word_buffer(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_byte_buffer`, but apply `translation_table` and keep only a single space after each word."""
    data, offsets = to_byte_buffer(texts, suffix=" ")
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_histograms(
    values: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Count the occurrences of each value in `range(bins)` per segment."""
    n_segments = len(offsets) - 1
    return np.bincount(
        segment_ids(offsets) * bins + values, minlength=n_segments * bins
    ).reshape(n_segments, bins)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a NumPy array in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
