"""Vectorised text processing on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20

# Lookup tables that flag word bytes. All bytes of a non-ASCII character count as word bytes.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN, *MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures a limit.

    Intermediate arrays take tens of bytes per byte of text, so Spark's default is too large.
    A single row that exceeds the limit is still passed whole.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))


def make_arrow_udf(
    spark: SparkSession,
    make_batch_fn: Callable[[], Callable[..., pa.Array | list]],
    return_type: str,
) -> Callable[..., Column]:
    """Create an Arrow UDF. Each task calls ``make_batch_fn`` once to build its batch function."""
    limit_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            result = batch_fn(*batch.flatten())
            yield (
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )

    # Spark inlines a deterministic UDF into every filter on its result, which would run it twice.
    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *cols: udf(struct(*(c.alias(f"_{n}") for n, c in enumerate(cols))))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must have no nulls."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given offsets into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_from_counts(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIXERS[0]
    values = (values ^ (values >> 27)) * MIXERS[1]
    return values ^ (values >> 31)


class TokenizedBatch:
    """A batch of texts tokenized into words, with A-Z lower-cased.

    Word ``w`` spans the bytes from ``starts[w]`` to ``ends[w]``. Text ``t`` begins at byte
    ``offsets[t]`` and contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        self.data, self.offsets = to_utf8_buffer(texts)
        self.inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data.lower(), np.uint8)[self.inside]
        return split_buffer(word_bytes, offsets_from_counts(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        padded = self.data.lower() + bytes(8)
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        counts = (self.ends - self.starts + 7) // 8
        positions = np.repeat(self.starts, counts) + 8 * concat_ranges(
            np.zeros_like(counts), counts
        )
        remaining = np.repeat(self.ends, counts) - positions
        mixed = mix64(
            chunks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64)
        return np.add.reduceat(mix64(mixed), offsets_from_counts(counts)[:-1])

    def shingles(
        self, values: np.ndarray, width: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Group per-word values into shingles of ``width`` words.

        Returns one array of values per shingle position, and the offsets of each text's shingles.
        A text with at least one word but fewer than ``width`` has a single zero-padded shingle.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        text_starts = self.bounds[:-1] + width * np.arange(len(word_counts))
        padded = np.zeros(len(values) + width * len(word_counts), values.dtype)
        padded[concat_ranges(text_starts, word_counts)] = values
        shingle_starts = concat_ranges(text_starts, shingle_counts)
        return [padded[shingle_starts + i] for i in range(width)], offsets_from_counts(
            shingle_counts
        )


def hash_sequences(hashes_by_position: list[np.ndarray]) -> np.ndarray:
    """Return a polynomial hash of each sequence, given one array of word hashes per position."""
    hashes = hashes_by_position[0]
    for word_hashes in hashes_by_position[1:]:
        hashes = hashes * GOLDEN + word_hashes
    return hashes
