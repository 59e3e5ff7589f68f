"""Content and metadata feature vectors, the two views used to co-train the quality classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    sequence,
    transform,
)

from rimelake.llm.batches import (
    NON_WHITESPACE_TABLE,
    TokenizedBatch,
    make_arrow_udf,
    distinct,
    hash_sequences,
)
from rimelake.llm.columns import let, text_or_empty
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Character classes with a ratio feature each. Lowercase and non-ASCII letters fall into class 0.
CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&<>{}~^",
)
CHAR_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
NUM_TEXT_STATISTICS = len(CHAR_CLASSES) + 5
WORD_BUCKETS = 128
METADATA_BUCKETS = 128
# Smoothing terms added to the denominators to stabilize the ratios of very short texts.
EXTRA_WORDS, EXTRA_BYTES = 8, 48


def page_metadata() -> list[Column]:
    """Return metadata columns: source, language, and log2 buckets of size and mean line length."""
    num_bytes = octet_length(text_or_empty())
    num_lines = num_bytes - octet_length(replace(text_or_empty(), lit("\n"))) + 1
    log_buckets = [
        floor(log2(length + 1)) for length in (num_bytes, num_bytes / num_lines)
    ]
    return [col("source"), col("lang"), *log_buckets]


def metadata_view(values: Sequence[Column]) -> Column:
    """Encode the values as a multi-hot vector using feature hashing."""
    buckets = [
        pmod(F.hash(lit(index), value.cast("string")), lit(METADATA_BUCKETS))
        for index, value in enumerate(values)
    ]
    all_buckets = sequence(lit(0), lit(METADATA_BUCKETS - 1))
    return let(
        array(*buckets),
        lambda active: transform(
            all_buckets, lambda bucket: array_contains(active, bucket).cast("float")
        ),
    )


def content_view(spark: SparkSession, text: Column) -> Column:
    """Return the content feature vector, or null if the text has no words.

    It holds ``NUM_TEXT_STATISTICS`` character class, word length and repetition features,
    followed by a hashed bag of words.
    """
    return make_arrow_udf(spark, lambda: _batch_content_features, "array<float>")(text)


def _batch_content_features(texts: pa.Array) -> list[np.ndarray | None]:
    batch = TokenizedBatch(texts, NON_WHITESPACE_TABLE)
    hashes = batch.hashes()
    lengths = batch.ends - batch.starts
    char_classes = np.frombuffer(batch.data.translate(CHAR_CLASS_TABLE), np.uint8)
    spans = zip(batch.bounds, batch.bounds[1:], batch.offsets, batch.offsets[1:])
    return [
        _document_features(hashes[a:b], lengths[a:b], char_classes[start:end])
        for a, b, start, end in spans
    ]


def _document_features(
    word_hashes: np.ndarray, lengths: np.ndarray, char_classes: np.ndarray
) -> np.ndarray | None:
    if not len(word_hashes):
        return None
    trigrams = hash_sequences([word_hashes[:-2], word_hashes[1:-1], word_hashes[2:]])
    counts = [
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths > 20),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(distinct(word_hashes)),
        len(trigrams) - len(distinct(trigrams)),
    ]
    bag_of_words = np.bincount(
        (word_hashes % WORD_BUCKETS).view(np.int64), minlength=WORD_BUCKETS
    )
    byte_ratios = np.bincount(char_classes, minlength=len(CHAR_CLASSES) + 1)[1:] / (
        len(char_classes) + EXTRA_BYTES
    )
    word_ratios = np.concatenate([counts, bag_of_words]) / (
        len(word_hashes) + EXTRA_WORDS
    )
    return np.sqrt(np.concatenate([byte_ratios, word_ratios]), dtype=np.float32)
