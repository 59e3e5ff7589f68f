"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word n-grams are broadcast as a hash index. Tasks hash every n-gram in
their documents, look it up, and verify each hit against the text to rule out hash collisions. The
documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from rimelake.functions.columns import unique_column_name
from rimelake.llm.batches import (
    ALPHANUMERIC_TABLE,
    GOLDEN,
    TokenizedBatch,
    make_arrow_udf,
    offsets_from_counts,
    distinct,
    concat_ranges,
)
from rimelake.llm.columns import (
    text_digest,
    replace_spans,
    text_or_empty,
    with_struct_fields,
)
from rimelake.operators.joins import lookup_join, union_all
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize, release

pickle_module_by_value(__name__)

NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
HITS_TYPE = f"struct<n_words: bigint, item_ids: array<string>, spans: {SPANS_TYPE}>"
MAX_BROADCAST_BYTES = 64 << 20
# Index overhead per n-gram, excluding its text and item id.
NGRAM_OVERHEAD_BYTES = 40
NGRAMS_PER_CHUNK = 20_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``width`` consecutive words of an item, or all words of a shorter item. The added columns are:

    * ``n_words`` and ``n_hit``: the total word count and the count covered by matching n-grams;
    * ``item_ids``: the distinct ids of the matched items, as sorted strings;
    * ``spans``: the contiguous runs of matched words, as word positions and UTF-8 byte offsets;
    * ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Texts are never truncated. Duplicate documents each get a result, and duplicate items count
    once. An item with a null id still matches but is omitted from ``item_ids``. Empty input gives
    empty output, and existing columns with the same names are replaced.

    A benchmark whose n-grams exceed ``max_broadcast_bytes`` is split into shards of that size. Each
    shard costs a scan of the documents, and the result is the same.
    """
    scanned_df, result = _scan_documents(
        docs, benchmark, width, min_percent, max_broadcast_bytes
    )
    return with_struct_fields(scanned_df, result).drop(unique_column_name(docs, "hits"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contamination that ``find_contamination`` detects, keeping only the input columns.

    ``remove="documents"`` drops the contaminated documents and leaves the others unchanged.
    ``remove="spans"`` keeps every document and removes each matched span from its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove documents or spans, not {remove!r}")
    df, result = _scan_documents(
        docs, benchmark, width, min_percent, max_broadcast_bytes
    )
    if remove == "documents":
        df = df.filter(~result["contaminated"])
    else:
        df = df.withColumn("text", replace_spans(col("text"), result["spans"], ""))
    return df.drop(unique_column_name(docs, "hits"))


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, width: int, min_percent: int, max_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents with a temporary hits column, and the result struct derived from it."""
    hits_col, key_col, prev_col = (
        unique_column_name(docs, name) for name in ("hits", "digest", "earlier")
    )
    ngrams = materialize(_benchmark_ngrams(benchmark, width), "windows")
    *other_shards, last_shard = _split_for_broadcast(ngrams, max_bytes)
    if other_shards:
        prev_hits = union_all(_materialize_hits(docs, shard) for shard in other_shards)
        prev_hits = (
            prev_hits.groupBy("digest")
            .agg(collect_list("hits"))
            .toDF(key_col, prev_col)
        )
        docs = lookup_join(
            docs.withColumn(key_col, text_digest(text_or_empty())), prev_hits, [key_col]
        )
    docs = docs.withColumn(hits_col, _hits_column(last_shard))
    if other_shards:
        docs = docs.withColumn(
            hits_col, _merge_hits(col(hits_col), col(prev_col))
        ).drop(key_col, prev_col)
    release(ngrams)

    n_words, item_ids, spans = (
        col(hits_col)[name] for name in ("n_words", "item_ids", "spans")
    )
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return docs, struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
        spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, where ``window`` is a space-joined n-gram."""
    lowered = translate(text_or_empty(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    words = regexp_extract_all(lowered, lit(NORMALIZED_WORD_PATTERN), 0).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    return items.select("item_id", explode(ngrams).alias("window")).distinct()


def _split_for_broadcast(ngrams: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the n-grams into shards small enough to broadcast.

    Each shard's measured size, excluding its largest n-gram, is at most ``max_bytes``.
    """
    row_bytes = octet_length(concat_ws("", "window", "item_id")) + NGRAM_OVERHEAD_BYTES
    n_shards = 1
    while True:
        shard_id = pmod(xxhash64("window", "item_id"), lit(n_shards))
        shard_sizes = ngrams.groupBy(shard_id).agg(
            (F.sum(row_bytes) - F.max(row_bytes)).alias("bytes")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return [ngrams.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_shard_bytes / max_bytes)


def _hits_column(shard: DataFrame) -> Column:
    spark = shard.sparkSession
    table = (
        shard.groupBy("window").agg(collect_list("item_id").alias("item_ids")).toArrow()
    )
    texts, item_ids = (column.combine_chunks() for column in table.columns)
    broadcast = spark.sparkContext.broadcast(NgramIndex.arrays(texts, item_ids))
    return make_arrow_udf(spark, lambda: NgramIndex(*broadcast.value).scan, HITS_TYPE)(
        text_or_empty()
    )


def _materialize_hits(docs: DataFrame, shard: DataFrame) -> DataFrame:
    hits_df = docs.select(
        text_digest(text_or_empty()).alias("digest"), _hits_column(shard).alias("hits")
    )
    return materialize(
        hits_df.filter(size("hits.spans") > 0).dropDuplicates(["digest"]), "hits"
    )


def _merge_hits(hits: Column, prev_hits: Column) -> Column:
    """Combine the hits from all shards, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span
        for field in ("end_word", "end"):
            merged_span = merged_span.withField(
                field, greatest(last_span[field], span[field])
            )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        can_merge = last_span["end_word"] >= span["first_word"]
        return when(can_merge, updated_spans).otherwise(array_append(acc, span))

    all_hits = coalesce(array_append(prev_hits, hits), array(hits))
    spans = aggregate(
        sort_array(flatten(all_hits["spans"])), array().cast(SPANS_TYPE), merge_span
    )
    return hits.withField("item_ids", flatten(all_hits["item_ids"])).withField(
        "spans", spans
    )


class NgramIndex:
    """N-grams sorted by hash, with a hash-prefix filter that rejects nearly all non-matches."""

    def __init__(
        self, hashes: np.ndarray, widths: list[int], texts: pa.Array, item_ids: pa.Array
    ):
        self.hashes = hashes
        self.widths = widths
        self.item_ids = item_ids
        self.texts = texts.cast(pa.large_binary())
        self.shift = 64 - len(hashes).bit_length() - 5
        self.flags = np.zeros(1 << 64 - self.shift, bool)
        self.flags[hashes >> self.shift] = True

    @staticmethod
    def arrays(texts: pa.Array, item_ids: pa.Array) -> tuple:
        """Build the index's constructor arguments as plain arrays that can be broadcast."""
        hashes = np.zeros(len(texts), np.uint64)
        widths = set()
        for start in range(0, len(texts), NGRAMS_PER_CHUNK):
            words = TokenizedBatch(
                texts.slice(start, NGRAMS_PER_CHUNK), ALPHANUMERIC_TABLE
            )
            word_counts = np.diff(words.bounds)
            widths.update(word_counts.tolist())
            for width, ngram_hashes in _rolling_hashes(words, sorted(widths)):
                indices = np.flatnonzero(word_counts == width)
                hashes[start + indices] = ngram_hashes[words.bounds[indices]]
        order = np.argsort(hashes)
        return hashes[order], sorted(widths), texts.take(order), item_ids.take(order)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched item ids and matched spans."""
        words = TokenizedBatch(texts, ALPHANUMERIC_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        match_keys = [np.zeros(0, np.int64)]
        for width, starts, ngram_indices in self._occurrences(words):
            is_hit[starts[:, None] + np.arange(width)] = True
            match_keys.append(_text_indices(words, starts) << 32 | ngram_indices)
        match_keys = distinct(np.concatenate(match_keys))
        matched_ids = self.item_ids.take(match_keys & 0xFFFFFFFF)
        match_offsets = np.searchsorted(match_keys >> 32, np.arange(len(texts) + 1))
        item_ids = pa.ListArray.from_arrays(
            matched_ids.offsets.take(match_offsets), matched_ids.values
        )
        fields = [
            pa.array(np.diff(words.bounds)),
            item_ids,
            _build_hit_spans(words, np.flatnonzero(is_hit)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "item_ids", "spans"])

    def _occurrences(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the starting word positions and n-gram indices of its matches."""
        strings = words.strings()
        space = pa.scalar(b" ", pa.large_binary())
        for width, ngram_hashes in _rolling_hashes(words, self.widths):
            starts = np.flatnonzero(
                self.flags[(ngram_hashes >> self.shift).view(np.int64)]
            )
            starts = starts[
                starts + width <= words.bounds[_text_indices(words, starts) + 1]
            ]
            lower_bounds = np.searchsorted(self.hashes, ngram_hashes[starts], "left")
            counts = (
                np.searchsorted(self.hashes, ngram_hashes[starts], "right")
                - lower_bounds
            )
            starts = np.repeat(starts, counts)
            ngram_indices = concat_ranges(lower_bounds, counts)
            lengths = np.full(len(starts), width)
            candidates = strings.take(concat_ranges(starts, lengths))
            candidates = pa.ListArray.from_arrays(
                offsets_from_counts(lengths), candidates
            )
            is_match = pc.equal(
                pc.binary_join(candidates, space), self.texts.take(ngram_indices)
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            yield width, starts[is_match], ngram_indices[is_match]


def _rolling_hashes(
    words: TokenizedBatch, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of the n-grams starting at each word."""
    ngram_hashes = word_hashes = words.hashes()
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN + word_hashes[width:]


def _text_indices(words: TokenizedBatch, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, "right") - 1


def _build_hit_spans(words: TokenizedBatch, positions: np.ndarray) -> pa.Array:
    """Group the matched word positions into contiguous spans for each text."""
    text_indices = _text_indices(words, positions)
    is_start = np.diff(positions + text_indices, prepend=-2) > 1
    first = positions[is_start]
    last = positions[np.roll(is_start, -1)]
    text_indices = text_indices[is_start]
    word_base = words.bounds[text_indices]
    byte_base = words.offsets[text_indices]
    fields = [
        first - word_base,
        last + 1 - word_base,
        words.starts[first] - byte_base,
        words.ends[last] - byte_base,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(words.bounds))), spans
    )
