"""Executor-side shingle set operations for the Jaccard join: segment keys and exact overlaps."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rimelake.llm.batches import (
    NON_WHITESPACE_TABLE,
    TokenizedBatch,
    offsets_from_counts,
    distinct,
    split_buffer,
    mix64,
    hash_sequences,
)
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Wider bands index fewer sets twice, but split smaller sets into more segments than necessary.
BAND_GROWTH_FACTOR = 1.6
# Add one spare per this many segments, so a set can skip those it shares with dissimilar sets.
SEGMENTS_PER_SPARE = 10
MAX_MATRIX_CELLS = 1 << 22


class SizeBand(NamedTuple):
    """A range of set sizes up to ``top``, with the distance bound for one particular set.

    The band partitions the shingle hash space into ``segments``. The set differs from any similar
    set in the band by at most ``distance`` shingles, which is always less than ``segments``.
    """

    top: int
    segments: int
    distance: int

    def segment_of(self, shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> 32) * np.uint64(self.segments) >> 32).view(np.int64)

    def subset_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return an additive hash key per segment. Subtract a shingle's hash to remove it."""
        keys = mix64(
            np.arange(self.segments, dtype=np.uint64) + np.uint64(self.top << 30)
        )
        np.add.at(keys, self.segment_of(shingles), shingles)
        return keys


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity of at least ``threshold`` between sets of ``width``-word shingles."""

    width: int
    threshold: Fraction

    def bands(self, size: int) -> list[SizeBand]:
        """Return the band for a set of this size, then the larger bands that may hold a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = size * denominator // numerator
        upper_bound = 0
        bands = []
        while upper_bound < max_match_size:
            upper_bound = int(upper_bound * BAND_GROWTH_FACTOR) + 1
            if upper_bound >= size:
                max_distance = (
                    (denominator - numerator)
                    * 2
                    * upper_bound
                    // (denominator + numerator)
                )
                distance = (
                    (denominator - numerator)
                    * (size + min(upper_bound, max_match_size))
                    // (denominator + numerator)
                )
                bands.append(
                    SizeBand(
                        upper_bound,
                        max_distance + 1 + max_distance // SEGMENTS_PER_SPARE,
                        distance,
                    )
                )
        return bands

    def subsets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, and its distance bound and segment keys per band."""
        sizes = []
        band_counts = []
        distances = []
        keys = []
        for shingles in self._hashed_sets(texts):
            bands = self.bands(len(shingles))
            sizes.append(len(shingles))
            band_counts.append(len(bands))
            distances += [band.distance for band in bands]
            keys += [band.subset_keys(shingles).view(np.int64) for band in bands]
        fields = [pa.array(distances, pa.int32()), pa.array(keys, pa.list_(pa.int64()))]
        bands = pa.StructArray.from_arrays(fields, ["distance", "keys"])
        bands_by_text = pa.ListArray.from_arrays(
            offsets_from_counts(band_counts), bands
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), bands_by_text], ["n_shingles", "bands"]
        )

    def deletions(self, texts: pa.Array, band_indices: pa.Array) -> pa.Array:
        """Return, per text, each shingle's segment and the segment key without that shingle."""
        segments, keys = [], []
        for shingles, band_index in zip(
            self._hashed_sets(texts), band_indices.to_pylist()
        ):
            band = self.bands(len(shingles))[band_index]
            segments.append(band.segment_of(shingles))
            keys.append(
                (band.subset_keys(shingles)[segments[-1]] - shingles).view(np.int64)
            )
        fields = [np.concatenate(segments), np.concatenate(keys)]
        entries = pa.StructArray.from_arrays(fields, ["segment", "key"])
        return pa.ListArray.from_arrays(
            offsets_from_counts([len(text_keys) for text_keys in keys]), entries
        )

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of similar texts, comparing exact words rather than hashes."""
        text_indices, shingle_ids = self._numbered_sets(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        doc_freq = np.bincount(shingle_ids)
        # Shingles in one text or in all texts don't distinguish pairs, so leave them out of the
        # matrix. Near-duplicates have few other shingles.
        is_informative = (doc_freq > 1) & (doc_freq < len(texts))
        overlaps = np.full(
            (len(texts), len(texts)), np.sum(doc_freq == len(texts)), np.int32
        )
        columns = (np.cumsum(is_informative) - 1)[
            shingle_ids[is_informative[shingle_ids]]
        ]
        text_indices = text_indices[is_informative[shingle_ids]]
        chunk_size = max(MAX_MATRIX_CELLS // len(texts), 1)
        num_columns = int(is_informative.sum())
        for start in range(0, num_columns, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            matrix = np.zeros(
                (len(texts), min(chunk_size, num_columns - start)), np.float32
            )
            matrix[text_indices[chunk], columns[chunk] - start] = 1
            overlaps += (matrix @ matrix.T).astype(np.int32)
        numerator, denominator = self.threshold.as_integer_ratio()
        slack = overlaps * np.int64(numerator + denominator)
        slack -= numerator * sizes
        return np.nonzero(np.triu(slack >= numerator * sizes[:, None], 1))

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        batch = TokenizedBatch(texts, NON_WHITESPACE_TABLE)
        word_columns, bounds = batch.shingles(batch.hashes(), self.width)
        hashes = mix64(hash_sequences(word_columns))
        return (distinct(hashes[start:end]) for start, end in pairwise(bounds.tolist()))

    def _numbered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs, sorted by shingle id."""
        batch = TokenizedBatch(texts, NON_WHITESPACE_TABLE)
        word_ids = batch.strings().dictionary_encode().indices.to_numpy() + 1
        word_columns, bounds = batch.shingles(word_ids, self.width)
        rows = np.column_stack(word_columns)
        shingle_bytes = split_buffer(rows, rows[0].nbytes * np.arange(len(rows) + 1))
        shingle_ids = (
            shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pairs = distinct(
            shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), np.diff(bounds))
        )
        return pairs % len(texts), pairs // len(texts)
