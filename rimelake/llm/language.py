"""Language identification using rank-order profiles of character n-grams.

Follows Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists a text's top
n-grams by descending frequency. Each document is assigned the language whose profile has the
smallest out-of-place distance to the document's profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    make_valid_utf8,
    sort_array,
    struct,
)

from rimelake.llm.batches import make_arrow_udf, limit_arrow_batch_size
from rimelake.llm.columns import text_or_empty, with_struct_fields
from rimelake.operators.ranking import top_k_per_group
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
# An n-gram of up to three characters is packed into one integer, using 21 bits per code point.
CODE_BITS = 21
SPACE = ord(" ")
LETTER_PATTERN = regex.compile(r"\p{L}")
CHARS_PER_CHUNK = 1 << 18
MAX_PROFILE_ENTRIES = 4_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, ordered by descending frequency."""

    ranked: dict[str, np.ndarray]
    size: int

    def identify(self, docs: DataFrame, doc_profile_size: int = 300) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full text.

        The score is 1 minus the normalized out-of-place distance of the text's top
        ``doc_profile_size`` n-grams. A text that is null or has no letters gets ``und`` with score
        0, as does every text if no languages were fitted. Frequency ties are broken by n-gram
        length and code point, and distance ties by language name. Duplicate rows are preserved, and
        empty input returns no rows. Input columns that share a name with an output column are
        replaced.
        """
        return_type = "struct<lang_pred: string, score: double>"
        matcher_factory = partial(
            _ProfileMatcher, self.ranked, self.size, min(doc_profile_size, self.size)
        )
        predict_udf = make_arrow_udf(docs.sparkSession, matcher_factory, return_type)
        return with_struct_fields(docs, predict_udf(make_valid_utf8(text_or_empty())))


def fit_language_profiles(
    docs: DataFrame, profile_size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the top ``profile_size`` n-grams per ``lang`` from the full ``text``.

    N-grams are one to three lowercased letters, with anything between words treated as one space.
    Rows without a language or without letters are ignored, and duplicate rows are each counted.
    Counts are pre-aggregated within tasks, so a dominant language does not skew the shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    texts = texts.filter(col("lang").isNotNull())
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_grams = top_k_per_group(totals, ["lang"], [desc("count"), "gram"], profile_size)
    grams = sort_array(collect_list(struct("position", "gram")))["gram"].alias("grams")
    max_languages = MAX_PROFILE_ENTRIES // profile_size
    table = (
        top_grams.groupBy("lang")
        .agg(grams)
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if table.num_rows > max_languages:
        raise ValueError(
            f"profiles of {profile_size} n-grams allow {max_languages} languages at most"
        )
    profiles = {
        lang.as_py(): grams.values.to_numpy() for lang, grams in zip(*table.columns)
    }
    return LanguageProfiles(profiles, profile_size)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    alphabet = _build_alphabet_table()
    for batch in batches:
        texts_by_language: dict[str, list[str]] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts_by_language.setdefault(lang, []).append(text)
        for lang, texts in texts_by_language.items():
            grams, counts = _count_ngrams(" ".join(texts), alphabet)
            langs = pa.repeat(lang, len(grams))
            yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})


def _build_alphabet_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and marks and maps the rest to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    alphabet = np.full(len(codes), SPACE, np.int64)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", codes.tobytes().decode("utf-32-le", "replace")
    ):
        alphabet[match.start() : match.end()] = codes[match.start() : match.end()]
    return alphabet


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-grams in ascending order and their counts. N-grams never span two words."""
    padded = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), "<u4")
    total = None
    for start in range(0, len(padded) - 2, CHARS_PER_CHUNK):
        codes = alphabet.take(padded[start : start + CHARS_PER_CHUNK + 2])
        first = codes[:-2]
        second = codes[1:-1]
        third = codes[2:]
        bigrams = first << CODE_BITS | second
        first_is_letter = first != SPACE
        second_is_letter = second != SPACE
        grams = [
            first[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams << CODE_BITS | third)[second_is_letter],
        ]
        gram_counts = np.unique(np.concatenate(grams), return_counts=True)
        if total:
            grams, inverse = np.unique(
                np.r_[total[0], gram_counts[0]], return_inverse=True
            )
            gram_counts = grams, np.bincount(
                inverse, np.r_[total[1], gram_counts[1]]
            ).astype(np.int64)
        total = gram_counts
    return total


class _ProfileMatcher:
    """Matches texts to the nearest profile using a lookup table of n-gram ranks by language."""

    def __init__(
        self, profiles: dict[str, np.ndarray], penalty: int, doc_profile_size: int
    ) -> None:
        self.alphabet = _build_alphabet_table()
        self.languages = list(profiles)
        self.penalty = penalty
        self.document_size = doc_profile_size
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.unique(
            np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]])
        )
        missing_rank = 2 * penalty
        self.ranks = np.full(
            (len(self.grams), len(profiles)),
            missing_rank,
            np.min_scalar_type(missing_rank),
        )
        for column, grams in enumerate(profiles.values()):
            self.ranks[np.searchsorted(self.grams, grams), column] = np.arange(
                len(grams)
            )

    def __call__(self, texts: pa.Array) -> list[tuple[str, float]]:
        return [self._nearest(text) for text in texts.to_pylist()]

    def _nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(text, self.alphabet)
        sort_keys = np.sort(np.arange(len(grams)) - counts * len(grams))[
            : self.document_size
        ]
        profile = grams[sort_keys % len(grams)]
        rows = np.searchsorted(self.grams, profile)
        rows[self.grams[rows] != profile] = -1
        rank_diffs = np.abs(self.ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self.penalty).sum(axis=1)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.penalty * len(profile))
