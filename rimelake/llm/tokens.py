"""Exact token counting for texts of any length, using overlapping chunks.

Tokenizers use a few hundred bytes of memory per character, so long texts are encoded in
overlapping chunks. Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at a
stable boundary: an offset well inside both where both start a pre-token (a span that tokens never
cross). From that offset on, the second chunk tokenizes the same way as the full text.
"""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from rimelake.llm.batches import (
    make_arrow_udf,
    offsets_from_counts,
    to_utf8_buffer,
    distinct,
    split_buffer,
)
from rimelake.llm.columns import text_or_empty, with_struct_fields
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

TOKEN_COUNTS_TYPE = (
    "struct<n_bytes: bigint, n_tokens: bigint, n_chunks: int, n_widenings: int>"
)
MAX_TOKENIZER_BYTES = 64 << 20
# Pre-tokenizers look a few characters ahead, and a chunk edge may also split a special token.
LOOKAHEAD = 4
WIDENING_FACTOR = 4
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 64
CHARS_PER_CALL = 1 << 16
WORD_BOUNDARY_MARKER = "▁"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, plus the chunking metrics ``n_chunks`` and ``n_widenings``.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``. It
    is read on the driver and broadcast to the executors. Counts match encoding the full text
    without truncation, padding or added special tokens. Special token strings within a text get the
    library's default handling.

    Texts longer than ``chunk_chars`` are encoded in chunks that overlap by ``overlap_chars``. The
    overlap is widened until it contains a stable boundary or reaches the end of the text. Null is
    treated as empty text (zero tokens), and duplicate rows are preserved. Empty input produces
    empty output, and existing columns with the output names are overwritten.
    """
    path = Path(tokenizer_file)
    model_classes = {".json": _PretokenizedModel, ".model": _SentencePieceModel}
    if path.suffix not in model_classes or path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is no .json or .model file of up to {MAX_TOKENIZER_BYTES} bytes"
        )
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    model_cls = model_classes[path.suffix]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    count_udf = make_arrow_udf(
        docs.sparkSession,
        lambda: _TokenCounter(
            model_cls(model_broadcast.value), chunk_chars, overlap_chars
        ),
        TOKEN_COUNTS_TYPE,
    )
    return with_struct_fields(docs, count_udf(make_valid_utf8(text_or_empty())))


class _Chunk(NamedTuple):
    """An encoded text chunk, with its pre-token start offsets and the token count before each."""

    start: int
    end: int
    boundaries: np.ndarray
    tokens_before: np.ndarray
    tokens: int

    def tokens_up_to(self, boundary: int) -> int:
        return int(self.tokens_before[np.searchsorted(self.boundaries, boundary)])


class _TokenCounter:
    def __init__(
        self,
        model: _PretokenizedModel | _SentencePieceModel,
        chunk_chars: int,
        overlap_chars: int,
    ):
        self.model = model
        self.chunk = chunk_chars
        self.overlap = overlap_chars

    def __call__(self, texts: pa.Array) -> pa.Array:
        needs_chunking = pc.utf8_length(texts).to_numpy() > self.chunk
        n_tokens = self.model.count(pc.if_else(needs_chunking, "", texts))
        n_chunks = np.ones(len(texts), np.int32)
        n_widenings = np.zeros(len(texts), np.int32)
        for i in np.flatnonzero(needs_chunking):
            n_tokens[i], n_chunks[i], n_widenings[i] = self._splice(texts[i].as_py())
        return pa.StructArray.from_arrays(
            [pc.binary_length(texts), n_tokens, n_chunks, n_widenings],
            ["n_bytes", "n_tokens", "n_chunks", "n_widenings"],
        )

    def _splice(self, text: str) -> tuple[int, int, int]:
        left = self._encode(text, 0, self.chunk)
        overlap = self.overlap
        # At a stable boundary, token_offset is the full-text token index minus the index in ``left``.
        token_offset, n_chunks, n_widenings = 0, 1, 0
        while left.end < len(text):
            right = self._encode(
                text, left.end - overlap, left.end + self.chunk - self.overlap
            )
            if (boundary := self._seam(left, right)) is None:
                overlap = overlap * WIDENING_FACTOR
                n_widenings = n_widenings + 1
                left = self._encode(text, left.start, right.start + overlap)
            else:
                token_offset += left.tokens_up_to(boundary) - right.tokens_up_to(
                    boundary
                )
                left = right
                overlap = self.overlap
                n_chunks = n_chunks + 1
        return token_offset + left.tokens, n_chunks, n_widenings

    def _seam(self, left: _Chunk, right: _Chunk) -> int | None:
        """Find a shared boundary outside the edge margins that is confirmed by a later one."""
        common = np.intersect1d(left.boundaries, right.boundaries)
        margin = self.model.margin
        common = common[
            (common >= right.start + margin) & (common <= left.end - margin)
        ]
        return common[-2] if len(common) > 1 else None

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        offsets, is_pretoken_start = self.model.encode(text[start:end])
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        # One character can yield several pre-tokens; boundaries inside it have no valid text offset.
        tokens_before = (
            np.flatnonzero(is_pretoken_start & (starts[1:] >= ends[:-1])) + 1
        )
        boundaries = start + starts[tokens_before]
        return _Chunk(
            start, min(end, len(text)), boundaries, tokens_before, len(starts)
        )


class _PretokenizedModel:
    """Adapter for a Hugging Face tokenizer, using its pre-tokenizer splits as boundaries."""

    def __init__(self, model_bytes: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.splits_before_spaces = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )
        self.remembered: dict[str, int] = {}

    def encode(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return token character offsets and a pre-token start mask that omits the first token."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return encoding.offsets, np.diff(np.array(encoding.word_ids, np.int64)) != 0

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word once if words encode independently."""
        if not self.splits_before_spaces:
            return np.array(self._lengths(texts.to_pylist()), np.int64)
        data, offsets = to_utf8_buffer(texts)
        byte_values = np.frombuffer(data, np.uint8)
        space_offsets = np.flatnonzero(byte_values[2:] == ord(" ")) + 2
        # A space starts a pre-token after visible ASCII or a character from U+00C0 to U+07FF.
        prev_byte = byte_values[space_offsets - 1]
        lead_byte = byte_values[space_offsets - 2]
        after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte > 0xC2) & (
            lead_byte < 0xE0
        )
        split_offsets = distinct(
            np.concatenate([offsets, space_offsets[after_visible]])
        )
        encoded = split_buffer(data, split_offsets).dictionary_encode()
        words = encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        tokens_before = offsets_from_counts(
            self._word_lengths(words)[encoded.indices.to_numpy()]
        )
        return np.diff(tokens_before[np.searchsorted(split_offsets, offsets)])

    def _word_lengths(self, words: np.ndarray) -> np.ndarray:
        token_counts = np.array(
            [self.remembered.get(word, -1) for word in words], np.int64
        )
        cache_misses = np.flatnonzero(token_counts < 0)
        token_counts[cache_misses] = new_counts = self._lengths(
            words[cache_misses].tolist()
        )
        if len(self.remembered) > MAX_CACHED_WORDS:
            self.remembered.clear()
        entries = zip(words[cache_misses], new_counts)
        self.remembered.update(
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return token_counts

    def _lengths(self, texts: list[str]) -> list[int]:
        batch_ids = (
            offsets_from_counts([len(text) for text in texts])[:-1] // CHARS_PER_CALL
        )
        batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
        encode = self.tokenizer.encode_batch_fast
        return [
            len(encoding)
            for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)])
            for encoding in encode(texts[start:end], add_special_tokens=False)
        ]


class _SentencePieceModel:
    """Adapter for a SentencePiece model, using word boundaries unless a piece can span words."""

    def __init__(self, model_bytes: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.margin = LOOKAHEAD + max(map(len, pieces))
        self.splits_words = not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def encode(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return token character offsets and a pre-token start mask that omits the first token."""
        encoding = self.processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        is_word_start = [
            curr[0] == WORD_BOUNDARY_MARKER != prev[-1]
            for prev, curr in zip(pieces, pieces[1:])
        ]
        return encoding["offsets"], np.array(is_word_start, bool) & self.splits_words

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text."""
        return np.array(
            [len(self.processor.encode(text)) for text in texts.to_pylist()], np.int64
        )
