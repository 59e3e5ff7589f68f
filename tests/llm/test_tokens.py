import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rimelake.llm.tokens import count_tokens
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
)

# Text fragments whose tokenization depends on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n ",
    " ",
    "  ",
    "'s",
    "'ll",
    "'",
    "l",
    "word",
    " word",
    "123",
    "é ",
    "é",
    "İ",
    "ж ",
    "😀",
    "語",
    "...",
    "<|endoftext|>",
    "<|end",
    "a" * 70,
    " " * 70,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 256), (101, 60), (37, 3)])
def test_chunked_token_counts_match_full_text_counts(spark, name, chunk, overlap):
    rng = random.Random(4)
    path = get_tokenizer_path(name)
    rows = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n))) for n in range(250)]
    rows += [row for row in make_edge_case_documents() if chunk > 1000 or row[0] != -4]
    result = records(
        count_tokens(
            add_conflicting_columns(documents(spark, rows)), path, chunk, overlap
        )
    )
    reference_counter = make_reference_token_counter(path)
    assert len(result) == len(rows) and max(row["n_chunks"] for row in result) > 5
    for row in result:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_counter(text),
        ), repr(text)


def test_overlap_is_widened_only_when_it_has_no_token_boundary(spark):
    text = prose("plain", 500)
    docs = documents(spark, [(1, text), (2, text[:700] + "z" * 900 + text[700:])])
    result = records(
        count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"), 1000, 100)
    )
    assert {row["doc_id"]: row["n_widenings"] for row in result} == {1: 0, 2: 2}
