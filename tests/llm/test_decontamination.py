import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rimelake.llm.batches import TokenizedBatch
from rimelake.llm.decontamination import NgramIndex, decontaminate, find_contamination
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import (
    ASCII_LOWER,
    documents,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_dataframe(spark, items, "item_id bigint, text string")


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = split_normalized_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("limit", [1 << 20, 6000])
def test_matches_brute_force_with_single_or_sharded_index(spark, limit):
    items = [
        (n, prose(f"item {n}", size))
        for n, size in enumerate([30, 14, 13, 12, 5, 2] * 2)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "語"),
        (22, "Tari"),
        (23, items[0][1]),
        items[1],
    ]
    items += [(24, prose("long", 50))]
    rng = random.Random(0)
    rows = make_edge_case_documents()
    for doc_id in range(120):
        quotes = [
            text[rng.choice([0, 0, 25]) :]
            for _, text in rng.sample(items[:12], doc_id % 4)
        ]
        quoted = " -- ".join(quotes).replace(" ", rng.choice([" ", ", ", "_\n"]))
        rows.append(
            (doc_id, f"{prose(doc_id, rng.choice([0, 20, 400]))} {quoted.upper()}")
        )
    # An item split across two adjacent documents must not match either of them.
    item_words = items[2][1].split()
    rows += [(200, " ".join(item_words[:6])), (201, " ".join(item_words[6:]))]
    docs = add_conflicting_columns(documents(spark, rows)).coalesce(2)
    result = find_contamination(
        docs, benchmark(spark, items), max_broadcast_bytes=limit
    )
    assert set(docs.columns) <= set(result.columns)
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), brute_force_contamination(rows, items)
    )


def test_drops_document_at_five_percent_threshold_and_preserves_others(spark):
    rows = [(1, "quoted " + "other " * 19), (2, "quoted " + "other " * 20), (3, None)]
    docs = add_conflicting_columns(documents(spark, rows))
    clean_df = decontaminate(docs, benchmark(spark, [(1, "Quoted.")]))
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[1:])


def test_removes_contaminated_spans(spark):
    rows = [(1, "Ça va: ONE, two three! 😀 one two-three"), (2, "one two"), (3, None)]
    clean_df = decontaminate(
        documents(spark, rows), benchmark(spark, [(1, "one two three")]), "spans"
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "Ça va: ! 😀 "), *rows[1:]]
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        TokenizedBatch, "hashes", lambda batch: np.zeros(len(batch.starts), np.uint64)
    )
    ngram_index = NgramIndex(
        *NgramIndex.arrays(pa.array(["a b", "c d"]), pa.array([["1"], ["2"]]))
    )
    result = ngram_index.scan(pa.array(["x y", "x c d"])).to_pylist()
    assert [row["item_ids"] for row in result] == [[], ["2"]]
