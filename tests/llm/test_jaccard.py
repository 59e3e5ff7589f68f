import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from rimelake.llm import jaccard
from rimelake.llm.jaccard import drop_near_duplicates, jaccard_join
from rimelake.llm.shingle_sets import JaccardSimilarity
from tests.llm.support import (
    ASCII_LOWER,
    documents,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force_components(rows, width, threshold):
    """Compare all pairs and return each row's ID, shingle count, component ID and link count."""
    shingle_sets = []
    for _, text, *_ in rows:
        words = [word.translate(ASCII_LOWER) for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [row[0] for row in rows]
    component_ids = [
        min((ids[n] for n in members if ids[n] is not None), default=None)
        for members in components
    ]
    return [
        (ids[n], len(shingle_sets[n]), component_ids[n], link_counts[n])
        for n in range(len(rows))
    ]


def make_near_duplicate_groups(
    seed, sizes=(2, 9, 14, 25, 44, 70, 110, 190, 300), n_variants=45
):
    """Generate groups of edited, truncated and extended texts with similarities around a threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [prose(f"{seed} {size}", size).split()]
        for _ in range(n_variants):
            words = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(0, 1 + size // 45)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["NEW", "new", f"w{rng.random()}"]
                )
            start = rng.randint(0, len(words) // 9)
            variants.append(
                words[start:] + prose(rng.random(), rng.randint(0, size // 20)).split()
            )
        texts += [" ".join(words) for words in variants]
    boilerplate = prose("boilerplate", 80)
    texts += [f"{boilerplate} {prose(n, rng.randint(2, 30))}" for n in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (1, 0.55)])
def test_finds_all_similar_pairs(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(jaccard, "LOOKUP_COST", 2)
    rows = make_near_duplicate_groups(width)
    result = jaccard_join(documents(spark, rows), width, threshold, every_link=True)
    assert_rows_equal(
        result.components(), brute_force_components(rows, width, threshold)
    )


def test_splitting_large_blocks_preserves_components(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 6)
    rows = make_near_duplicate_groups("split")
    expected = [row[:3] for row in brute_force_components(rows, 5, 0.8)]
    assert_rows_equal(jaccard_join(documents(spark, rows)).components(), expected)


def test_near_duplicate_group_is_not_expanded_into_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 50)
    rows = [(n, f"{prose('original', 200)} {n % 600}") for n in range(1200)]
    result = jaccard_join(documents(spark, rows))
    assert result.links.count() < 5 * 600
    assert {
        component for *_, component in collect_sorted_rows(result.components())
    } == {0}


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (7, prose("no id").upper()),
        (8, prose("long", 39_000), "en", None),
    ]
    result = jaccard_join(
        add_conflicting_columns(documents(spark, rows)), every_link=True
    )
    assert_rows_equal(result.components(), brute_force_components(rows, 5, 0.8))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(None, prose("twins"), "en", "a"), (None, prose("twins"), "en", "b")]
    edge_cases = make_edge_case_documents()
    row_with_id = (7, prose("no id") + " more", "en", "web")
    docs = add_conflicting_columns(
        documents(spark, [*edge_cases, *duplicates, row_with_id])
    )
    deduplicated = drop_near_duplicates(docs)
    expected = {*edge_cases, duplicates[0], row_with_id}
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select(docs.columns[:4]),
        expected - {(None, prose("no id"), "en", "web")},
    )


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "9/10", "1"])
def test_compatible_set_sizes_share_a_band_with_enough_segments(threshold):
    similarity = JaccardSimilarity(3, Fraction(threshold))
    for large_size in range(1, 150):
        large_band = similarity.bands(large_size)[0]
        for small_size in range(1, large_size + 1):
            min_overlap = (
                similarity.threshold
                * (small_size + large_size)
                / (1 + similarity.threshold)
            )
            if min_overlap <= small_size:
                [small_band] = [
                    band
                    for band in similarity.bands(small_size)
                    if band.top == large_band.top
                ]
                distance = int(small_size + large_size - 2 * min_overlap)
                assert (
                    distance
                    <= min(large_band.distance, small_band.distance)
                    <= large_band.distance
                    < large_band.segments
                )
