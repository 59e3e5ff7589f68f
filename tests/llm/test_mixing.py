import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from rimelake.llm import mixing
from rimelake.llm.mixing import MixConfig, allocate_mix, cyclic_weights, mix_sources
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def compute_expected_targets(sizes, weights):
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            s: remaining_budget * weights[s] / sum(weights[u] for u in uncapped)
            for s in uncapped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in uncapped if targets[s] > 3 * sizes[s]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_mix_matches_weights(rows):
    """Assert targets follow cyclic weights 1, 2, 3 and each source is within half a document of its target."""
    sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        doc_sizes[row["source"]][row["doc_id"], row["size"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )
    for row in rows:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max(doc_sizes[source].values()) / 2 + 1e-6
        )
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert (
            not row["size"] or abs(row["copies"] - targets[source] / sizes[source]) < 1
        )


def corpus():
    rng = random.Random(3)
    counts = {"hot": 900, "B": 150, "é": 60, "": 4, "😀": 100, "～": 90, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, prose(n, rng.randint(1, 90)), "en", source)
        for n, source in enumerate(sources)
    ]
    return [*rows, *make_edge_case_documents(), (-9, None, None, "silent")]


def test_sources_meet_targets_regardless_of_partitioning(
    spark, as_if_large, monkeypatch
):
    docs = add_conflicting_columns(documents(spark, corpus()))
    mix = allocate_mix(docs, cyclic_weights(docs))
    assert_mix_matches_weights(records(mix))
    assert set(docs.columns) <= set(mix.columns)
    monkeypatch.setattr(mixing, "BIN_WIDTH", 0.01)
    assert_rows_equal(
        allocate_mix(docs.repartition(5), cyclic_weights(docs)),
        collect_sorted_rows(mix),
    )


def test_sample_has_fixed_size_and_follows_preference_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "'web' AS source"
    )
    preference = get(lit([1, 2, 3, 4]), (col("doc_id") % 4).cast("int"))
    mix = allocate_mix(
        docs, {"web": 1}, MixConfig(share=1.5, size=lit(1), preference=preference)
    )
    copies = dict(collect_sorted_rows(mix.groupBy(preference).sum("copies")))
    assert sum(copies.values()) == 30_000
    assert copies == pytest.approx({1: 6000, 2: 7000, 3: 8000, 4: 9000}, abs=120)


def test_mix_upsamples_documents_and_excludes_unweighted_sources(spark):
    rows = [(1, "one two", "en", "a"), (2, "x " * 50, "en", "b"), (3, None, "en", "a")]
    mix = mix_sources(documents(spark, rows), {"a": 1})
    assert_rows_equal(
        mix.select("doc_id", "text", "copy"), [(1, "one two", n) for n in (1, 2, 3)]
    )
