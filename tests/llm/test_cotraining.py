import random

import pytest
from pyspark.sql.functions import col

from rimelake.llm.cotraining import cotrain
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def labels(spark, rows):
    return create_dataframe(spark, rows, "doc_id bigint, quality int")


def make_corrupted_text(seed, noise_type):
    """Generate synthetic text with symbols or numbers appended to every word."""
    words = prose(seed).split()
    rng = random.Random(seed)
    noise_fns = {
        "symbols": lambda w: f"{w}###",
        "numbers": lambda w: f"{w}{rng.randrange(10**4)}",
    }
    return " ".join(map(noise_fns[noise_type], words))


def test_text_view_learns_unlabelled_noise_type_from_metadata(spark):
    clean_rows = [(n, prose(n), "en", "library") for n in range(600)]
    labelled_noisy_rows = [
        (n, make_corrupted_text(n, "symbols"), "en", "farm") for n in range(600, 700)
    ]
    unlabelled_noisy_rows = [
        (n, f"{prose(n)} {make_corrupted_text(n, 'numbers')}", "en", "farm")
        for n in range(700, 1000)
    ]
    docs = documents(spark, clean_rows + labelled_noisy_rows + unlabelled_noisy_rows)
    labels_df = labels(spark, [(n, int(n < 600)) for n in range(400, 700)])
    holdout_rows = [
        (n, prose(n) + f" {make_corrupted_text(n, 'numbers')}" * (n % 2))
        for n in range(-100, 0)
    ]

    def compute_accuracy(classifier):
        scored = records(classifier.score(documents(spark, holdout_rows)))
        return sum(row["kept"] != row["doc_id"] % 2 for row in scored) / len(scored)

    cotrained = cotrain(
        docs, labels_df, [col("source")], exchanges=2, pseudo_labels_per_class=100
    )
    assert (
        compute_accuracy(cotrain(docs, labels_df, [col("source")], exchanges=0)) < 0.8
    )
    assert compute_accuracy(cotrained) >= 0.95
    assert all(0 < count <= 2 * 2 * 100 for count in cotrained.taught.values())


def test_handles_edge_case_rows_and_labels_with_uninformative_metadata(
    spark, as_if_large
):
    rows = [
        (n, prose(n) if n % 5 else make_corrupted_text(n, "symbols"))
        for n in range(300)
    ] + make_edge_case_documents()
    label_rows = [(n, int(n % 5 > 0)) for n in range(150)]
    label_rows += [(1, 1), (2, 0), (3, None), (None, 0), (9999, 0), (-1, 1), (-5, 1)]
    docs = add_conflicting_columns(documents(spark, rows))
    classifier = cotrain(docs, labels(spark, label_rows), exchanges=1, max_labelled=100)
    scored = records(classifier.score(docs))
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row["score"] <= 1 and row["kept"] == (row["score"] >= 0.5)
        if not (row["text"] or "").strip():
            assert row["score"] == 0
        elif row["doc_id"] not in (-6, -7):
            assert row["kept"] == ("###" not in row["text"])
    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns
    expected = [(row["doc_id"], "mine") for row in scored if row["kept"]]
    assert_rows_equal(filtered_df.select("doc_id", "score"), expected)


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_keeps_all_non_empty_documents_when_a_class_is_missing(spark, known):
    docs = documents(spark, [(1, "words"), (2, None)])
    scored = cotrain(docs, labels(spark, known)).score(docs)
    assert_rows_equal(
        scored.select("doc_id", "score", "kept"), [(1, 0.5, True), (2, 0.0, False)]
    )


def test_trains_with_one_label_per_class(spark):
    docs = documents(spark, [(1, prose(1)), (2, make_corrupted_text(2, "symbols"))])
    classifier = cotrain(docs, labels(spark, [(1, 1), (2, 0)]), exchanges=1)
    assert_rows_equal(classifier.keep(docs).select("doc_id"), [(1,)])
