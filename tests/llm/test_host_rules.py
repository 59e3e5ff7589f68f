import random
from collections import Counter

import pytest

from rimelake.llm.host_rules import METRIC_COLUMNS, apply_host_rules, evaluate_hosts
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A ", "#| ", "\n", "a b\n", " \r\n", "é "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    rows.append((200, f"p q r s t {prose('on the limit', 40)} p q r s t"))
    result = apply_host_rules(add_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *measures(text), "mine") for doc_id, text, *_ in rows]
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS, "base_failed", "words"), expected
    )


def test_rejects_entire_spam_host_but_not_hosts_with_few_failures(spark):
    counts_by_url = {f"https://good{n}.test/": (38 - n, 2 + n) for n in range(10)}
    counts_by_url |= {"http://user@SPAM.test:80/a?b": (6, 54), "tiny.test": (1, 2)}
    rows = [
        (None, prose(n) if n < n_good else "buy now", "en", url)
        for url, (n_good, n_bad) in counts_by_url.items()
        for n in range(n_good + n_bad)
    ]
    result = records(apply_host_rules(documents(spark, rows)))
    assert {row["host"] for row in result if not row["host_kept"]} == {"spam.test"}
    for row in result:
        assert row["kept"] == (row["n_words"] > 2 and row["host"] != "spam.test")


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(2)
    true_rates = {str(n): rng.betavariate(2, 8) for n in range(600)}
    rows = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.randint(1, 30))
    ]
    hosts = records(
        evaluate_hosts(
            create_dataframe(spark, rows, "host string, rule_failed boolean")
        )
    )
    raw_squared_error = sum(
        (row["failures"] / row["documents"] - true_rates[row["host"]]) ** 2
        for row in hosts
    )
    assert (
        sum((row["host_rate"] - true_rates[row["host"]]) ** 2 for row in hosts)
        < raw_squared_error / 2
    )
    for row in hosts:
        posterior_mean = (row["failures"] + 2) / (row["documents"] + 10)
        assert row["host_rate"] == pytest.approx(posterior_mean, abs=0.1)
