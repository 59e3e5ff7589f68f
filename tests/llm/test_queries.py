"""Tests for the named queries against a sample corpus and empty tables."""

import base64
import hashlib
import html
import re
import zlib

import pytest

from rimelake.llm import queries
from tests.llm.support import run_corpus_sql, records, write_corpus
from tests.llm.test_host_rules import measures
from tests.llm.test_mixing import assert_mix_matches_weights
from tests.llm.test_tokens import get_tokenizer_path, make_reference_token_counter
from tests.support import assert_rows_equal, collect_sorted_rows

SQL_BY_QUERY = {
    queries.jaccard_components: queries.JACCARD_COMPONENTS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.secret_findings,
    queries.warc_round_trip,
    queries.token_counts,
    queries.host_quality,
    queries.language_predictions,
    queries.quality_scores,
    queries.source_mix,
    queries.main_texts,
]


def column(lake, table, key_col, value_col):
    return dict(
        collect_sorted_rows(
            run_corpus_sql(lake, f"SELECT {key_col}, {value_col} FROM {table}")
        )
    )


@pytest.fixture(scope="module")
def texts(medium_lake):
    return column(medium_lake, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def pages(medium_lake):
    return column(medium_lake, "pages", "page_id", "html")


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_lake, query):
    result = query(spark, medium_lake)
    expected = run_corpus_sql(medium_lake, SQL_BY_QUERY[query])
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path))) == []


def test_secret_findings_match_token_assignments(spark, medium_lake, texts):
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    expected = [
        (doc_id, *token_pattern.subn("[REDACTED]", text))
        for doc_id, text in texts.items()
    ]
    result = queries.secret_findings(spark, medium_lake)
    assert any(count for *_, count in expected)
    assert_rows_equal(result.select("doc_id", "redacted", "n_secrets"), expected)


def test_warc_payload_digests_match_source_pages(spark, medium_lake, pages):
    payloads = {page_id: text.encode() for page_id, text in pages.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    ]
    result = queries.warc_round_trip(spark, medium_lake)
    assert_rows_equal(result.drop("record_type", "refers_to"), expected)


def test_token_counts_match_reference_tokenizer(spark, medium_lake, texts):
    count_tokens = make_reference_token_counter(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (doc_id, len(text.encode()), n := count_tokens(text), n > 512)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.token_counts(spark, medium_lake).drop("n_chunks", "n_widenings"),
        expected,
    )


def test_quality_metrics_match_brute_force_and_good_hosts_are_kept(
    spark, medium_lake, texts
):
    result = queries.host_quality(spark, medium_lake)
    expected = [
        (doc_id, *(metrics := measures(text)), not metrics[-1])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result.select(result.columns[:8]), expected)


def test_identifies_language_of_held_out_documents(spark, medium_lake):
    labels = column(medium_lake, "documents", "doc_id", "lang")
    predictions = records(
        queries.language_predictions(spark, medium_lake).filter("held_out")
    )
    assert {row["doc_id"] for row in predictions} == {
        d for d in labels if zlib.crc32(b"%d" % d) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.98 * len(predictions)


def test_predicts_quality_of_held_out_documents(spark, medium_lake, tmp_path):
    labels = column(medium_lake, "labels", "doc_id", "quality")
    docs = collect_sorted_rows(run_corpus_sql(medium_lake, "FROM documents"))
    train_labels = [
        (doc_id, quality) for doc_id, quality in labels.items() if doc_id % 2
    ]
    lake = write_corpus(tmp_path, documents=docs, labels=train_labels)
    predictions = dict(
        collect_sorted_rows(
            queries.quality_scores(spark, lake).select("doc_id", "kept")
        )
    )
    held_out_ids = [doc_id for doc_id in labels if doc_id % 2 == 0]
    assert sum(
        predictions[doc_id] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)


def test_main_text_matches_article_element(spark, medium_lake, pages):
    def extract_article_text(page_html):
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    result = queries.main_texts(spark, medium_lake).select("page_id", "text")
    assert_rows_equal(
        result,
        [(page_id, extract_article_text(text)) for page_id, text in pages.items()],
    )
