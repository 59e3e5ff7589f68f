"""Named queries that run each corpus operator on the full tables in a data directory.

Queries that can be expressed in SQL have a DuckDB equivalent in a constant named after the query.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from rimelake.llm.cotraining import cotrain
from rimelake.llm.decontamination import find_contamination
from rimelake.llm.host_rules import apply_host_rules
from rimelake.llm.jaccard import jaccard_join
from rimelake.llm.language import fit_language_profiles
from rimelake.llm.mixing import allocate_mix, cyclic_weights
from rimelake.llm.secret_scan import train_scanner
from rimelake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from rimelake.llm.tokens import count_tokens
from rimelake.llm.warc import read_warc, write_warc
from rimelake.llm.wrappers import extract_main_text
from rimelake.sources.scratch import scratch_location


def jaccard_components(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir), width, threshold).components()


LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.size >= 90 * (a.size + b.size - shared.size)),
reach(doc_id, other) AS (
    SELECT src, dst FROM links UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS least_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, detected secrets and redacted text."""
    docs = DOCUMENTS.read(spark, data_dir)
    findings = train_scanner(docs).scan(docs).withColumn("n_secrets", size("secrets"))
    return findings.select("doc_id", "n_candidates", "n_secrets", "secrets", "redacted")


def warc_round_trip(
    spark: SparkSession, data_dir: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write all pages to WARC with payload deduplication and return the records read back."""
    pages = PAGES.read(spark, data_dir)
    archives = write_warc(pages, scratch_location(spark, "archives"), min_revisit_bytes)
    records, gaps = read_warc(spark, archives, keep_payloads=False)
    if gap := gaps.first():
        raise OSError(
            f"{gap.archive} came back damaged at byte {gap.offset}: {gap.problem}"
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context length ``limit``.

    The default tokenizer is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), path)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text", "source")
    return apply_host_rules(docs).drop("source")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted without the 25% ``held_out`` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, combined and per view."""
    docs = DOCUMENTS.read(spark, data_dir)
    scores = cotrain(docs, LABELS.read(spark, data_dir)).score(docs)
    return scores.select("doc_id", "score", "kept", "content_score", "metadata_score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix whose source weights cycle over 1, 2, 3."""
    docs = DOCUMENTS.read(spark, data_dir)
    mix = allocate_mix(docs, cyclic_weights(docs))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(PAGES.read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item_id, {NORMALIZED_WORDS_SQL} AS words FROM benchmark),
wanted AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 11, 2)),
        lambda i: array_to_string(words[i:i + 12], ' '))) AS passage
    FROM items WHERE len(words) > 0),
texts AS (SELECT doc_id, {NORMALIZED_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT * FROM texts)),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places),
seen AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT width FROM wanted) ON width <= len(words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM seen JOIN wanted USING (width, passage)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
