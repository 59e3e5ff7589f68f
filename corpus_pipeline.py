"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve the input columns, including any extra columns regardless of their names.
Every stage processes texts of any length without truncation and returns no rows for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rimelake.functions.columns import unique_column_name
from rimelake.llm.cotraining import cotrain
from rimelake.llm.decontamination import decontaminate
from rimelake.llm.jaccard import drop_near_duplicates
from rimelake.llm.mixing import cyclic_weights, mix_sources
from rimelake.llm.secret_scan import train_scanner
from rimelake.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from rimelake.session import start_session
from rimelake.sources.scratch import materialize, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and drop those it rejects.

    Documents whose text is null or has no words are also dropped. A null id, language or source is
    treated as a regular value, and duplicate rows are either all kept or all dropped.
    """
    return cotrain(docs, LABELS.read(spark, sf_dir)).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each group keeps the document with the lowest id (nulls last, ties broken by content). Exact
    duplicates are reduced to one row, but rows without words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Other documents pass through unchanged, including those with null or empty text. Duplicate rows
    are either all kept or all dropped.
    """
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir), remove="documents")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the redacted documents.

    No rows are dropped, and null text remains null.
    """
    original_text_col = unique_column_name(docs, "original")
    redacted = train_scanner(docs).redact(
        docs.withColumn(original_text_col, col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("text") != col(original_text_col), length).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the input's total word count, with weights cycling through 1, 2 and 3.

    Returns one row per sampled copy. The null source is ordered last. Texts without words are never
    sampled, and duplicate rows are sampled identically. Columns added by ``mix_sources`` overwrite
    input columns of the same name.
    """
    return mix_sources(docs, cyclic_weights(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    materialized = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*materialized)
        materialized = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(start_session("corpus"), arguments.data).write.parquet(arguments.output)
