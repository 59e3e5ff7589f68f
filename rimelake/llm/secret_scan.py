"""Secret detection and redaction using regex rules and a random forest to filter false positives.

The forest is trained with Spark ML and sent to executors as plain arrays, so documents are
scanned, classified and redacted map-side, without shuffling the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    split,
)

from rimelake.functions.columns import unique_column_name
from rimelake.llm.batches import make_arrow_udf
from rimelake.llm.columns import (
    replace_spans,
    text_or_empty,
    deterministic_uniform,
    with_struct_fields,
)
from rimelake.llm.samples import bounded_sample
from rimelake.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    EXAMPLE_WORDS,
    IDENTIFIER_WORDS,
    MAX_WORD,
    MIN_WORD,
    SETTINGS_WORDS,
    Candidate,
    features,
    find_candidates,
)
from rimelake.llm.secret_examples import generate_synthetic_findings
from rimelake.shipping import pickle_module_by_value
from rimelake.sources import storage
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.scratch import cached, scratch_location

pickle_module_by_value(__name__)

CONTEXT_COLUMNS = ("value", "before", "after", "path")
LABELLED_FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
SPAN_FIELDS = "start: int, end: int, kind: string"
CANDIDATES_TYPE = (
    f"array<struct<{SPAN_FIELDS}, value: string, before: string, after: string>>"
)
FINDINGS_TYPE = (
    f"struct<n_candidates: int, secrets: array<struct<{SPAN_FIELDS}, score: double>>>"
)
REDACTION_MASK = "[REDACTED]"
# Always included, so that even a tiny corpus yields a dictionary with common English words.
COMMON_WORDS = frozenset(
    "the and for with that this from have not are was you can will use new get set name user data"
    " file page time value list item type text line code server client account service".split()
)
CUE_WORDS = CREDENTIAL_WORDS | IDENTIFIER_WORDS | EXAMPLE_WORDS | SETTINGS_WORDS


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. A leaf's child indices point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    chance: np.ndarray

    def predict(self, feature_rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret, averaged over all trees."""
        nodes = np.tile(self.roots, (len(feature_rows), 1))
        while True:
            go_right = (
                np.take_along_axis(feature_rows, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            if np.array_equal(
                next_nodes := self.children[nodes, go_right.astype(int)], nodes
            ):
                return self.chance[nodes].mean(axis=1)
            nodes = next_nodes


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: frozenset[str]

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Scan for secrets and add the ``n_candidates``, ``secrets`` and ``redacted`` columns.

        Each secret has ``start`` and ``end`` UTF-8 byte offsets, the ``kind`` of rule that matched
        and a ``score`` of at least ``threshold``. Overlapping secrets are merged. ``path_col`` is
        the column holding the document's source path; null is treated as an empty path.

        Null text has no candidates and stays null. Texts are scanned in full regardless of length.
        Duplicate rows are preserved, empty input gives empty output, and existing columns with
        the same names as the output columns are overwritten.
        """
        scanned = with_struct_fields(
            docs, self._findings(docs.sparkSession, path_col, threshold)
        )
        return scanned.withColumn(
            "redacted", replace_spans(col("text"), col("secrets"), REDACTION_MASK)
        )

    def redact(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Mask the secrets in ``text``, leaving all other columns unchanged."""
        findings_col = unique_column_name(docs, "findings")
        docs = docs.withColumn(
            findings_col, self._findings(docs.sparkSession, path_col, threshold)
        )
        redacted = replace_spans(
            col("text"), col(findings_col)["secrets"], REDACTION_MASK
        )
        return docs.withColumn("text", redacted).drop(findings_col)

    def _findings(self, spark: SparkSession, path_col: str, threshold: float) -> Column:
        forest, dictionary = self.forest, self.dictionary

        def scan_batch(texts: pa.Array, paths: pa.Array) -> list[dict]:
            results = [{"n_candidates": 0, "secrets": []} for _ in range(len(texts))]
            candidates, paths = list(find_candidates(texts)), paths.to_pylist()
            feature_rows = [
                features(
                    candidate.value,
                    candidate.before,
                    candidate.after,
                    paths[candidate.row],
                    dictionary,
                )
                for candidate in candidates
            ]
            for candidate, score in zip(
                candidates,
                forest.predict(np.array(feature_rows)) if feature_rows else (),
            ):
                results[candidate.row]["n_candidates"] += 1
                if score >= threshold:
                    _add_secret(results[candidate.row]["secrets"], candidate, score)
            return results

        return make_arrow_udf(spark, lambda: scan_batch, FINDINGS_TYPE)(
            text_or_empty(), text_or_empty(path_col)
        )


def list_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate for review. Add ``is_secret`` to use them as training data."""

    def find_candidates_per_text(texts: pa.Array) -> list[list[tuple]]:
        results = [[] for _ in range(len(texts))]
        for candidate in find_candidates(texts):
            results[candidate.row].append(candidate[1:])
        return results

    candidates = make_arrow_udf(
        docs.sparkSession, lambda: find_candidates_per_text, CANDIDATES_TYPE
    )(text_or_empty())
    docs = docs.select(
        "doc_id", text_or_empty(path_col).alias("path"), candidates.alias("candidates")
    )
    return docs.select("doc_id", "path", inline("candidates"))


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the ``size`` most frequent alphabetic words, plus the common and cue words."""
    word = explode(split(text_or_empty(), "[^A-Za-z0-9]+")).alias("word")
    words = docs.select(word).filter(octet_length("word").between(MIN_WORD, MAX_WORD))
    counts = words.groupBy(lower("word").alias("word")).count()
    counts = counts.filter(~col("word").rlike("[0-9]"))
    top_words = (
        counts.orderBy(desc("count"), "word").limit(size).toArrow()["word"].to_pylist()
    )
    return frozenset(top_words) | COMMON_WORDS | CUE_WORDS


def train_scanner(
    docs: DataFrame,
    findings: DataFrame | None = None,
    max_findings: int = 100_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretScanner:
    """Train a scanner on labelled findings, using a dictionary built from ``docs``.

    ``findings`` has the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``, like
    reviewed output of ``list_candidates``. A random sample of at most ``max_findings`` distinct
    rows is added to the synthetic findings. Unlabelled rows are dropped, and other nulls are
    treated as empty strings.
    """
    spark = docs.sparkSession
    dictionary = build_corpus_dictionary(docs)
    labelled = create_dataframe(
        spark,
        generate_synthetic_findings(sorted(dictionary - CUE_WORDS)),
        LABELLED_FINDINGS_SCHEMA,
    )
    random_key = deterministic_uniform(0, *CONTEXT_COLUMNS, "is_secret").alias("draw")
    if findings is not None:
        input_cols = [
            *(text_or_empty(name).alias(name) for name in CONTEXT_COLUMNS),
            col("is_secret").cast("boolean"),
        ]
        reviewed = findings.select(input_cols).dropna().select("*", random_key)
        labelled = labelled.union(
            bounded_sample(reviewed, "draw", max_findings).drop("draw")
        )

    def extract_features(*columns: pa.Array) -> list[np.ndarray]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [np.array(features(*row, dictionary)) for row in rows]

    feature_array = make_arrow_udf(spark, lambda: extract_features, "array<double>")(
        *map(col, CONTEXT_COLUMNS)
    )
    # Bagging depends on row order, so sort the bounded sample for the same result on any cluster.
    ordered = (
        labelled.select("*", random_key).repartition(1).sortWithinPartitions("draw")
    )
    examples = ordered.select(
        col("is_secret").cast("double").alias("label"), feature_array.alias("x")
    )
    examples = examples.select("label", array_to_vector(col("x")).alias("features"))
    with cached(examples):
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        ).fit(examples)
    return SecretScanner(extract_forest(spark, model), dictionary)


def extract_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a binary classifier with continuous features to a ``Forest`` via its saved nodes."""
    model_path = scratch_location(spark, "forest")
    model.save(model_path)
    stats = col("impurityStats")
    nodes = spark.read.parquet(storage.join(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = nodes.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)).alias("feature"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        greatest("leftChild", "id").alias("left"),
        greatest("rightChild", "id").alias("right"),
        (stats[1] / (stats[0] + stats[1])).alias("chance"),
    ).toArrow()
    storage.remove_owned(spark, model_path)
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, left, right, probability = (
        c.to_numpy() for c in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    children = np.column_stack([left, right]) + roots[tree_id, None]
    return Forest(roots, feature, threshold, children, probability)


def _add_secret(secrets: list[dict], candidate: Candidate, score: float) -> None:
    """Append a secret, or merge it into the last on overlap. Assumes ascending start offsets."""
    if secrets and candidate.start < (last := secrets[-1])["end"]:
        last.update(
            end=max(candidate.end, last["end"]), score=max(score, last["score"])
        )
    else:
        secrets.append(
            {
                "start": candidate.start,
                "end": candidate.end,
                "kind": candidate.kind,
                "score": score,
            }
        )
