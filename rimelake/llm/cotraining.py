"""A semi-supervised document quality classifier that learns from few labels by co-training.

Follows Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
logistic regression model uses a document's content and another only its metadata. In each round
both score all unlabelled documents on Spark, and each is refitted with the other's high-confidence
pseudo-labels. Their calibrated log odds are then combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    from_json,
    inline,
    lit,
    when,
    zip_with,
)

from rimelake.functions.columns import unique_column_name
from rimelake.llm.columns import (
    text_or_empty,
    deterministic_uniform,
    with_struct_fields,
)
from rimelake.llm.quality_views import (
    NUM_TEXT_STATISTICS,
    content_view,
    metadata_view,
    page_metadata,
)
from rimelake.llm.samples import bounded_sample
from rimelake.sources.scratch import materialize, release

VIEWS = ("content", "metadata")
# Every Nth labelled document of each class is held out from training for calibration.
CALIBRATION_INTERVAL = 4
# Maximum total sample weight of the pseudo-labels, relative to that of the true labels.
PSEUDO_LABEL_WEIGHT = 0.5
L2_PENALTY = 1.0
ROWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log odds."""

    weights: np.ndarray
    intercept: float

    def of_matrix(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def of_column(self, features: Column) -> Column:
        weights = from_json(lit(str(self.weights.tolist())), "array<double>")
        terms = zip_with(features, weights, lambda x, w: coalesce(x * w, lit(0.0)))
        return aggregate(
            terms, lit(float(self.intercept)), lambda acc, term: acc + term
        )


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Calibrated per-view models, their ensemble, and how many pseudo-labels each view produced."""

    views: dict[str, LinearModel]
    combination: LinearModel
    metadata: Sequence[Column]
    taught: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the probabilities of high quality: ``content_score``, ``metadata_score`` and ``score``.

        A document is marked ``kept`` if its score is at least the threshold. A text that is null or
        has no words scores 0, and long texts are not truncated. Null metadata is its own category.
        Duplicate rows get the same scores, empty input gives empty output, and existing columns
        with the same names are replaced. The documents are not shuffled.
        """
        scored_df, temp_col = self._with_scores(docs, threshold)
        return with_struct_fields(scored_df, col(temp_col)).drop(temp_col)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the documents that ``score`` marks as ``kept``, preserving the input schema."""
        scored_df, temp_col = self._with_scores(docs, threshold)
        return scored_df.filter(col(temp_col)["kept"]).drop(temp_col)

    def _with_scores(self, docs: DataFrame, threshold: float) -> tuple[DataFrame, str]:
        temp_col = unique_column_name(docs, "quality")
        struct = col(temp_col)
        logits = [
            self.views[view].of_column(struct[view]).alias(view) for view in VIEWS
        ]
        has_words = struct["content"].isNotNull().alias("has_words")
        combined_logit = self.combination.of_column(
            array(*(struct[view] for view in VIEWS))
        )
        scores = {f"{view}_score": struct[view] for view in VIEWS} | {
            "score": combined_logit
        }
        scores = {
            name: when(struct["has_words"], 1 / (1 + exp(-logit)))
            .otherwise(0.0)
            .alias(name)
            for name, logit in scores.items()
        }
        is_kept = (struct["has_words"] & (scores["score"] >= threshold)).alias("kept")
        df = docs.withColumn(temp_col, _build_feature_views(docs, self.metadata))
        df = df.withColumn(temp_col, F.struct(has_words, *logits))
        return df.withColumn(temp_col, F.struct(*scores.values(), is_kept)), temp_col


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    exchanges: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    pseudo_labels_per_class: int = 500,
) -> QualityClassifier:
    """Co-train a quality classifier on partially labelled documents.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). ``metadata`` lists categorical
    feature expressions and defaults to ``page_metadata()``. Training uses a random sample of at
    most ``max_labelled`` labelled documents and treats the rest as unlabelled. In each of
    ``exchanges`` rounds, each view pseudo-labels up to ``pseudo_labels_per_class`` new documents per
    class, sampled from all those with a calibrated probability of at least ``confidence``. Only the
    features of these bounded samples are collected to the driver.

    Null, conflicting and unmatched labels are ignored, as are documents without words. If several
    rows share a labelled id, only one is used. Unless both classes are labelled, no model is fitted
    and the classifier scores every document that has words as 0.5.
    """
    metadata = page_metadata() if metadata is None else metadata
    sample_key = deterministic_uniform(0, "doc_id", text_or_empty()).alias("draw")
    features = docs.select(
        "doc_id", sample_key, _build_feature_views(docs, metadata).alias("views")
    )
    features = features.select("doc_id", "draw", "views.*").filter(
        col("content").isNotNull()
    )
    features = materialize(features, "features")

    label_sample = materialize(
        _sample_labelled_docs(features, labels, max_labelled), "labelled"
    )
    labelled = (
        features.join(broadcast(label_sample), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    labelled = labelled.sort_by([("label", "ascending"), ("draw", "ascending")])
    unlabelled = features.join(broadcast(label_sample), "draw", "anti")
    if len(labelled["label"].unique()) < 2:
        constant_model = LinearModel(np.zeros(0), 0.0)
        models = dict.fromkeys(VIEWS, constant_model)
        ensemble = constant_model
        pseudo_label_counts = dict.fromkeys(VIEWS, 0)
    else:
        trainer = _Trainer(labelled)
        for round_num in range(1, exchanges + 1):
            candidates = _select_pseudo_labels(
                unlabelled, trainer.views, confidence, seed=round_num
            )
            sample = bounded_sample(
                candidates, "order", pseudo_labels_per_class, ["teacher", "label"]
            )
            sample = materialize(sample.drop("order"), "pseudo-labels")
            pseudo_labelled = features.join(broadcast(sample), "draw").dropDuplicates(
                ["draw", "teacher"]
            )
            trainer.learn(pseudo_labelled.toArrow())
            unlabelled = unlabelled.join(broadcast(sample), "draw", "anti")
        models = trainer.views
        ensemble = trainer.combination()
        pseudo_label_counts = trainer.taught()
    release(features, label_sample)
    return QualityClassifier(models, ensemble, metadata, pseudo_label_counts)


def _build_feature_views(docs: DataFrame, metadata: Sequence[Column]) -> Column:
    content = content_view(docs.sparkSession, text_or_empty())
    return F.struct(content.alias("content"), metadata_view(metadata).alias("metadata"))


def _sample_labelled_docs(
    features: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` labelled documents, returning their ``draw`` and ``label``."""
    quality = col("quality").cast("double")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    sample_keys = features.groupBy("doc_id").agg(F.min("draw").alias("draw"))
    labelled = sample_keys.join(mean_labels.filter("label IN (0, 1)"), "doc_id").drop(
        "doc_id"
    )
    return bounded_sample(labelled, "draw", max_docs)


def _select_pseudo_labels(
    df: DataFrame, models: dict[str, LinearModel], confidence: float, seed: int
) -> DataFrame:
    """Return a predicted ``label`` for each document and view (``teacher``) meeting ``confidence``."""
    predictions = [
        F.struct(lit(view).alias("teacher"), model.of_column(col(view)).alias("odds"))
        for view, model in models.items()
    ]
    df = df.select("draw", inline(array(*predictions)))
    confident_df = df.filter(
        F.abs("odds") >= np.log(confidence / (1 - confidence)).item()
    )
    label = (col("odds") > 0).cast("double").alias("label")
    return confident_df.select(
        "draw", "teacher", label, deterministic_uniform(seed, "draw").alias("order")
    )


class _Trainer:
    """Driver-side co-training state: the bounded training sets and the models fitted to them."""

    def __init__(self, labelled: pa.Table) -> None:
        # Stratified training/calibration split, which relies on the rows being sorted by label.
        labels = labelled["label"].to_numpy()
        index_in_class = np.arange(len(labels)) - np.searchsorted(labels, labels)
        held_out = index_in_class % CALIBRATION_INTERVAL == CALIBRATION_INTERVAL - 1
        self.training = labelled.filter(~held_out)
        self.calibration = labelled.filter(held_out)
        self.lessons: dict[str, list[pa.Table]] = {view: [] for view in VIEWS}
        self.views = {view: self._fit(view) for view in VIEWS}

    def learn(self, pseudo_labelled: pa.Table) -> None:
        for view in VIEWS:
            self.lessons[view].append(
                pseudo_labelled.filter(pc.field("teacher") != view).sort_by("draw")
            )
        self.views = {view: self._fit(view) for view in VIEWS}

    def taught(self) -> dict[str, int]:
        received_counts = [sum(map(len, self.lessons[view])) for view in VIEWS]
        return dict(zip(VIEWS, reversed(received_counts)))

    def combination(self) -> LinearModel:
        """Fit the ensemble on the held-out labels, with a prior that assumes independent views."""
        positive_rate = np.mean(self.training["label"].to_numpy())
        prior = LinearModel(
            np.ones(len(VIEWS)), -np.log(positive_rate / (1 - positive_rate))
        )
        return self._calibrate(self.views, prior)

    def _fit(self, view: str) -> LinearModel:
        tables = [self.training, *self.lessons[view]]
        n_labelled = len(self.training)
        features = self._matrix(tables, view)
        labels = np.concatenate([table["label"].to_numpy() for table in tables])
        weights = np.ones(len(labels))
        weights[n_labelled:] = min(
            1.0, PSEUDO_LABEL_WEIGHT * n_labelled / max(len(labels) - n_labelled, 1)
        )
        # Standardise only the text statistics, so the L2 penalty shrinks the many hashed features.
        mean = features[:n_labelled].mean(axis=0, dtype=float)
        scale = np.ones(features.shape[1])
        if view == "content":
            scale[:NUM_TEXT_STATISTICS] = (
                features[:n_labelled, :NUM_TEXT_STATISTICS].std(axis=0) + 0.01
            )
        features -= mean
        features /= scale
        fitted = _fit_logistic_regression(
            features, labels, weights, LinearModel(0 * mean, 0.0)
        )
        unscaled = LinearModel(
            fitted.weights / scale, fitted.intercept - mean @ (fitted.weights / scale)
        )

        calibrator = self._calibrate({view: unscaled}, LinearModel(np.ones(1), 0.0))
        slope = calibrator.weights[0]
        return LinearModel(
            slope * unscaled.weights, slope * unscaled.intercept + calibrator.intercept
        )

    def _calibrate(
        self, models: dict[str, LinearModel], prior: LinearModel
    ) -> LinearModel:
        held_out = self.calibration
        logits = [
            model.of_matrix(self._matrix([held_out], view))
            for view, model in models.items()
        ]
        return _fit_logistic_regression(
            np.column_stack(logits), held_out["label"].to_numpy(), 1.0, prior
        )

    def _matrix(self, tables: list[pa.Table], view: str) -> np.ndarray:
        values = np.concatenate(
            [pc.list_flatten(table[view]).to_numpy() for table in tables]
        )
        return values.reshape(-1, len(self.training[view][0]))


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float,
    prior: LinearModel,
) -> LinearModel:
    """Fit a sample-weighted logistic regression, L2-regularised towards ``prior``.

    Uses Newton's method with a backtracking line search, so the loss never increases.
    """
    design = np.column_stack([features, np.ones(len(features))])
    coefs = prior_coefs = np.append(prior.weights, prior.intercept)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        log_loss = np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + L2_PENALTY * np.sum((candidate - prior_coefs) ** 2) / 2

    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - labels)) + L2_PENALTY * (
            coefs - prior_coefs
        )
        hessian = L2_PENALTY * np.eye(len(coefs))
        row_scales = np.sqrt(weights * probs * (1 - probs))
        for start in range(0, len(design), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            scaled = design[chunk] * row_scales[chunk, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-3:
            break
    return LinearModel(coefs[:-1], coefs[-1])
