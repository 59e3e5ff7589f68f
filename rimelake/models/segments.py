"""Predict segments from spending behaviour for users missing from the segment lookup."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from rimelake.functions.numbers import finite_or_null
from rimelake.sources.scratch import materialize
from rimelake.users.enrichment import SEGMENTS, deduplicate_events, enrich_totals

# Fallback segment used when there is no training data.
DEFAULT_SEGMENT = "standard"
FEATURES = ["log_amount", "log_events"]


def build_spending_profiles(events: DataFrame, dump: DataFrame) -> DataFrame:
    """Return the features and ``known_segment`` (null if invalid) of each user with spending.

    Absolute amounts are log-transformed, so refunds count and outliers don't dominate.
    """
    known_segment = when(col("segment").isin(*SEGMENTS), col("segment")).alias(
        "known_segment"
    )
    spending = (
        deduplicate_events(
            events.filter(
                finite_or_null(col("amount")).isNotNull() & isnotnull("user_id")
            )
        )
        .groupBy("user_id")
        .agg(
            avg(log1p(F.abs("amount"))).alias("log_amount"),
            log(count("*")).alias("log_events"),
        )
    )
    return enrich_totals(spending, dump, ["segment"]).select(
        "user_id", known_segment, *FEATURES
    )


def predict_segments(profiles: DataFrame, holdout_modulus: int) -> DataFrame:
    """Return each user's ``predicted_segment`` using Gaussian naive Bayes, trained in one pass.

    Users whose id is divisible by ``holdout_modulus`` are flagged as ``held_out`` and excluded from
    training, so they can be used to evaluate the model's accuracy.
    """
    users = materialize(profiles, "profiles").withColumn(
        "held_out", col("user_id") % holdout_modulus == 0
    )
    users = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(users)
    training_df = users.filter(isnotnull("known_segment") & ~col("held_out"))
    classes = sorted(training_df.agg(collect_set("known_segment")).first()[0])
    if len(classes) < 2:
        prediction = lit(classes[0] if classes else DEFAULT_SEGMENT)
    else:
        label = array_position(lit(classes), col("known_segment")) - 1
        model = NaiveBayes(modelType="gaussian").fit(
            training_df.withColumn("label", label)
        )
        users = model.transform(users)
        prediction = lit(classes)[col("prediction").cast("int")]
    prediction = prediction.alias("predicted_segment")
    return users.select("user_id", "known_segment", "held_out", prediction)
