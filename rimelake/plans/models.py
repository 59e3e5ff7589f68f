"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimelake.functions.dates import parse_date
from rimelake.models import climate_types, rain_tomorrow, segments, temperature_fill
from rimelake.operators.sizing import limit_task_size
from rimelake.sources.lake import STATIONS, USER_EVENTS, USER_HASHES, WEATHER
from rimelake.sources.scratch import materialize, scratch_location


def rain_tomorrow_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2018-01-01",
    model: str | None = None,
) -> DataFrame:
    """Train and save a model on days before ``cutoff``; predict rain probability for the rest."""
    is_training = col("date") < parse_date(cutoff)
    model = model or scratch_location(spark, "rain-model")
    examples = rain_tomorrow.build_forecast_examples(WEATHER.read(spark, data_dir))
    examples = materialize(examples, "examples")
    rain_tomorrow.train(examples.filter(is_training), model)
    return rain_tomorrow.score(examples.filter(~is_training), model)


def temperature_fill_model(
    spark: SparkSession, data_dir: str, held_out_day: int = 15, **limits: float
) -> DataFrame:
    """Impute missing daily temperatures and predict held-out values for evaluation."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return temperature_fill.estimate_temperatures(
        observations, stations, held_out_day, **limits
    )


def station_climate_clusters(
    spark: SparkSession, data_dir: str, types: int = 4
) -> DataFrame:
    """Cluster stations into climate types by temperature, variability and share of rain days."""
    observations = WEATHER.read(spark, data_dir)
    with limit_task_size(observations):
        return climate_types.cluster_climates(
            climate_types.compute_climate_features(observations), types
        )


def predict_user_segment(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a segment for every user with spending, training on users with a known segment."""
    events = USER_EVENTS.read(spark, data_dir)
    user_hashes = USER_HASHES.read(spark, data_dir)
    return segments.predict_segments(
        segments.build_spending_profiles(events, user_hashes), hold_out_every
    )
