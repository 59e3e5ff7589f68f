"""Predict each station's next-day rain probability with a second-order Markov chain.

Transition probabilities are estimated separately for each bucket of historical wet-day fraction
(``wetness``). Training is a single aggregation, and the model is a small, portable Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    floor,
    isnotnull,
    lag,
    when,
)

from rimelake.sources.datasets import read_dataset, write_dataset
from rimelake.weather.daily import (
    partition_by_station,
    explode_days,
    is_rain,
    build_precipitation_arrays,
)

FEATURES = ["wet_yesterday", "wet_day_before", "wetness"]
MODEL_SCHEMA = (
    "wet_yesterday boolean, wet_day_before boolean, wetness int, probability double"
)
WETNESS_STEPS = 20
# Cold-start prior: each station starts with this many pseudo-observations of typical weather.
PRIOR_DAYS = 9
PRIOR_WET_FRACTION = 1 / 3
# Pseudocount that shrinks sparse states toward the pooled rate for the same ``wet_yesterday``.
SMOOTHING = 50


def build_forecast_examples(observations: DataFrame) -> DataFrame:
    """Build an example for each observed day whose previous day was also observed.

    The label is ``wet``, and the features use only earlier days.
    """
    station_window = Window.partitionBy("station_id").orderBy("date")
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_lagged_wet(lag_days: int) -> Column:
        is_observed = lag("date", lag_days).over(station_window) == date_sub(
            "date", lag_days
        )
        return when(is_observed, lag("wet", lag_days).over(station_window))

    wet_days = count_if("wet").over(history_window) + PRIOR_DAYS * PRIOR_WET_FRACTION
    wet_fraction = wet_days / (count("*").over(history_window) + PRIOR_DAYS)
    daily_precipitation = explode_days(
        partition_by_station(build_precipitation_arrays(observations)), "precipitation"
    )
    examples = daily_precipitation.withColumn("wet", is_rain()).select(
        "station_id",
        "date",
        "wet",
        get_lagged_wet(1).alias("wet_yesterday"),
        get_lagged_wet(2).alias("wet_day_before"),
        floor(wet_fraction * WETNESS_STEPS).cast("int").alias("wetness"),
    )
    return examples.filter(isnotnull("wet_yesterday")).withColumn(
        "wet_day_before", coalesce("wet_day_before", "wet_yesterday")
    )


def train(examples: DataFrame, model_location: str) -> None:
    """Estimate each state's ``probability`` from all examples and overwrite the saved model."""
    counts = examples.groupBy(FEATURES).agg(
        count_if("wet").alias("wet"), count("*").alias("examples")
    )
    pooling_window = Window.partitionBy("wet_yesterday")
    pooled_rate = F.sum("wet").over(pooling_window) / F.sum("examples").over(
        pooling_window
    )
    probability = (col("wet") + SMOOTHING * pooled_rate) / (col("examples") + SMOOTHING)
    write_dataset(
        counts.select(*FEATURES, probability.alias("probability")), model_location
    )


def score(examples: DataFrame, model_location: str) -> DataFrame:
    """Return the label and predicted ``probability``; unseen states use the wetness bucket midpoint."""
    model = read_dataset(examples.sparkSession, model_location, MODEL_SCHEMA)
    probability = coalesce("probability", (col("wetness") + 0.5) / WETNESS_STEPS)
    # Broadcast the model (one row per state, under 100 rows) to avoid a sort-merge join.
    scored = examples.join(broadcast(model), FEATURES, "left")
    return scored.select("station_id", "date", "wet", probability.alias("probability"))
