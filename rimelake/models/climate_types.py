"""K-means climate clustering of stations by temperature mean, variability and rain-day fraction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, least, lit, stddev_pop, when

from rimelake.session import run_concurrently
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import explode_days, build_month_arrays

FEATURES = ["mean_temp", "temp_spread", "rain_share"]
MIN_DAYS = 180


def compute_climate_features(
    observations: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute features for stations with at least ``min_days`` of temperature and precipitation."""
    month_arrays = build_month_arrays(
        observations, temp="avg(tempAvg)", rains="max(precipitation)"
    )
    rain = col("rains")[col("slot")]
    return (
        explode_days(month_arrays, "temp", keep=lit(True))
        .withColumn("rain", when(rain >= 0, rain))
        .groupBy("station_id")
        .agg(
            avg("temp").alias("mean_temp"),
            stddev_pop("temp").alias("temp_spread"),
            avg((col("rain") > 0).cast("int")).alias("rain_share"),
            least(count("temp"), count("rain")).alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def cluster_climates(
    features: DataFrame, n_clusters: int, n_init: int = 3, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster`` column by running k-means on standardized features.

    K-means can converge to a poor local optimum, so ``n_init`` models are fitted concurrently with
    different seeds and the one with the lowest training cost is used.
    """
    features = materialize(features, "climates")
    if features.isEmpty():
        return features.withColumn("cluster", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, maxIter=100, seed=seed + seed_offset, predictionCol="cluster"
        ).fit(scaled)

    models = run_concurrently(features.sparkSession, fit_kmeans, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*features.columns, "cluster")
