"""Climate statistics: anomalies, trends, a network-wide series and per-station quantiles."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    size,
    sort_array,
    struct,
    try_divide,
)

from rimelake.functions.numbers import snap_to_zero
from rimelake.operators.sizing import limit_task_size, repartition_by_size
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import aggregate_monthly_temperature, with_text_ids

MIN_MONTHS_FOR_TREND = 24
QUANTILE_ACCURACY = 2_000


def compute_monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compare each station's monthly mean with its normal, that calendar month's long-term mean."""
    month_window = Window.partitionBy("station_id", "month")
    normals = {
        "n_years": count("*").over(month_window).cast("int"),
        "normal": avg("mean_temp").over(month_window),
    }
    metric_columns = ("mean_temp", "normal", "anomaly")
    return (
        repartition_by_size(aggregate_monthly_temperature(observations), "station_id")
        .withColumns(normals)
        .withColumn("anomaly", col("mean_temp") - col("normal"))
        .withColumns({name: snap_to_zero(col(name)) for name in metric_columns})
    )


def fit_temperature_trends(
    observations: DataFrame, min_months: int = MIN_MONTHS_FOR_TREND
) -> DataFrame:
    """Fit each station's trend per decade, using one slope and an intercept per calendar month.

    The least-squares slope is the within-month sum of cross-products over the sum of squares.
    """
    regression_sums = (
        repartition_by_size(aggregate_monthly_temperature(observations), "station_id")
        .groupBy("station_id", "month")
        .agg(
            count("*").alias("n_months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            regr_sxy("mean_temp", "year").alias("products"),
            regr_sxx("mean_temp", "year").alias("squares"),
        )
    )
    slope = try_divide(F.sum("products"), F.sum("squares"))
    return (
        regression_sums.groupBy("station_id")
        .agg(
            F.sum("n_months").cast("int").alias("n_months"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            snap_to_zero(10 * slope).alias("trend_per_decade"),
        )
        .filter(col("n_months") >= min_months)
    )


def compute_network_series(observations: DataFrame, iterations: int) -> DataFrame:
    """Estimate one temperature ``anomaly`` per year for a network with changing station coverage.

    Each monthly mean is modelled as an offset per station and calendar month plus the year's
    anomaly. Starting from zero anomalies, offsets and anomalies are estimated alternately.

    All years of an offset are stored in one row, so an iteration is a scan that shuffles one row
    per year and task. Only the anomalies, one value per year, are carried between iterations.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with limit_task_size(observations):
        return _fit_network_series(
            aggregate_monthly_temperature(observations), iterations
        )


def _fit_network_series(monthly_means: DataFrame, iterations: int) -> DataFrame:
    series = materialize(
        monthly_means.groupBy("station_id", "month").agg(
            sort_array(collect_list(struct("year", "mean_temp"))).alias("values"),
            avg("mean_temp").alias("normal"),
        ),
        "series",
    )
    yearly_stats = materialize(
        series.select("station_id", "normal", inline("values"))
        .groupBy("year")
        .agg(
            count("*").alias("n_values"),
            count_distinct("station_id").alias("n_stations"),
            avg(col("mean_temp") - col("normal")).alias("departure"),
        ),
        "years",
    )
    # An offset is its normal minus the mean anomaly of the years it covers. So a year's anomaly is
    # its mean departure from the normals plus a bias that depends only on those sets of years.
    coverage_counts = series.groupBy(col("values.year").alias("years")).count()
    coverage_counts = materialize(coverage_counts, "coverages")
    departure = dict(yearly_stats.select("year", "departure").collect())
    bias = dict.fromkeys(departure, 0.0)
    for _ in range(iterations - 1):
        bias = _coverage_bias(
            coverage_counts, {year: departure[year] + bias[year] for year in bias}
        )
    anomaly = snap_to_zero(col("departure") + _year_map_literal(bias)[col("year")])
    return yearly_stats.select(
        "year", "n_values", "n_stations", anomaly.alias("anomaly")
    )


def estimate_temperature_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate each station's 1st, 50th and 99th temperature percentiles.

    Uses a mergeable sketch of bounded size. Each result is one of the station's readings, with a
    rank error of at most 1 / ``QUANTILE_ACCURACY``.
    """
    quantiles = percentile_approx("tempAvg", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    columns = (
        quantiles[index].alias(name) for index, name in enumerate(["p01", "p50", "p99"])
    )
    by_station = observations.dropna(subset=["station_id", "tempAvg"]).groupBy(
        "station_id"
    )
    return with_text_ids(by_station.agg(count("*").alias("n_readings"), *columns))


def _coverage_bias(
    coverage_counts: DataFrame, anomalies: dict[int, float]
) -> dict[int, float]:
    """Return each year's bias: the average, over offsets covering it, of their mean anomaly."""
    anomaly_map = _year_map_literal(anomalies)
    total = aggregate("years", lit(0.0), lambda acc, year: acc + anomaly_map[year])
    weighted = coverage_counts.withColumn(
        "weighted", col("count") * total / size("years")
    )
    by_year = weighted.withColumn("year", explode("years")).groupBy("year")
    return dict(by_year.agg(F.sum("weighted") / F.sum("count")).collect())


def _year_map_literal(values: dict[int, float]) -> Column:
    """Build a constant map column from one JSON literal instead of two literals per year."""
    entries = json.dumps(
        [{"year": year, "value": value} for year, value in values.items()]
    )
    return map_from_entries(
        from_json(lit(entries), "array<struct<year:int,value:double>>")
    )
