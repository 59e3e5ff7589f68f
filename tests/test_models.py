"""Test that models recover patterns in synthetic data without leaking held-out or future data."""

import math
import random

import pytest
from pyspark.sql.functions import coalesce, col, expr, percentile_approx, when

from rimelake.functions.numbers import INT_MAX
from rimelake.models.climate_types import cluster_climates
from rimelake.models.rain_tomorrow import build_forecast_examples, score, train
from rimelake.models.segments import predict_segments, build_spending_profiles
from rimelake.models.temperature_fill import estimate_temperatures
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.lake import STATIONS, USER_EVENTS, USER_HASHES, WEATHER
from tests.support import assert_rows_equal, day, collect_sorted_rows, write_lake

START, DAYS = "2010-01-01", 2200


@pytest.fixture(scope="module")
def true_temperatures():
    """Generate a shared temperature signal with six station offsets; the warmest starts late."""
    rng = random.Random(0)
    anomaly = 0.0
    temperatures = {}
    for offset in range(DAYS):
        anomaly = 0.7 * anomaly + rng.gauss(0, 25)
        shared_signal = 80 * math.sin(2 * math.pi * offset / 365.25) + anomaly
        for station_index in range(6 if offset > 400 else 5):
            reading = round(shared_signal + 20 * station_index + rng.gauss(0, 4))
            temperatures[f"S{station_index}", day(START, offset)] = reading
    return temperatures


def make_station_network(spark, data_dir, temperatures):
    lake = write_lake(
        data_dir,
        weather=[
            (key[0].encode(), key[1], value, None)
            for key, value in temperatures.items()
        ],
        stations=[(f"S{n}", None, None, 50 + n / 50, 8.0, None) for n in range(6)],
    )
    return WEATHER.read(spark, lake), STATIONS.read(spark, lake)


def test_imputes_temperatures_from_neighbours_without_holdout_leakage(
    spark, tmp_path, true_temperatures
):
    gaps = dict.fromkeys(random.Random(0).sample(sorted(true_temperatures), 300))
    outlier = {("S1", day(START)): INT_MAX}
    observations_df, stations_df = make_station_network(
        spark, tmp_path, true_temperatures | gaps | outlier
    )
    estimates = collect_sorted_rows(
        estimate_temperatures(observations_df, stations_df, 15).drop("observed")
    )
    errors = [
        abs(row[2] - true_temperatures[row[:2]])
        for row in estimates
        if row[1].day != 15
    ]
    assert sum(errors) / len(errors) < 7

    corrupted_df = observations_df.withColumn(
        "tempAvg", expr("if(day(date) = 15, 999, tempAvg)")
    )
    assert_rows_equal(
        estimate_temperatures(corrupted_df, stations_df, 15).drop("observed"), estimates
    )


def test_forecast_ignores_same_day_and_future_observations(spark, small_lake, tmp_path):
    observations_df = WEATHER.read(spark, small_lake)
    model_path = str(tmp_path / "model")
    examples_df = build_forecast_examples(observations_df)
    train(examples_df, model_path)
    [(cutoff_date,)] = collect_sorted_rows(
        examples_df.agg(percentile_approx("date", 0.5))
    )
    inverted_rain = when(
        col("date") >= cutoff_date, (col("precipitation") == 0).cast("int")
    )
    altered_df = observations_df.filter("precipitation >= 0").withColumn(
        "precipitation", coalesce(inverted_rain, "precipitation")
    )
    before, after = (
        collect_sorted_rows(
            score(df.filter(col("date") <= cutoff_date), model_path).drop("wet")
        )
        for df in (examples_df, build_forecast_examples(altered_df))
    )
    assert before and before == after


def test_held_out_labels_do_not_affect_predictions(spark, small_lake):
    source_dfs = (table.read(spark, small_lake) for table in (USER_EVENTS, USER_HASHES))
    profiles_df = build_spending_profiles(*source_dfs)
    relabelled_df = profiles_df.withColumn(
        "known_segment", expr("if(user_id % 5 = 0, 'business', known_segment)")
    )
    before, after = (
        collect_sorted_rows(predict_segments(df, 5).drop("known_segment"))
        for df in (profiles_df, relabelled_df)
    )
    assert before == after and len({row[-1] for row in before}) > 1


def test_clustering_separates_distinct_climates_with_constant_feature(spark):
    climates = [
        (n % 4, 100.0 * (n % 2) + n / 50, 10.0 * (n % 4 // 2), 0.3) for n in range(40)
    ]
    schema = "kind int, mean_temp double, temp_spread double, rain_share double"
    clustered_df = cluster_climates(create_dataframe(spark, climates, schema), 4)
    pairs = collect_sorted_rows(clustered_df.select("cluster", "kind").distinct())
    assert [cluster for cluster, _ in pairs] == [0, 1, 2, 3]
