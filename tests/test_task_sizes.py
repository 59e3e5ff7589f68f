"""Test that a smaller task size splits the archive across more tasks without changing results."""

import random

import pytest

from rimelake.plans.catalog import discover_queries
from rimelake.session import settings
from rimelake.sources.lake import STATIONS, WEATHER
from rimelake.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    day,
    measure_row_metrics,
    collect_sorted_rows,
    write_parquet,
)

# Unless overridden, these settings run each stage as a single task.
SINGLE_TASK_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "0",
}
QUERIES = [
    "temperature_fill_model",
    "monthly_temperature_anomalies",
    "network_temperature_series",
    "rain_systems",
    "rain_tomorrow_model",
    "station_climate_clusters",
    "station_temperature_trend",
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Write synthetic readings for eight groups of three stations, one file per group."""
    data_dir = tmp_path_factory.mktemp("groups")
    rng = random.Random(0)
    stations = []
    for group in range(8):
        latitudes = {f"G{group}S{n}": 9.0 * group + n / 4 for n in range(3)}
        stations += [
            (station_id, None, None, latitude, 8.0, None)
            for station_id, latitude in latitudes.items()
        ]
        weather = [
            (
                station_id.encode(),
                day("2016-06-01", n),
                rng.randrange(200),
                rng.choice([0, 0, 7]),
            )
            for station_id in latitudes
            for n in range(800)
        ]
        write_parquet(
            data_dir / "weather.parquet" / f"{group}.parquet", weather, WEATHER.schema
        )
    write_parquet(data_dir / "stations.parquet", stations, STATIONS.schema)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_smaller_task_size_reduces_max_rows_per_task(
    spark, lake, as_if_large, tmp_path, name
):
    results = []

    def run_query():
        # Cluster IDs are arbitrary, so exclude them from the comparison.
        results.append(
            materialize(discover_queries()[name](spark, lake).drop("cluster"), "result")
        )
        return results[-1]

    def measure_max_task_rows(task_bytes):
        (run_dir := tmp_path / task_bytes).mkdir()
        with settings(
            spark, {**SINGLE_TASK_CONF, "spark.rimelake.taskBytes": task_bytes}
        ):
            max_task_rows = measure_row_metrics(spark, run_dir, run_query)["most held"]
            assert {
                setting: spark.conf.get(setting) for setting in SINGLE_TASK_CONF
            } == SINGLE_TASK_CONF
        return max_task_rows

    assert measure_max_task_rows("8k") <= measure_max_task_rows("1g") / 2
    assert collect_sorted_rows(results[1])
    assert_rows_equal(results[0], collect_sorted_rows(results[1]))
