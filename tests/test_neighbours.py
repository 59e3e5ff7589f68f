"""Test that neighbour searches are exact with both pairwise and grid-cell comparisons."""

import random

import pytest

from rimelake.operators.crowds import cover_dense_sites
from rimelake.operators.proximity import SpatialGrid
from rimelake.plans import neighbours
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.lake import STATIONS, WEATHER
from rimelake.weather import blocks
from rimelake.weather.neighbours import impute_precipitation, find_temperature_outliers
from rimelake.weather.systems import find_rain_systems
from tests import expectations
from tests.awkward import STATION_COORDINATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    measure_row_metrics,
    write_lake,
)

# Low enough that the centre of town_lake is dense, while its outskirts and other locations aren't.
SMALL_DENSITY_THRESHOLD = 60
POINT_SCHEMA = "id int, latitude double, longitude double"


@pytest.fixture(scope="module")
def town_lake(spark, tmp_path_factory):
    """Write a lake with a Gaussian cluster of stations, some co-located or centimetres apart."""
    rng = random.Random(1)
    coordinates = dict(STATION_COORDINATES)
    coordinates |= {
        f"TOWN{n}": (rng.gauss(10, 0.6), rng.gauss(20, 0.6)) for n in range(150)
    }
    coordinates |= {f"SAME{n}": (10.3, 20.3) for n in range(20)}
    coordinates |= {f"ROOF{n}": (9.8 + rng.random() / 1e5, 20.0) for n in range(20)}
    weather = [
        (
            station_id.encode(),
            day("2020-02-20", offset),
            rng.randrange(30)
            + rng.choice([-200, -110, 110, 200] + [0] * (2 + 5 * offset)),
            rng.choice([None] * (40 if offset % 4 == 0 else 4) + [-1, 3] + [0] * 10),
        )
        for station_id in coordinates
        for offset in range(16)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    stations = [
        (station_id, None, None, *lat_lon, None)
        for station_id, lat_lon in coordinates.items()
    ]
    return write_lake(
        tmp_path_factory.mktemp("town"), weather=weather, stations=stations
    )


@pytest.fixture
def town(spark, town_lake):
    return WEATHER.read(spark, town_lake), STATIONS.read(spark, town_lake)


def test_town_fixture_has_dense_border_and_sparse_stations(town):
    points_df = SpatialGrid(
        town[1], "station_id", 50_000, SMALL_DENSITY_THRESHOLD
    ).points
    density_flags_df = points_df.select("crowded", "near_crowd").distinct()
    assert_rows_equal(density_flags_df, [(True, True), (False, True), (False, False)])


def test_nearest_stations_in_dense_region(spark, town_lake):
    result_df = neighbours.nearest_stations(spark, town_lake)
    assert_matches_sql(result_df, town_lake, neighbours.NEAREST_STATIONS_SQL)


def test_precipitation_imputation_in_dense_region(town, town_lake):
    result_df = impute_precipitation(*town, crowd=SMALL_DENSITY_THRESHOLD)
    assert_matches_sql(
        result_df, town_lake, neighbours.FILL_PRECIPITATION_FROM_NEIGHBOURS_SQL
    )


def test_temperature_outliers_in_dense_region(town, town_lake):
    result_df = find_temperature_outliers(*town, crowd=SMALL_DENSITY_THRESHOLD)
    assert_matches_sql(result_df, town_lake, neighbours.PROPOSE_CORRECTIONS_SQL)


def test_rain_systems_in_dense_region(town, town_lake):
    expectations.rain_systems(
        find_rain_systems(*town, crowd=SMALL_DENSITY_THRESHOLD), town_lake
    )


def test_compact_dense_cluster_shares_one_cell_cover_without_pairing(spark):
    points = [(n, 40 + n % 50 / 1e3, 10 + n // 50 / 1e3) for n in range(2500)]
    grid = SpatialGrid(create_dataframe(spark, points, POINT_SCHEMA), "id", 50_000)
    cover = cover_dense_sites(grid)
    assert grid.pairs(grid.points, grid.points, []).isEmpty()
    assert cover.cells.count() <= 8 and cover.members.count() == len(points)


def test_zero_radius_pairs_only_colocated_points(spark):
    points = [(1, 0.0, 180.0), (2, 0.0, -180.0), (3, 0.00001, 180.0)]
    grid = SpatialGrid(create_dataframe(spark, points, POINT_SCHEMA), "id", 0)
    pairs_df = grid.pairs(grid.points, grid.points, [], other="id").filter("id < other")
    assert_rows_equal(pairs_df.select("id", "other", "distance_m"), [(1, 2, 0)])


def test_outlier_detection_avoids_shuffling_candidate_rows(
    spark, tmp_path, as_if_large
):
    rng = random.Random(2)
    stations = [(f"S{n}", None, None, 10 + n / 40, 20.0, None) for n in range(24)]
    weather = [
        (station[0].encode(), day("1969-01-01", n), rng.randrange(600), 0)
        for station in stations
        for n in range(900)
    ]
    lake = write_lake(tmp_path / "lake", weather=weather, stations=stations)
    metrics = measure_row_metrics(
        spark, tmp_path, lambda: neighbours.propose_corrections(spark, lake)
    )
    assert metrics["shuffled"] < len(weather) / 4
    result_df = neighbours.propose_corrections(spark, lake)
    assert_matches_sql(result_df, lake, neighbours.PROPOSE_CORRECTIONS_SQL)


def test_temperature_outliers_across_multiple_blocks(town, town_lake, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_STATIONS", 128)
    assert_matches_sql(
        find_temperature_outliers(*town), town_lake, neighbours.PROPOSE_CORRECTIONS_SQL
    )


def test_temperature_outliers_within_single_block(town, town_lake):
    assert_matches_sql(
        find_temperature_outliers(*town), town_lake, neighbours.PROPOSE_CORRECTIONS_SQL
    )
