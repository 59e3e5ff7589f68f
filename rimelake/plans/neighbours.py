"""Spatial queries over stations and their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimelake.operators.proximity import locate_points, find_nearest_neighbours
from rimelake.plans.fragments import STATION_DAYS_CTE, DISTANCES_CTE
from rimelake.sources.lake import STATIONS, WEATHER
from rimelake.weather.breaks import BreakRules, detect_breaks, trends_without_breaks
from rimelake.weather.maps import build_rain_share_grid
from rimelake.weather.neighbours import (
    NEIGHBOUR_RADIUS_M,
    impute_precipitation,
    find_temperature_outliers,
)
from rimelake.weather.systems import find_rain_systems


def nearest_stations(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Return the nearest neighbours of each station with valid coordinates, at any distance."""
    points = locate_points(STATIONS.read(spark, data_dir), "station_id")
    return find_nearest_neighbours(points, "station_id", neighbours)


NEAREST_STATIONS_SQL = f"""
WITH {DISTANCES_CTE}
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INT
           AS position,
       neighbour_id, distance_m
FROM distances QUALIFY position <= 3
"""


def fill_precipitation_from_neighbours(
    spark: SparkSession, data_dir: str, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Impute missing precipitation from the nearest station that measured it on the same day."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return impute_precipitation(observations, stations, radius_m)


FILL_PRECIPITATION_FROM_NEIGHBOURS_SQL = f"""
WITH {STATION_DAYS_CTE}, {DISTANCES_CTE},
offers AS (
    SELECT n.station_id, d.date, neighbour_id AS donor_id, distance_m, rain AS precipitation
    FROM distances n JOIN station_days d ON d.station_id = n.neighbour_id
    WHERE distance_m <= 50000 AND rain IS NOT NULL
)
SELECT station_id, date, donor_id, distance_m, precipitation
FROM station_days LEFT JOIN offers USING (station_id, date) WHERE rain IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY distance_m, donor_id) = 1
"""


def propose_corrections(
    spark: SparkSession,
    data_dir: str,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    tolerance: int = 100,
) -> DataFrame:
    """Return temperature outliers relative to nearby stations, with their correction deltas."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return find_temperature_outliers(observations, stations, radius_m, tolerance)


PROPOSE_CORRECTIONS_SQL = f"""
WITH {STATION_DAYS_CTE}, {DISTANCES_CTE}
SELECT own.station_id, own.date, own.temp, count(*)::INT AS neighbours,
       median(near.temp) AS neighbour_median, median(near.temp) - own.temp AS delta
FROM station_days own
JOIN distances n ON n.station_id = own.station_id AND distance_m <= 50000
JOIN station_days near ON near.station_id = n.neighbour_id AND near.date = own.date
WHERE near.temp IS NOT NULL
GROUP BY own.station_id, own.date, own.temp HAVING count(*) >= 3 AND abs(delta) > 100
"""


def rain_systems(
    spark: SparkSession, data_dir: str, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Group rain days at nearby stations and on adjacent dates into connected rain systems."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return find_rain_systems(observations, stations, radius_m)


def detect_station_breaks(
    spark: SparkSession, data_dir: str, **rules: float
) -> DataFrame:
    """Return persistent temperature shifts relative to neighbouring stations, with corrections."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return detect_breaks(observations, stations, BreakRules(**rules))


def homogenised_temperature_trend(
    spark: SparkSession, data_dir: str, **rules: float
) -> DataFrame:
    """Return the temperature trend of each station with breaks, before and after correction."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return trends_without_breaks(observations, stations, BreakRules(**rules))


def rain_day_map(
    spark: SparkSession, data_dir: str, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Interpolate the yearly share of rain days from nearby stations onto a half-degree grid."""
    observations = WEATHER.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return build_rain_share_grid(observations, stations, radius_m)


RAIN_DAY_MAP_SQL = f"""
WITH {STATION_DAYS_CTE}, {DISTANCES_CTE},
years AS (
    SELECT station_id, year(date)::INT AS year, count(*) AS measured,
           count(*) FILTER (rain > 0) AS wet
    FROM station_days WHERE rain IS NOT NULL GROUP BY ALL
),
points AS (
    SELECT (n // 720)::INT AS grid_row, (n % 720)::INT AS grid_col,
           radians(-89.75 + grid_row / 2) AS phi, radians(-179.75 + grid_col / 2) AS lam
    FROM range(360 * 720) AS numbers(n)
),
reach AS (
    SELECT station_id, grid_row, grid_col,
           round(2 * 6371000 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2)))) AS distance_m,
           1 / greatest(distance_m, 1) ** 2 AS weight
    FROM located a JOIN points b ON b.phi BETWEEN a.phi - 0.008 AND a.phi + 0.008
)
SELECT year, grid_row, grid_col, count(*) AS n_stations,
       sum(weight * wet) / sum(weight * measured) AS rain_share
FROM years JOIN reach USING (station_id) WHERE distance_m <= 50000 GROUP BY ALL
"""
