"""Interpolate station metrics onto a regular latitude-longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bit_count,
    bit_or,
    col,
    collect_list,
    cos,
    count,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from rimelake.functions import geo
from rimelake.operators.proximity import locate_points
from rimelake.weather.daily import build_month_arrays
from rimelake.weather.neighbours import NEIGHBOUR_RADIUS_M


def build_rain_share_grid(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    points_per_degree: int = 2,
) -> DataFrame:
    """Interpolate ``rain_share``, the fraction of measured days with rain, per year and grid point.

    Grid rows are indexed from the south and columns from longitude -180; points are cell centres.
    Stations within the radius are weighted by inverse squared distance, with distance clamped to
    at least one metre. Exploding each station to its nearby points avoids a join with the grid and
    lets dense clusters of stations be partially aggregated before the shuffle.
    """
    day_mask = expr("shiftleft(1L, slot)")
    monthly_counts = build_month_arrays(
        observations.filter(col("precipitation") >= 0),
        bit_count(bit_or(day_mask)).alias("measured"),
        bit_count(bit_or(when(col("precipitation") > 0, day_mask).otherwise(0))).alias(
            "wet"
        ),
    )
    yearly_counts = (
        monthly_counts.groupBy("station_id", year("month_start").alias("year"))
        .agg(F.sum("measured").alias("measured"), F.sum("wet").alias("wet"))
        .groupBy("station_id")
        .agg(collect_list(struct("year", "measured", "wet")).alias("years"))
    )
    located = yearly_counts.join(locate_points(stations, "station_id"), "station_id")
    weight = 1 / F.pow(greatest("distance_m", lit(1)), 2)
    rain_share = F.sum(weight * col("wet")) / F.sum(weight * col("measured"))
    return (
        _explode_grid_points(located, radius_m, points_per_degree)
        .select("grid_row", "grid_col", "distance_m", inline("years"))
        .groupBy("year", "grid_row", "grid_col")
        .agg(count("*").alias("n_stations"), rain_share.alias("rain_share"))
    )


def _explode_grid_points(
    located: DataFrame, radius_m: int, points_per_degree: int
) -> DataFrame:
    """Explode each row into one row per grid point within the radius of its ``place``."""
    phi, lam = col("place.phi"), col("place.lam")
    angular_radius = (radius_m + 1) / geo.EARTH_RADIUS_M
    n_rows = 180 * points_per_degree
    n_cols = 360 * points_per_degree

    def to_cell_index(angle: Column) -> Column:
        return floor(degrees(angle) * points_per_degree).cast("int")

    south = greatest(to_cell_index(phi + math.pi / 2 - angular_radius), lit(0))
    north = least(to_cell_index(phi + math.pi / 2 + angular_radius), lit(n_rows - 1))
    # A circle that contains a pole spans all longitudes.
    half_width = when(
        F.abs(phi) + angular_radius < math.pi / 2,
        asin(math.sin(angular_radius) / cos(phi)),
    )
    half_width = least(half_width, lit(math.pi))
    west = to_cell_index(lam + math.pi - half_width)
    east = least(to_cell_index(lam + math.pi + half_width), west + n_cols - 1)
    point = geo.place(
        (col("grid_row") + 0.5) / points_per_degree - 90,
        (col("grid_col") + 0.5) / points_per_degree - 180,
    )
    return (
        located.withColumn("grid_row", explode(sequence(south, north)))
        .withColumn("grid_col", explode(sequence(west, east)))
        .withColumn("grid_col", pmod("grid_col", lit(n_cols)))
        .withColumn("distance_m", geo.distance_m(col("place"), point))
        .filter(col("distance_m") <= radius_m)
    )
