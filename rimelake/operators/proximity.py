"""Exact geospatial neighbour searches, implemented as joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rimelake.functions import geo
from rimelake.operators.joins import lookup_join
from rimelake.operators.ranking import top_k_per_group
from rimelake.sources.scratch import materialize

# Side length of a cube that contains the globe; searches use cells with up to twice this side.
GLOBE_SIDE_M = 2**24
CELL_SIDES_M = [2**level for level in range(26)]
# Areas with more points than this are dense and are never joined pairwise.
DENSE_CELL_THRESHOLD = 500


def locate_points(points: DataFrame, id_column: str) -> DataFrame:
    """Return the id, ``site`` and ``place`` of each point with a valid latitude and longitude.

    Points with equal coordinates share a site.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    # Normalise longitude to 0 at the poles, where all longitudes are the same point.
    normalised_longitude = when(F.abs(latitude) < 90, longitude).otherwise(0.0)
    return points.filter(geo.is_valid_coordinate(latitude, longitude)).select(
        id_column,
        concat_ws(" ", latitude, normalised_longitude).alias("site"),
        geo.place(latitude, normalised_longitude).alias("place"),
    )


class SpatialGrid:
    """A spatial index of overlapping areas that turns a radius search into an equi-join.

    An area is a non-empty grid cell buffered by the radius. In addition to the columns from
    ``locate_points``, ``points`` has:

    * ``home``: the area of the point's own cell. It covers everything within the radius.
    * ``areas``: the areas that cover the point (at most eight). ``sparse_areas`` is the subset
      with no more than ``crowd`` points; the others are dense.
    * ``crowded`` and ``near_crowd``: whether its ``home``, or any of its areas, is dense.
    * ``tile``: a cell small enough that all its points are within the radius of each other.
    """

    def __init__(
        self,
        points: DataFrame,
        id_column: str,
        radius_m: int,
        crowd: int = DENSE_CELL_THRESHOLD,
    ) -> None:
        if radius_m < 0:
            raise ValueError("the radius must not be negative")
        self.id_column = id_column
        self.radius_m = radius_m
        self.area_side_m = 2.0 * (radius_m + 1)
        # The extra 0.25 m keeps the side positive and has no effect once distances are rounded.
        self.tile_side_m = geo.chord_m(radius_m + 0.25) / math.sqrt(3)
        self.points = materialize(
            self._arrange(locate_points(points, id_column), crowd), "neighbourhoods"
        )

    def has_crowds(self) -> bool:
        """Return whether any point has a dense ``home`` area."""
        return not self.points.filter("crowded").isEmpty()

    def cells_in_reach(self) -> Column:
        """Return the area-grid cells that may contain a point within the radius of ``place``."""
        return geo.grid_cells_within_radius(
            col("place"), lit(self.radius_m), lit(self.area_side_m)
        )

    def pairs(
        self,
        query_points: DataFrame,
        candidates: DataFrame,
        on: Sequence[str],
        **aliases: str,
    ) -> DataFrame:
        """Join query points to the candidates within the radius that match on the ``on`` keys.

        Both sides have columns of ``points``. Each query point gains ``distance_m`` and the
        candidate columns in ``aliases``, given as ``alias=column``. Query points marked ``crowded``
        are left to the dense-area searches in ``crowds``, so the density threshold bounds the rows
        per join key on both sides.
        """
        candidates_by_area = candidates.select(
            explode("sparse_areas").alias("home"),
            *on,
            col("place").alias("_near"),
            *(col(column).alias(name) for name, column in aliases.items()),
        )
        # Sort-merge join: both sides grow with the data and far exceed Spark's memory estimates.
        joined = query_points.filter(~col("crowded")).join(
            candidates_by_area.hint("merge"), ["home", *on]
        )
        distances = joined.withColumn(
            "distance_m", geo.distance_m(col("place"), col("_near"))
        )
        return distances.filter(col("distance_m") <= self.radius_m).drop("_near")

    def _arrange(self, points: DataFrame, crowd: int) -> DataFrame:
        indexed = points.withColumn(
            "home", geo.grid_cell_id(col("place"), lit(self.area_side_m))
        )
        point_areas = indexed.withColumn("area", explode(self.cells_in_reach()))
        is_home = col("area") == col("home")
        is_dense = col("points") > crowd
        area_counts = (
            point_areas.groupBy("area")
            .agg(count("*").alias("points"), bool_or(is_home).alias("inhabited"))
            .filter("inhabited")
        )
        return (
            lookup_join(point_areas, area_counts, ["area"], "inner")
            .groupBy(indexed.columns)
            .agg(
                collect_list("area").alias("areas"),
                collect_list(when(~is_dense, col("area"))).alias("sparse_areas"),
                bool_or(is_dense & is_home).alias("crowded"),
                bool_or(is_dense).alias("near_crowd"),
            )
            .withColumn("tile", geo.grid_cell_id(col("place"), lit(self.tile_side_m)))
        )


def explode_areas(df: DataFrame) -> DataFrame:
    """Explode ``areas`` into one row per area, stored in ``home``."""
    return df.withColumn("home", explode("areas"))


def find_neighbours_within(
    points: DataFrame, id_column: str, radius_m: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Pair each point's id with the ``neighbour_id`` of every other point within the radius.

    The point's columns in ``keep`` are passed through to avoid joining them back later.
    """
    if radius_m < 0:
        raise ValueError("the radius must not be negative")
    place = col("place")
    side = lit(2.0 * (radius_m + 1))
    query_points = points.withColumn(
        "cell", explode(geo.grid_cells_within_radius(place, lit(radius_m), side))
    )
    candidates = points.select(id_column, place, geo.grid_cell_id(place, side))
    candidates = candidates.toDF("neighbour_id", "near_place", "cell")
    return (
        lookup_join(query_points, candidates, ["cell"], "inner")
        .filter(col(id_column) != col("neighbour_id"))
        .filter(geo.distance_m(place, col("near_place")) <= radius_m)
        .select(id_column, "neighbour_id", *keep)
    )


def find_nearest_neighbours(points: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return the ``position``, id and ``distance_m`` of each point's ``k`` nearest neighbours.

    There is no distance limit, and ties go to the smaller id. Each site's search radius and cell
    size adapt to the local density, so the work scales linearly in both dense and sparse regions.
    """
    # Only the first k + 1 points by id at each site can be among any point's nearest neighbours.
    pruned = materialize(
        top_k_per_group(points, ["site"], [id_column], k + 1), "candidates"
    )
    point_cells = pruned.withColumn("side", explode(lit(CELL_SIDES_M))).withColumn(
        "cell", geo.grid_cell_id(col("place"), col("side"))
    )
    candidates = point_cells.select(
        "cell", col(id_column).alias("neighbour_id"), col("place").alias("near_place")
    )
    search_cells = _find_search_cells(point_cells, k + 1)
    pairs = lookup_join(
        candidates, search_cells, ["cell"], "inner", may_broadcast=False
    ).select(
        "site",
        geo.distance_m(col("place"), col("near_place")).alias("distance_m"),
        "neighbour_id",
    )
    order_by = ["distance_m", "neighbour_id"]
    nearest_by_site = (
        top_k_per_group(pairs, ["site"], order_by, k + 1)
        .groupBy("site")
        .agg(sort_array(collect_list(struct(*order_by))).alias("closest"))
    )
    neighbours = F.filter("closest", lambda x: x["neighbour_id"] != col(id_column))
    return (
        lookup_join(
            points.select(id_column, "site"), nearest_by_site, ["site"], "inner"
        )
        .select(id_column, posexplode(F.slice(neighbours, 1, k)).alias("index", "near"))
        .withColumn("position", col("index") + 1)
        .select(id_column, "position", "near.neighbour_id", "near.distance_m")
    )


def _find_search_cells(point_cells: DataFrame, min_points: int) -> DataFrame:
    """Return the cells guaranteed to contain each site's ``min_points`` nearest points.

    The diagonal of the site's smallest cell with that many points bounds the search radius.
    """
    eligible_cells = (
        point_cells.groupBy("cell", "side")
        .count()
        .filter((col("count") >= min_points) | (col("side") == GLOBE_SIDE_M))
        .select("cell")
    )
    min_sides = (
        lookup_join(
            point_cells.filter(col("position") == 1), eligible_cells, ["cell"], "semi"
        )
        .groupBy("site", "place")
        .agg(F.min("side").alias("side"))
    )
    cells = geo.grid_cells_within_radius(
        col("place"), col("side") * math.sqrt(3), col("side") * 2
    )
    return materialize(
        min_sides.select("site", "place", explode(cells).alias("cell")), "searches"
    )
