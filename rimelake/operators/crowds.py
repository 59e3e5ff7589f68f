"""Exact neighbour searches for regions too dense for pairwise comparison.

These searches compare whole grid cells using the bounding boxes of their points. A cell that is
entirely in range, or that can be pruned, is resolved immediately regardless of its point count. The
rest stay *open* and are subdivided for the next pass. Distances between individual sites are exact,
so every search terminates.

All inputs must have the columns that ``SpatialGrid`` adds to its points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
)

from rimelake.functions import geo
from rimelake.operators.joins import lookup_join, union_all
from rimelake.operators.proximity import SpatialGrid, explode_areas
from rimelake.sources.scratch import materialize


class CellCover(NamedTuple):
    """Disjoint cells covering the points within the radius of each dense site, including its own.

    ``views`` maps each ``site`` to a ``view``, an id shared by sites with the same set of cells.
    ``cells`` lists every ``cell`` of a view, and ``members`` lists the point ids in each cell.
    """

    views: DataFrame
    cells: DataFrame
    members: DataFrame


class _CellSubdivision(NamedTuple):
    """The side lengths of the cells and their subcells in one refinement pass."""

    cell_m: float
    part_m: float

    def parts(
        self, points: DataFrame, on: Sequence[str] = (), *aggregates: Column
    ) -> DataFrame:
        """Return each non-empty subcell (``part``) of each ``cell`` with its bounding ``box``."""
        position = col("place")
        cell, subcell = (geo.grid_cell_id(position, lit(side_m)) for side_m in self)
        grouped = points.groupBy(cell.alias("cell"), subcell.alias("part"), *on)
        return grouped.agg(geo.bounding_box(position).alias("box"), *aggregates)


def cover_dense_sites(grid: SpatialGrid) -> CellCover:
    """Build each dense site's cell cover; only the search circle's boundary needs small cells."""
    candidates = grid.points.filter("near_crowd")
    min_distance, max_distance = _distance_bounds_from_place()
    next_search = _next_search_columns(max_distance > grid.radius_m, "box")

    def refine(searches: DataFrame, subdivision: _CellSubdivision) -> DataFrame:
        pairs = lookup_join(searches, subdivision.parts(candidates), ["cell"], "inner")
        return pairs.filter(min_distance <= grid.radius_m).select(
            "site", "place", *next_search
        )

    passes = _refine_searches(
        _initial_searches(grid, grid.points), grid.area_side_m, refine
    )
    cells = sort_array(collect_list("cell"))
    sites = materialize(
        union_all(passes.values())
        .filter(~col("open"))
        .groupBy("site")
        .agg(cells.alias("cells"), sha2(concat_ws(" ", cells), 256).alias("view")),
        "views",
    )
    view_cells = sites.dropDuplicates(["view"]).select(
        "view", explode("cells").alias("cell")
    )
    containing_cells = array(
        *(geo.grid_cell_id(col("place"), lit(side_m)) for side_m in passes)
    )
    members = candidates.select(grid.id_column, explode(containing_cells).alias("cell"))
    members = lookup_join(
        members, view_cells.select("cell").distinct(), ["cell"], "semi"
    )
    return CellCover(sites.drop("cells"), view_cells, members)


def find_nearest_for_dense_sites(
    grid: SpatialGrid, query_points: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Find the nearest candidate within the radius for each dense query ``site`` and ``on`` key.

    Returns its ``distance_m`` and its ``offer``, a column of ``candidates`` that also breaks ties.
    """
    search_keys = ["site", *on]
    first_candidate = F.min(struct("offer", "place")).alias("first")

    def build_match(distance_m: Column) -> Column:
        return struct(distance_m.alias("distance_m"), col("first.offer").alias("offer"))

    candidate_match = build_match(geo.distance_m(col("place"), col("first.place")))
    min_distance, _ = _distance_bounds_from_place()
    may_improve_best = build_match(col("least")) < col("best")

    def refine(searches: DataFrame, subdivision: _CellSubdivision) -> DataFrame:
        subcells = subdivision.parts(
            candidates.filter("near_crowd"), on, first_candidate
        )
        return (
            lookup_join(searches, subcells, ["cell", *on], "inner", may_broadcast=False)
            .withColumns({"least": min_distance, "found": candidate_match})
            .withColumn("best", F.min("found").over(Window.partitionBy(search_keys)))
            .filter(col("least") <= grid.radius_m)
            .filter(may_improve_best | (col("found") == col("best")))
            .select(
                *search_keys,
                "place",
                "best",
                *_next_search_columns(may_improve_best, "box"),
            )
        )

    passes = _refine_searches(
        _initial_searches(grid, query_points, on), grid.area_side_m, refine
    )
    nearest = (
        union_all(passes.values()).groupBy(search_keys).agg(F.min("best").alias("best"))
    )
    return nearest.select(*search_keys, "best.*").filter(
        col("distance_m") <= grid.radius_m
    )


def find_shared_bits_for_dense_sites(
    grid: SpatialGrid, query_points: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Find the ``bits`` that query points at dense sites share with candidates within the radius.

    Returns one or more rows per ``on`` key, query ``tile`` and candidate ``near_tile``, where the
    tiles differ. Bits that two tiles are known to share are pruned from later passes.
    """
    tile_pair_keys = ["tile", "near_tile", *on]
    query_points, candidates = query_points.filter("crowded"), candidates.filter(
        "near_crowd"
    )
    candidate_aliases = {
        name: f"near_{name}" for name in ("tile", "cell", "part", "box", "held")
    }
    combined_bits = bit_or("bits").alias("held")
    min_distance, max_distance = geo.distance_bounds(col("box"), col("near_box"))

    def refine(searches: DataFrame, subdivision: _CellSubdivision) -> DataFrame:
        candidate_subcells = subdivision.parts(
            candidates, on, combined_bits
        ).withColumnsRenamed(candidate_aliases)
        pairs = lookup_join(
            searches,
            subdivision.parts(query_points, on, combined_bits),
            ["cell", *on],
            "inner",
        )
        pairs = lookup_join(
            pairs, candidate_subcells, ["near_cell", *on], "inner", shaped_like=searches
        )
        pairs_in_range = pairs.filter(min_distance <= grid.radius_m).select(
            *tile_pair_keys,
            *_next_search_columns(max_distance > grid.radius_m, "box", "near_box"),
            col("near_part").alias("near_cell"),
            expr("bits & held & near_held").alias("bits"),
        )
        return _without_known_bits(
            materialize(pairs_in_range.filter("bits != 0"), "in-reach"), tile_pair_keys
        )

    candidate_tiles = (
        explode_areas(candidates)
        .select("home", "tile", *on)
        .withColumnsRenamed(candidate_aliases)
    )
    searches = (
        query_points.select("home", "tile", *on)
        .distinct()
        .join(candidate_tiles.distinct(), ["home", *on])
        .filter(col("tile") != col("near_tile"))
        .select(tile_pair_keys)
        .distinct()
        .selectExpr("*", "tile AS cell", "near_tile AS near_cell", "~0L AS bits")
    )
    passes = _refine_searches(searches, grid.tile_side_m, refine)
    return (
        union_all(passes.values()).filter(~col("open")).select(*tile_pair_keys, "bits")
    )


def _refine_searches(
    searches: DataFrame,
    side_m: float,
    refine: Callable[[DataFrame, _CellSubdivision], DataFrame],
) -> dict[float, DataFrame]:
    """Subdivide cells until no search is ``open``; return the results keyed by subcell side length.

    Side lengths greater than the largest ``extent`` among the open searches are skipped.
    """
    passes, extent_m = {}, side_m / 2
    searches = materialize(searches, "searches")
    while extent_m:
        halvings = max(1, math.ceil(math.log2(side_m / extent_m)))
        subdivision = _CellSubdivision(side_m, side_m / 2**halvings)
        side_m = subdivision.part_m
        passes[side_m] = materialize(refine(searches, subdivision), "searches")
        searches = passes[side_m].filter("open")
        extent_m = searches.agg(F.max("extent")).first()[0]
    return passes


def _next_search_columns(is_open: Column, *box_columns: str) -> list[Column]:
    extent = geo.extent_m(*map(col, box_columns))
    return [col("part").alias("cell"), is_open.alias("open"), extent.alias("extent")]


def _initial_searches(
    grid: SpatialGrid, query_points: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    sites = query_points.filter("crowded").select("site", "place", *on).distinct()
    return sites.withColumn("cell", explode(grid.cells_in_reach()))


def _without_known_bits(
    searches: DataFrame, tile_pair_keys: Sequence[str]
) -> DataFrame:
    """Merge the resolved rows of each tile pair, and keep only open rows that could add new bits."""
    resolved_df = (
        searches.filter(~col("open"))
        .groupBy(*tile_pair_keys, "open")
        .agg(bit_or("bits"))
    )
    resolved_df = resolved_df.toDF(*tile_pair_keys, "open", "bits")
    known_bits = resolved_df.select(*tile_pair_keys, col("bits").alias("known"))
    unresolved_df = (
        lookup_join(searches.filter("open"), known_bits, tile_pair_keys)
        .withColumn("bits", expr("bits & ~coalesce(known, 0L)"))
        .filter("bits != 0")
    )
    return unresolved_df.drop("known").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _distance_bounds_from_place() -> tuple[Column, Column]:
    return geo.distance_bounds(geo.box(col("place"), col("place")), col("box"))
