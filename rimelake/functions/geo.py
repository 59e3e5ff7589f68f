"""Great-circle distances and a spatial grid index for proximity search.

The grid uses cubic cells in 3D Cartesian space rather than a map projection, so the poles and the
antimeridian need no special handling. Since a chord is never longer than its arc, two points within
a given great-circle distance are also within that distance along every axis.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat_ws,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
# Tolerance well above the floating-point error of a position.
MARGIN_M = 0.001


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are in range; never true for null or NaN."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def place(latitude: Column, longitude: Column) -> Column:
    """Build a point struct of latitude and longitude in radians and Cartesian position in metres.

    The position is offset so that it is non-negative on every axis.
    """
    phi = radians(latitude)
    lam = radians(longitude)
    unit_vector = cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)
    position = [
        ((coord + 1) * EARTH_RADIUS_M).alias(axis)
        for axis, coord in zip(AXES, unit_vector)
    ]
    return struct(phi.alias("phi"), lam.alias("lam"), *position)


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two points, rounded to the nearest metre."""
    lat_term = F.pow(sin((point_b["phi"] - point_a["phi"]) / 2), 2)
    lon_term = F.pow(sin((point_b["lam"] - point_a["lam"]) / 2), 2)
    return _arc_m(sqrt(lat_term + cos(point_a["phi"]) * cos(point_b["phi"]) * lon_term))


def box(min_corner: Column, max_corner: Column) -> Column:
    """Build a bounding box from two corners; for a single point, pass it as both."""
    return struct(min_corner.alias("low"), max_corner.alias("high"))


def bounding_box(points: Column) -> Column:
    """Aggregate points into their minimum bounding box."""
    fields = ("phi", "lam", *AXES)
    min_corner = struct(*(F.min(points[field]).alias(field) for field in fields))
    max_corner = struct(*(F.max(points[field]).alias(field) for field in fields))
    return box(min_corner, max_corner)


def extent_m(*boxes: Column) -> Column:
    """Return the longest edge length across the bounding boxes, in metres."""
    return greatest(
        *(bbox["high"][axis] - bbox["low"][axis] for bbox in boxes for axis in AXES)
    )


def distance_bounds(box_a: Column, box_b: Column) -> tuple[Column, Column]:
    """Return lower and upper bounds on ``distance_m`` between points in two bounding boxes.

    The bounds are exact when both boxes are single points.
    """
    min_chord_sq = max_chord_sq = lit(0.0)
    for axis in AXES:
        gap_a_to_b = box_b["low"][axis] - box_a["high"][axis]
        gap_b_to_a = box_a["low"][axis] - box_b["high"][axis]
        min_chord_sq += F.pow(greatest(gap_a_to_b, gap_b_to_a, lit(0.0)), 2)
        max_chord_sq += F.pow(least(gap_a_to_b, gap_b_to_a), 2)

    def to_distance_bound(chord: Column) -> Column:
        exact = when(
            min_chord_sq == max_chord_sq, distance_m(box_a["low"], box_b["low"])
        )
        return exact.otherwise(_arc_m(chord / (2 * EARTH_RADIUS_M)))

    return to_distance_bound(sqrt(min_chord_sq) - MARGIN_M), to_distance_bound(
        sqrt(max_chord_sq) + MARGIN_M
    )


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def grid_cell_id(point: Column, cell_size_m: Column) -> Column:
    """Return the id of the grid cell of the given size that contains the point."""
    return _format_cell_id(
        cell_size_m, *(floor(point[axis] / cell_size_m) for axis in AXES)
    )


def grid_cells_within_radius(
    point: Column, radius_m: Column, cell_size_m: Column
) -> Column:
    """Return the ids of all cells that may contain a point within the radius, by ``distance_m``."""
    padded_radius_m = radius_m + 1
    xs, ys, zs = (
        sequence(
            floor((point[axis] - padded_radius_m) / cell_size_m),
            floor((point[axis] + padded_radius_m) / cell_size_m),
        )
        for axis in AXES
    )

    def cell_ids_at_x(x: Column) -> Column:
        return flatten(
            transform(
                ys,
                lambda y: transform(
                    zs, lambda z: _format_cell_id(cell_size_m, x, y, z)
                ),
            )
        )

    return flatten(transform(xs, cell_ids_at_x))


def _arc_m(chord_diameter_ratio: Column) -> Column:
    return floor(2 * EARTH_RADIUS_M * asin(least(chord_diameter_ratio, lit(1.0))) + 0.5)


def _format_cell_id(cell_size_m: Column, *indices: Column) -> Column:
    return concat_ws(":", cell_size_m.cast("double"), *indices)
