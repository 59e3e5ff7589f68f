"""Impute missing readings and detect outliers using nearby stations.

In sparse areas, a station's daily readings are compared directly with its neighbours' month arrays.
In dense areas, searches over whole grid cells produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, get, lit, struct, when

from rimelake.operators.crowds import cover_dense_sites, find_nearest_for_dense_sites
from rimelake.operators.joins import lookup_join, union_all
from rimelake.operators.middles import compute_median_candidates
from rimelake.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    SpatialGrid,
    explode_areas,
)
from rimelake.operators.sizing import materialize_if_large, limit_task_size
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize
from rimelake.weather.blocks import (
    Block,
    to_unix_days,
    assign_blocks,
    map_blocks,
    pack_month_arrays,
)
from rimelake.weather.daily import (
    STATION_DAY,
    STATION_MONTH,
    explode_days,
    build_month_arrays,
    build_temperature_arrays,
    with_day_slots,
)

pickle_module_by_value(__name__)

NEIGHBOUR_RADIUS_M = 50_000
AREA_MONTH = ["home", "month_start"]
# In dense areas, temperatures are counted in histogram bins of width tolerance / BANDS.
BANDS = 8
MEDIANS_SCHEMA = "station_id string, date date, temp double, neighbours bigint, neighbour_median double"

_join_without_broadcast = partial(lookup_join, how="inner", may_broadcast=False)


def impute_precipitation(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Impute missing precipitation on reported days from the nearest station that measured it.

    Ties are broken by the lowest id. The donor columns are null if no donor is within the radius.
    """
    grid = SpatialGrid(stations, "station_id", radius_m, crowd)
    # A negative value marks a reported day with no measurement; null marks an unreported day.
    month_arrays = build_month_arrays(
        observations, rain="max(coalesce(precipitation, -1))"
    )
    month_arrays = materialize(
        month_arrays.join(grid.points, "station_id", "left"), "sheets"
    )
    gaps = explode_days(month_arrays, "rain", keep=col("rain") < 0)

    pairs = grid.pairs(
        gaps, month_arrays, ["month_start"], donor_id="station_id", near_rain="rain"
    )
    pairs = pairs.withColumn("precipitation", col("near_rain")[col("slot")])
    candidate_dfs = [pairs.filter(col("precipitation") >= 0)]
    if grid.has_crowds():
        candidate_dfs.append(_find_donors_in_dense_areas(grid, gaps, month_arrays))

    donor = struct("distance_m", "donor_id", "precipitation").alias("donor")
    return (
        union_all(df.select(*STATION_DAY, donor) for df in candidate_dfs)
        .unionByName(gaps.select(STATION_DAY), allowMissingColumns=True)
        .groupBy(STATION_DAY)
        .agg(F.min("donor").alias("donor"))
        .select(
            *STATION_DAY, "donor.donor_id", "donor.distance_m", "donor.precipitation"
        )
    )


def find_temperature_outliers(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    tolerance: float = 100,
    min_neighbours: int = 3,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return station-days more than ``tolerance`` from the median of neighbours within the radius.

    ``delta`` is that median minus the day's temperature. An outlier must differ by more than the
    tolerance from at least half of its neighbours, so this prefilter eliminates nearly all days
    before any median is computed.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be above zero")
    grid = SpatialGrid(stations, "station_id", radius_m, crowd)
    with limit_task_size(observations):
        month_arrays = materialize(build_temperature_arrays(observations), "sheets")
        medians = _medians_in_sparse_areas(
            grid, month_arrays, tolerance, min_neighbours
        )
        if grid.has_crowds():
            dense_area_arrays = month_arrays.join(
                grid.points.filter("near_crowd"), "station_id"
            )
            dense_area_arrays = materialize(dense_area_arrays, "sheets")
            medians = medians.unionByName(
                _medians_in_dense_areas(grid, dense_area_arrays, tolerance)
            )
    return materialize_if_large(
        medians.withColumn("neighbours", col("neighbours").cast("int"))
        .withColumn("delta", col("neighbour_median") - col("temp"))
        .filter((col("neighbours") >= min_neighbours) & (F.abs("delta") > tolerance)),
        "suspects",
    )


def _find_donors_in_dense_areas(
    grid: SpatialGrid, gaps: DataFrame, month_arrays: DataFrame
) -> DataFrame:
    candidate = struct(
        col("station_id").alias("donor_id"), col("rain").alias("precipitation")
    )
    measured = explode_days(month_arrays, "rain", keep=col("rain") >= 0).withColumn(
        "offer", candidate
    )
    donors = find_nearest_for_dense_sites(grid, gaps, measured, ["date"])
    dense_area_gaps = gaps.filter("crowded").select(*STATION_DAY, "site")
    return lookup_join(dense_area_gaps, donors, ["site", "date"], "inner").select(
        "*", "offer.*"
    )


def _medians_in_sparse_areas(
    grid: SpatialGrid, month_arrays: DataFrame, tolerance: float, min_neighbours: int
) -> DataFrame:
    """Compute medians for outlier candidates in sparse areas, where neighbour counts are bounded."""

    def find_candidates(block: Block) -> Iterator[tuple]:
        for station in block.stations():
            neighbour_temps = block.temps[station.near_rows]
            counts = np.count_nonzero(~np.isnan(neighbour_temps), axis=0)
            n_deviating = np.count_nonzero(
                np.abs(neighbour_temps - station.temps) > tolerance, axis=0
            )
            months, slots = np.nonzero(
                (2 * n_deviating >= counts) & (counts >= max(min_neighbours, 1))
            )
            sorted_temps = np.sort(neighbour_temps[:, months, slots], axis=0)
            counts = counts[months, slots]
            low, high = sorted_temps[
                [(counts - 1) // 2, counts // 2], np.arange(len(counts))
            ]
            dates = to_unix_days(station.months[months], slots)
            columns = dates, station.temps[months, slots], counts, (low + high) / 2
            for row in zip(*(column.tolist() for column in columns)):
                yield station.number, *row

    def find_neighbour_pairs(assigned_stations: DataFrame) -> DataFrame:
        pairs = grid.pairs(
            assigned_stations, grid.points, [], neighbour_id="station_id"
        )
        return pairs.filter("neighbour_id != station_id")

    assignments = assign_blocks(grid.points, find_neighbour_pairs)
    return map_blocks(
        assignments,
        pack_month_arrays(assignments, month_arrays),
        find_candidates,
        MEDIANS_SCHEMA,
    )


def _medians_in_dense_areas(
    grid: SpatialGrid, month_arrays: DataFrame, tolerance: float
) -> DataFrame:
    """Compute medians from temperature frequencies in the cells around each outlier candidate."""
    cover = cover_dense_sites(grid)
    month_arrays = month_arrays.filter("near_crowd")
    candidates = _filter_outlier_candidates(
        explode_days(month_arrays, "temp"), tolerance
    )
    candidates = lookup_join(
        candidates, cover.views, ["site"], "inner", shaped_like=month_arrays
    )
    candidates = materialize(with_day_slots(candidates), "suspects")

    cell_arrays = month_arrays.select(*STATION_MONTH, "temp").join(
        cover.members, "station_id"
    )
    readings = explode_days(cell_arrays, "temp").withColumnRenamed("temp", "value")
    middle_values = compute_median_candidates(candidates, cover.cells, readings)

    def get_neighbour_value(rank: Column) -> Column:
        """Return the middle value at ``rank`` after excluding the candidate's own reading."""
        value = get("middles", rank)
        return when(value < col("temp"), value).otherwise(get("middles", rank + 1))

    median = (
        get_neighbour_value(lit(0))
        + get_neighbour_value((col("readings") % 2).cast("int"))
    ) / 2
    return _join_without_broadcast(
        candidates, middle_values, ["view", "month_start", "slot"]
    ).select(
        *STATION_DAY,
        "temp",
        (col("readings") - 1).alias("neighbours"),
        median.alias("neighbour_median"),
    )


def _filter_outlier_candidates(days: DataFrame, tolerance: float) -> DataFrame:
    """Keep station-days in dense areas that may deviate from at least half of their neighbours.

    The other stations in a tile are guaranteed neighbours, giving a lower bound on the neighbour
    count. The station's area contains all deviating neighbours, giving an upper bound on those.
    """
    days = days.withColumn("band", floor(col("temp") * BANDS / tolerance))
    area_day_window = Window.partitionBy("home", "date")
    tolerance_window = area_day_window.orderBy("band").rangeBetween(
        2 - BANDS, BANDS - 2
    )
    max_deviating = F.sum("count").over(area_day_window) - F.sum("count").over(
        tolerance_window
    )
    band_counts = (
        explode_areas(days)
        .groupBy("home", "date", "band")
        .count()
        .withColumn("far", max_deviating)
    )
    tile_counts = days.groupBy("tile", "date").agg((count("*") - 1).alias("certain"))

    dense_area_days = days.filter("crowded").select(
        *STATION_DAY, "temp", "band", "site", "tile", "home"
    )
    with_counts = _join_without_broadcast(
        dense_area_days, band_counts, ["home", "date", "band"]
    )
    with_counts = _join_without_broadcast(
        with_counts, tile_counts, ["tile", "date"], shaped_like=dense_area_days
    )
    return with_counts.filter("2 * far >= certain").select(
        *STATION_DAY, "temp", "site", "home"
    )
