"""Rain systems: rain days linked through nearby stations and adjacent dates.

The graph's nodes are wet spells rather than individual rain days. A *spell* is a run of consecutive
days in one month with rain anywhere in a tile. All stations in a tile are neighbours, so a spell is
already connected. Two spells share only an edge or two, however many of their stations are linked.

Each month's rain days are stored in the ``bits`` bitmask: bit n for day n, and bit 0 for the last
day of the previous month. All joins that build the graph therefore run at monthly granularity.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lag,
    last_day,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    struct,
    when,
)

from rimelake.functions import geo
from rimelake.operators.components import connected_components
from rimelake.operators.crowds import find_shared_bits_for_dense_sites
from rimelake.operators.joins import lookup_join
from rimelake.operators.proximity import DENSE_CELL_THRESHOLD, SpatialGrid
from rimelake.operators.sizing import materialize_if_large, limit_task_size
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import DAY_SLOTS, explode_days, is_rain, build_month_arrays
from rimelake.weather.neighbours import NEIGHBOUR_RADIUS_M

TILE_MONTH_KEYS = ["tile", "month_start"]
# Components are first merged locally, per month and per region of this side length.
REGION_SIDE_M = 2_000_000


def find_rain_systems(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return one row per rain system, with its dates, first station, extent and precipitation.

    Rain days at stations with valid coordinates are linked if they are at most one day and
    ``radius_m`` apart. Each system is a connected component of the resulting graph.
    """
    grid = SpatialGrid(stations, "station_id", radius_m, crowd)
    bits = expr("bit_or(shiftleft(2L, slot)) AS bits")
    with limit_task_size(observations):
        station_months = build_month_arrays(
            observations.filter(is_rain()), bits, rain="max(precipitation)"
        )
        station_months = materialize(
            station_months.join(grid.points, "station_id"), "sheets"
        )

        rain_masks = _add_month_overlap(station_months.drop("rain"))
        spells = _assign_spell_ids(rain_masks)
        edges = _build_cross_tile_edges(_find_tile_contacts(grid, rain_masks), spells)
        edges = edges.unionByName(_build_cross_month_edges(spells))
        systems = connected_components(edges, ["region", "month_start"]).toDF(
            "spell", "system"
        )

    station_months = lookup_join(
        station_months.select("station_id", *TILE_MONTH_KEYS, "rain"),
        spells,
        TILE_MONTH_KEYS,
    )
    spell_id = _get_spell_id(col("spells"), col("slot") + 1)
    rain_days = explode_days(station_months, "rain").select(
        "station_id", "date", "rain", spell_id.alias("spell")
    )
    labelled = lookup_join(rain_days, systems, ["spell"])
    labelled = labelled.withColumn("system", coalesce("system", "spell"))
    return materialize_if_large(_aggregate_systems(labelled), "systems")


def _add_month_overlap(station_months: DataFrame) -> DataFrame:
    """Add a next-month row with bit 0 set for each station-month with rain on its last day."""
    has_last_day_rain = getbit("bits", F.day(last_day("month_start"))) == 1
    overlap_columns = {
        "month_start": add_months("month_start", 1),
        "bits": lit(1).cast("bigint"),
    }
    return station_months.unionByName(
        station_months.filter(has_last_day_rain).withColumns(overlap_columns)
    )


def _assign_spell_ids(rain_masks: DataFrame) -> DataFrame:
    """Build a ``spells`` struct per tile and month: start-day bitmask, base ID and region.

    The IDs are non-deterministic, so the result is materialized to keep them stable.
    """
    region = F.min(F.hash(geo.grid_cell_id(col("place"), lit(REGION_SIDE_M)))).alias(
        "region"
    )
    tile_months = rain_masks.groupBy(TILE_MONTH_KEYS).agg(
        _mask_run_starts(bit_or("bits")).alias("starts"), region
    )
    base_id = (monotonically_increasing_id() * DAY_SLOTS).alias("base")
    spells = tile_months.select(
        *TILE_MONTH_KEYS, struct("starts", base_id, "region").alias("spells")
    )
    return materialize(spells, "spells")


def _get_spell_id(spells: Column, day: Column) -> Column:
    """Return the ID of the last spell that starts on or before the given day of the month."""
    later_starts = call_function("shiftright", spells["starts"], day + 1)
    return spells["base"] + bit_count(later_starts)


def _find_tile_contacts(grid: SpatialGrid, rain_masks: DataFrame) -> DataFrame:
    """Find days when rain in ``tile`` links to same-day or previous-day rain in ``near_tile``."""
    extended_masks = rain_masks.withColumn("bits", expr("bits | shiftleft(bits, 1)"))
    contacts = _find_sparse_tile_contacts(
        grid, rain_masks.filter(~col("crowded")), extended_masks
    )
    if grid.has_crowds():
        contacts = contacts.unionByName(
            find_shared_bits_for_dense_sites(
                grid, rain_masks, extended_masks, ["month_start"]
            )
        )
    return contacts.groupBy(*TILE_MONTH_KEYS, "near_tile").agg(
        bit_or("bits").alias("bits")
    )


def _find_sparse_tile_contacts(
    grid: SpatialGrid, rain_masks: DataFrame, extended_masks: DataFrame
) -> DataFrame:
    """Find tile contacts in sparse areas, using bounding boxes where they are conclusive.

    Only the remaining tile pairs need pairwise station comparisons, and the number of stations
    in a sparse area is bounded.
    """

    def aggregate_tiles(station_months: DataFrame) -> DataFrame:
        # Partition by the join keys before aggregating to avoid a second shuffle on each side.
        partitioned = station_months.repartition("home", "month_start")
        return partitioned.groupBy("home", *TILE_MONTH_KEYS).agg(
            geo.bounding_box(col("place")).alias("box"),
            bit_or("bits").alias("bits"),
            collect_list(struct("place", "bits")).alias("members"),
        )

    def array_bit_or(array_column: str, get_bits: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(array_column, zero, lambda acc, x: acc.bitwiseOR(get_bits(x)))

    def get_shared_bits(station: Column, neighbour: Column) -> Column:
        is_near = geo.distance_m(station["place"], neighbour["place"]) <= grid.radius_m
        return when(is_near, station["bits"].bitwiseAND(neighbour["bits"])).otherwise(0)

    column_renames = {
        name: f"near_{name}" for name in ("tile", "box", "bits", "members")
    }
    near_tiles = aggregate_tiles(
        extended_masks.withColumn("home", explode("sparse_areas"))
    ).withColumnsRenamed(column_renames)
    min_distance, max_distance = geo.distance_bounds(col("box"), col("near_box"))
    pairwise_bits = array_bit_or(
        "members",
        lambda station: array_bit_or("near_members", partial(get_shared_bits, station)),
    )
    bits = when(max_distance <= grid.radius_m, expr("bits & near_bits")).otherwise(
        pairwise_bits
    )
    return (
        aggregate_tiles(rain_masks)
        .join(near_tiles.hint("merge"), ["home", "month_start"])
        .filter((col("tile") != col("near_tile")) & (min_distance <= grid.radius_m))
        .select(*TILE_MONTH_KEYS, "near_tile", bits.alias("bits"))
    )


def _build_cross_tile_edges(contacts: DataFrame, spells: DataFrame) -> DataFrame:
    """Build one edge per run of contact days. Tiles have few neighbours, so no join key is hot."""
    near_spells = spells.withColumnsRenamed(
        {"tile": "near_tile", "spells": "near_spells"}
    )
    return (
        contacts.join(spells, TILE_MONTH_KEYS)
        .join(near_spells, ["near_tile", "month_start"])
        .withColumn("day", explode(sequence(lit(0), lit(DAY_SLOTS))))
        .filter(getbit(_mask_run_starts(col("bits")), "day") == 1)
        .select(
            _get_spell_id(col("spells"), col("day")).alias("src"),
            _get_spell_id(col("near_spells"), col("day")).alias("dst"),
            "spells.region",
            "month_start",
        )
    )


def _build_cross_month_edges(spells: DataFrame) -> DataFrame:
    """Link each spell that starts at bit 0 to the tile's last spell of the previous month."""
    previous_month_spells = lag("spells").over(
        Window.partitionBy("tile").orderBy("month_start")
    )
    return (
        spells.withColumn("month_before", previous_month_spells)
        .filter(getbit("spells.starts", lit(0)) == 1)
        .select(
            _get_spell_id(col("spells"), lit(0)).alias("src"),
            _get_spell_id(col("month_before"), lit(DAY_SLOTS)).alias("dst"),
            "spells.region",
            "month_start",
        )
    )


def _aggregate_systems(rain_days: DataFrame) -> DataFrame:
    station_totals = rain_days.groupBy("system", "station_id").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("rain_days"),
        F.sum("rain").alias("precipitation_sum"),
    )
    systems = station_totals.groupBy("system").agg(
        F.min("start_date").alias("start_date"),
        min_by("station_id", struct("start_date", "station_id")).alias("first_station"),
        F.max("end_date").alias("end_date"),
        count("*").alias("n_stations"),
        F.sum("rain_days").alias("rain_days"),
        F.sum("precipitation_sum").alias("precipitation_sum"),
    )
    return systems.drop("system")


def _mask_run_starts(bits: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
