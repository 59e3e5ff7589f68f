"""Compare stations with all their neighbours without shuffling readings once per pair.

Nearby stations share most of their neighbours, so they are partitioned into spatial blocks. Each
block receives the monthly temperature arrays of its stations and their neighbours once, compressed.
Adjacency is encoded as a fixed-size bitmap, so nothing is shuffled or stored per pair.
A task holds one block at a time: a fixed number of stations plus their neighbours.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimelake.functions import geo
from rimelake.functions.slots import aggregate_by_slot
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import DAY_SLOTS, STATION_MONTH

pickle_module_by_value(__name__)

# A block must be wide relative to the search radius, or outside neighbours dominate its input.
BLOCK_STATIONS = 1024
# Sorting by nested grid cells, halving the side at each level, keeps nearby stations in one block.
NESTED_SIDES_M = [2**level for level in range(21, 14, -1)]
WORD_BITS = 64
PARCEL_SCHEMA = (
    "station_id string, blocks array<bigint>, months array<date>, temps binary"
)


class Station(NamedTuple):
    """A station's index in its block (``number``), its ``months``, and one ``temps`` row per month.

    For each of its ``neighbours``, ordered by id, ``near_rows`` holds the row indices of that
    neighbour's arrays for the same months in the block's ``temps``.
    """

    number: int
    months: np.ndarray
    temps: np.ndarray
    neighbours: np.ndarray
    near_rows: np.ndarray


class Block:
    """A block's member stations (``roster``) and their monthly temperature arrays (``temps``).

    Missing days are NaN. A missing month maps to row -1, which is all NaN.
    """

    def __init__(self, members: pa.Table, packed_arrays: pa.Table) -> None:
        self.roster = members.sort_by("station_id")
        self._ids = self.roster["station_id"].combine_chunks()
        counts = pc.list_value_length(packed_arrays["months"]).to_numpy()
        months = (
            pc.list_flatten(packed_arrays["months"]).to_numpy().astype("datetime64[M]")
        )
        self.temps = np.full((len(months) + 1, DAY_SLOTS), np.nan)
        for chunk, packed in zip(
            np.split(self.temps, np.cumsum(counts)), packed_arrays["temps"]
        ):
            chunk[:] = _decompress_temps(packed.as_py())
        self._months, columns = np.unique(months, return_inverse=True)
        self._rows = np.full((len(self._ids), len(self._months)), -1, np.int32)
        station_indices = np.repeat(self._numbers(packed_arrays["station_id"]), counts)
        self._rows[station_indices, columns] = np.arange(len(months))

    def stations(self) -> Iterator[Station]:
        """Yield the block's own stations with the neighbours that share a month with them.

        Stations without such a neighbour are skipped.
        """
        words = pc.list_flatten(self.roster["near_seats"]).fill_null(0).to_numpy()
        words = words.reshape(len(self._ids), -1)
        for index, position in enumerate(self.roster["seat"].to_pylist()):
            if position is None:
                continue
            word, bit = divmod(position, WORD_BITS)
            neighbours = np.flatnonzero((words[:, word] >> bit) & 1)
            columns = np.flatnonzero(self._rows[index] >= 0)
            neighbour_rows = self._rows[np.ix_(neighbours, columns)]
            if (overlaps := (neighbour_rows >= 0).any(axis=1)).any():
                months = self._months[columns]
                temps = self.temps[self._rows[index, columns]]
                yield Station(
                    index, months, temps, neighbours[overlaps], neighbour_rows[overlaps]
                )

    def _numbers(self, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(ids, value_set=self._ids).to_numpy()


def assign_blocks(
    locations: DataFrame, find_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the block membership table: one row per ``block`` and ``station_id`` it needs.

    ``find_pairs`` receives the station locations with their ``block`` and ``seat`` (position in the
    block) and returns one row per station and ``neighbour_id``. The pairs are aggregated map-side.

    A station with neighbours has a non-null ``seat`` only in its own block. In every block, its
    ``near_seats`` bitmap marks the positions of the stations it is a neighbour of.
    """
    region, *cells = (
        geo.grid_cell_id(col("place"), lit(side)) for side in NESTED_SIDES_M
    )
    position = (
        row_number().over(Window.partitionBy(region).orderBy(*cells, "station_id")) - 1
    )
    block = xxhash64(region, floor(position / BLOCK_STATIONS))
    pairs = find_pairs(
        locations.withColumns({"block": block, "seat": position % BLOCK_STATIONS})
    )
    nodes = pairs.selectExpr(
        "block", "stack(2, station_id, seat, NULL, neighbour_id, NULL, seat)"
    )
    members = nodes.toDF("block", "station_id", "seat", "near").groupBy(
        "block", "station_id"
    )
    bits = f"bit_or(shiftleft(1L, near % {WORD_BITS}))"
    word = f"near DIV {WORD_BITS}"
    bitmap = aggregate_by_slot(bits, word, math.ceil(BLOCK_STATIONS / WORD_BITS)).alias(
        "near_seats"
    )
    return materialize(members.agg(F.max("seat").alias("seat"), bitmap), "rosters")


def pack_month_arrays(membership: DataFrame, month_arrays: DataFrame) -> DataFrame:
    """Compress each station's monthly arrays and tag them with the ``blocks`` that need them.

    Once materialized, they can be shuffled to their blocks repeatedly without another join.
    """
    targets = membership.groupBy("station_id").agg(
        collect_list("block").alias("blocks")
    )
    # A sort-merge join makes each station's rows contiguous; a broadcast join would not.
    joined = month_arrays.select(*STATION_MONTH, "temp").join(
        targets.hint("merge"), "station_id"
    )
    return joined.mapInArrow(_pack_batches, PARCEL_SCHEMA)


def map_blocks(
    membership: DataFrame,
    packed_arrays: DataFrame,
    func: Callable[[Block], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and return the rows it produces.

    Extra ``membership`` columns are available in ``Block.roster``. Each row must start with a
    station's index in the block, which is replaced by the station id in the result.
    """
    _, *fields = arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(members: pa.Table, block_arrays: pa.Table) -> pa.Table:
        rows = list(func(Block(members, block_arrays))) if len(block_arrays) else []
        if not rows:
            return arrow_schema.empty_table()
        indices, *columns = zip(*rows)
        ids = members["station_id"].sort().take(list(indices))
        arrays = (
            pa.array(values, field.type) for values, field in zip(columns, fields)
        )
        return pa.table([ids, *arrays], schema=arrow_schema)

    exploded = packed_arrays.select(
        explode("blocks").alias("wanted_by"), "station_id", "months", "temps"
    )
    return (
        membership.groupBy("block")
        .cogroup(exploded.groupBy("wanted_by"))
        .applyInArrow(process_block, schema)
    )


def to_unix_days(months: np.ndarray, day_offsets: np.ndarray) -> np.ndarray:
    """Convert months and day offsets to days since the Unix epoch, as used in output rows."""
    return months.astype("datetime64[D]").astype(np.int64) + day_offsets


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each station's contiguous rows into one row; a station spanning batches gets several."""
    for batch in filter(len, batches):
        offsets = np.insert(
            pc.run_end_encode(batch["station_id"]).run_ends.to_numpy(), 0, 0
        )
        temps = (
            batch["temp"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, DAY_SLOTS)
        )
        months = pa.ListArray.from_arrays(offsets, batch["month_start"])
        packed = pa.array(
            map(_compress_temps, np.split(temps, offsets[1:-1])), pa.binary()
        )
        keys = batch.select(["station_id", "blocks"]).take(offsets[:-1])
        yield keys.append_column("months", months).append_column("temps", packed)


def _compress_temps(temps: np.ndarray) -> bytes:
    """Compress losslessly, byte-shuffling first because most bytes of a reading are zero."""
    return zlib.compress(
        temps.astype("<f8").view(np.uint8).reshape(-1, 8).T.tobytes(), level=1
    )


def _decompress_temps(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<f8").reshape(-1, DAY_SLOTS)
