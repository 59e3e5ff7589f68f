"""Ordered per-key window calculations for skewed keys that may be too large for one task.

A window partitioned only by key sorts a hot key in a single task. This module splits the timelines
of hot keys into evenly sized chunks, runs windows within each chunk, and passes state between
chunks through one row per chunk. Other keys are not split and incur no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rimelake.operators.joins import get_shuffle_partitions

CHUNK = "_chunk"
SAMPLES_PER_CHUNK = 50


class ChunkBoundaries:
    """Split points for hot-key timelines, estimated by sampling rows that are cheap to read.

    A chunk holds about half as many rows as an average shuffle partition, so there are at most
    about twice as many boundaries as partitions. They affect work distribution, never results.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order_by = list(order_by)
        self._key = xxhash64(*keys)
        self._position = struct(self._key.alias("key"), *order_by)

        sample_size = 2 * get_shuffle_partitions(rows.sparkSession) * SAMPLES_PER_CHUNK
        positions = rows.select(self._position.alias("cut"))
        sample = positions.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)
        rank = row_number().over(Window.partitionBy("cut.key").orderBy("cut"))
        boundary_df = sample.withColumn("rank", rank).filter(
            col("rank") % SAMPLES_PER_CHUNK == 0
        )
        boundaries = boundary_df.select(
            "cut.key", to_json("cut").alias("text")
        ).collect()

        self._count = len(boundaries)
        self.is_cut = self._key.isin(sorted({boundary.key for boundary in boundaries}))
        schema = f"array<{positions.schema['cut'].dataType.simpleString()}>"
        self._cuts = sort_array(
            from_json(lit(f"[{','.join(b.text for b in boundaries)}]"), schema)
        )

    def with_chunks(self, rows: DataFrame) -> DataFrame:
        """Add a chunk number that increases along each key's timeline, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(self._cuts, index + step - 1) <= self._position
            return when(can_advance, index + step).otherwise(index)

        steps = [2**power for power in range(self._count.bit_length(), -1, -1)]
        chunk_number = aggregate(lit(steps), lit(0), advance)
        return rows.withColumn(CHUNK, when(self.is_cut, chunk_number).otherwise(0))

    def last_chunk(self) -> Column:
        """Return the last chunk number of a split key."""
        return size(F.filter(self._cuts, lambda boundary: boundary["key"] <= self._key))


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    boundaries: ChunkBoundaries,
) -> DataFrame:
    """Add to each row the latest value of each of ``columns`` from earlier changes to its key.

    Rows and changes are unioned into one timeline per key, which avoids joining each row to all of
    its key's changes. A null in a change leaves that column unchanged. An ordering column missing
    from one side is null there, and nulls sort first; every row needs a non-null ordering value.
    """
    keys = boundaries.keys
    order_by = boundaries.order_by
    tagged = rows.withColumn("_is_row", lit(True))
    timeline = boundaries.with_chunks(
        tagged.unionByName(changes, allowMissingColumns=True)
    )

    sort_key = struct(*order_by)
    final_state = (
        timeline.filter(isnull("_is_row") & boundaries.is_cut)
        .groupBy(*keys, CHUNK)
        .agg(
            *(
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in columns
            )
        )
    )
    across_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    # A chunk's final values initialise later chunks, up to and including the next with changes.
    initial_state = (
        final_state.withColumns(
            {name: last(name, True).over(across_chunks) for name in columns}
        )
        .withColumn(
            "_until", coalesce(lead(CHUNK).over(across_chunks), boundaries.last_chunk())
        )
        .filter(col(CHUNK) < col("_until"))
        .withColumn(CHUNK, explode(sequence(col(CHUNK) + 1, "_until")))
        .drop("_until")
    )

    within_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*order_by)
    running_window = within_chunk.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.unionByName(initial_state, allowMissingColumns=True)
        .withColumns({name: last(name, True).over(running_window) for name in columns})
        .filter("_is_row")
        .select(*rows.columns, *columns)
    )


def build_validity_periods(
    rows: DataFrame, value_column: str, boundaries: ChunkBoundaries
) -> DataFrame:
    """Collapse each run of equal values into one validity period (SCD Type 2).

    Each period has a 1-based ``version``, ``valid_from`` and ``valid_to``. ``boundaries`` must be
    ordered by a single time column that is unique within a key. Keys and values must not be null.
    A null time sorts first and leaves ``valid_from`` open.
    """
    keys, (time_column,) = boundaries.keys, boundaries.order_by
    chunked = boundaries.with_chunks(rows.select(*keys, time_column, value_column))
    across_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    within_chunk = Window.partitionBy(*keys, CHUNK).orderBy(time_column)

    final_state = (
        chunked.filter(boundaries.is_cut)
        .groupBy(*keys, CHUNK)
        .agg(max_by(value_column, struct(time_column)).alias(value_column))
    )
    initial_state = final_state.select(
        *keys, CHUNK, lag(value_column).over(across_chunks).alias("_opening")
    )
    changes = (
        _join_chunk_state(chunked, initial_state, keys)
        .withColumn(
            "_previous", coalesce(lag(value_column).over(within_chunk), "_opening")
        )
        .filter(~col(value_column).eqNullSafe(col("_previous")))
    )

    chunk_stats = (
        changes.filter(boundaries.is_cut)
        .groupBy(*keys, CHUNK)
        .agg(count("*").alias("_runs"), F.min(time_column).alias(time_column))
    )
    chunk_state = chunk_stats.select(
        *keys,
        CHUNK,
        F.sum("_runs")
        .over(across_chunks.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
        lead(time_column).over(across_chunks).alias("_next_change"),
    )
    version = row_number().over(within_chunk) + coalesce("_earlier", lit(0))
    return _join_chunk_state(changes, chunk_state, keys).select(
        *keys,
        version.cast("int").alias("version"),
        value_column,
        col(time_column).alias("valid_from"),
        coalesce(lead(time_column).over(within_chunk), "_next_change").alias(
            "valid_to"
        ),
    )


def _join_chunk_state(
    chunked: DataFrame, chunk_state: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one state row per chunk of each split key.

    The broadcast is bounded by the number of chunk boundaries, regardless of data volume.
    """
    return chunked.join(broadcast(chunk_state), [*keys, CHUNK], "left")
