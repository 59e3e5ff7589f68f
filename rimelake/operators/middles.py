"""Compute exact median candidates for readings in many overlapping sets of cells (views).

Views in a dense region share most of their cells, so they are hash-partitioned into blocks, and each
block receives a cell's monthly readings only once. A two-level histogram first locates the coarse
bin containing each candidate, then counts individual values within that bin only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    pmod,
    size,
    struct,
    xxhash64,
)

from rimelake.operators.joins import lookup_join
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize

pickle_module_by_value(__name__)

# Target number of cells across all views in a block, including duplicates.
BLOCK_CELLS = 1 << 18
MEDIAN_CANDIDATES_SCHEMA = (
    "view string, month_start date, slot int, readings bigint, middles array<double>"
)


def compute_median_candidates(
    queries: DataFrame, cells: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the number of ``readings`` and three median candidates (``middles``) per view and day.

    For ``n`` readings, the candidates are the values at rank ``n // 2`` and the next two ranks,
    clamped to ``[1, n]``. ``queries`` has ``view``, its ``home`` area, ``month_start`` and
    ``slot``; ``cells`` lists each ``cell`` of a ``view``; ``readings`` has ``cell``,
    ``month_start``, ``slot`` and ``value``. Each queried view must have a reading on that day.
    """
    views = cells.groupBy("view").agg(collect_list(xxhash64("cell")).alias("cells"))
    views = views.join(queries.groupBy("view").agg(F.min("home").alias("home")), "view")
    block_counts = views.groupBy("home").agg(
        ceil(F.sum(size("cells")) / BLOCK_CELLS).alias("blocks")
    )
    block_id = xxhash64("home", pmod(xxhash64("view"), col("blocks"))).alias("block")
    views = lookup_join(views, block_counts, ["home"]).select("view", "cells", block_id)
    views = materialize(views, "views")

    query_months = queries.groupBy("view", "month_start").agg(
        expr("bit_or(shiftleft(1L, slot)) AS days")
    )
    histograms = (
        readings.groupBy("cell", "month_start", "slot", "value")
        .count()
        .groupBy("cell", "month_start")
        .agg(collect_list(struct("slot", "value", "count")).alias("tallies"))
        .withColumn("cell", xxhash64("cell"))
    )
    block_cells = (
        views.select("block", explode("cells")).toDF("block", "cell").distinct()
    )
    cogroup_inputs = query_months.join(views, "view"), histograms.join(
        block_cells.hint("merge"), "cell"
    )
    grouped_views, grouped_cells = (
        df.groupBy("block", "month_start") for df in cogroup_inputs
    )
    return grouped_views.cogroup(grouped_cells).applyInArrow(
        _block_median_candidates, MEDIAN_CANDIDATES_SCHEMA
    )


def _block_median_candidates(views: pa.Table, cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    cell_ids = cells["cell"].to_numpy()
    histograms = cells["tallies"].combine_chunks()
    cell_indices = np.repeat(np.arange(len(cell_ids)), histograms.value_lengths())
    slots, values, counts = (
        field.to_numpy() for field in histograms.flatten().flatten()
    )

    view_cells = views["cells"].combine_chunks()
    requested_ids = view_cells.flatten().to_numpy()
    # Cells with no readings this month map to an empty sentinel cell after the last index.
    requested_indices = np.where(
        np.isin(requested_ids, cell_ids),
        np.searchsorted(cell_ids, requested_ids),
        len(cell_ids),
    )
    indices_by_view = np.split(
        requested_indices, np.cumsum(view_cells.value_lengths())[:-1]
    )
    rows, days = np.nonzero(views["days"].to_numpy()[:, None] >> np.arange(31) & 1)
    reading_counts = np.zeros(len(rows), np.int64)
    candidates = np.zeros((len(rows), 3))
    for day in np.unique(days):
        query_mask, reading_mask = days == day, slots == day
        distinct_values, ranks = np.unique(values[reading_mask], return_inverse=True)
        cell_sets = [indices_by_view[row] for row in rows[query_mask]]
        reading_counts[query_mask], candidate_ranks = _median_ranks(
            cell_sets, cell_indices[reading_mask], ranks, counts[reading_mask]
        )
        candidates[query_mask] = distinct_values[candidate_ranks]
    columns = [
        days.astype(np.int32),
        reading_counts,
        pa.array(list(candidates), pa.list_(pa.float64())),
    ]
    keys = views.select(["view", "month_start"]).take(rows)
    return pa.table(
        [*keys.columns, *columns], [*keys.column_names, "slot", "readings", "middles"]
    )


def _median_ranks(
    cell_sets: list[np.ndarray],
    cell_indices: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell set's reading count and its candidates' indices into the distinct values."""
    bin_width = math.isqrt(ranks.max()) + 1
    num_cells = max(cell_indices.max(), *map(np.max, cell_sets)) + 1

    def compute_cumulative_counts(
        mask: np.ndarray, bins: np.ndarray, selected_sets: list[np.ndarray]
    ) -> np.ndarray:
        cell_counts = np.zeros((num_cells, bin_width), np.int32)
        np.add.at(
            cell_counts, (cell_indices[mask], bins[mask]), counts[mask].astype(np.int32)
        )
        return np.array(
            [cell_counts.take(cells, axis=0).sum(axis=0) for cells in selected_sets]
        ).cumsum(axis=1)

    coarse_bins, fine_bins = np.divmod(ranks, bin_width)
    coarse_cumsum = compute_cumulative_counts(ranks >= 0, coarse_bins, cell_sets)
    reading_counts = coarse_cumsum[:, -1:]
    target_positions = np.clip(reading_counts // 2 + np.arange(3), 1, reading_counts)
    target_bins = (coarse_cumsum[:, None, :] < target_positions[:, :, None]).sum(axis=2)
    candidate_ranks = target_bins * bin_width
    for bin_index in np.unique(target_bins):
        rows = np.flatnonzero((target_bins == bin_index).any(axis=1))
        fine_cumsum = compute_cumulative_counts(
            coarse_bins == bin_index, fine_bins, [cell_sets[row] for row in rows]
        )
        fine_cumsum += coarse_cumsum[rows, bin_index, None] - fine_cumsum[:, -1:]
        offsets = (fine_cumsum[:, None, :] < target_positions[rows, :, None]).sum(
            axis=2
        )
        candidate_ranks[rows] += offsets * (target_bins[rows] == bin_index)
    return reading_counts[:, 0], candidate_ranks
