"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    min_by,
    posexplode,
    struct,
)

from rimelake.functions.slots import aggregate_by_slot
from rimelake.operators.joins import lookup_join
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize, release

pickle_module_by_value(__name__)

# Number of consecutive values per histogram block. Must be a power of two.
BLOCK = 32
MAX_BLOCKS_IN_TASK = 200
SUMMARY_SCHEMA = (
    "kept bigint, dropped bigint, passes int, least int, greatest int, mean double"
)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    sigmas: int = 3,
    max_blocks_in_task: int = MAX_BLOCKS_IN_TASK,
) -> DataFrame:
    """Sigma-clip an int column to convergence and summarise each group's remaining values.

    Each pass drops all values strictly more than ``sigmas`` population standard deviations from the
    current mean; ``passes`` counts the passes that dropped any. Bounds use exact integer arithmetic,
    so a value exactly on a bound is kept. Rows with a null key or value are ignored.

    Groups are first reduced to histograms. Those with up to ``max_blocks_in_task`` blocks are each
    clipped in one task; larger ones get the same result from one distributed aggregation per pass.
    """
    if sigmas < 1:
        raise ValueError("clipping needs at least one standard deviation")
    values = df.select(*keys, col(column).alias("value")).dropna()
    blocks = materialize(
        values.withColumn("slot", col("value").bitwiseAND(BLOCK - 1))
        .groupBy(*keys, (col("value") - col("slot")).alias("first_value"))
        .agg(aggregate_by_slot("count(*)", "slot", BLOCK).alias("counts")),
        "histograms",
    )
    large_groups = (
        blocks.groupBy(*keys)
        .count()
        .filter(col("count") > max_blocks_in_task)
        .drop("count")
    )
    if large_groups.isEmpty():
        return _clip_in_tasks(blocks, keys, sigmas)
    large_groups = materialize(large_groups, "wide")
    return _clip_in_tasks(
        lookup_join(blocks, large_groups, keys, "anti"), keys, sigmas
    ).unionByName(
        _clip_by_aggregation(
            lookup_join(blocks, large_groups, keys, "semi"), keys, sigmas
        )
    )


def _clipping_bounds(
    counts: Sequence, sums: Sequence, sums_of_squares: Sequence, sigmas: int
) -> np.ndarray:
    """Return each group's min and max integer within ``sigmas`` standard deviations of its mean."""
    bounds = []
    for n, sum_x, sum_x2 in zip(
        map(int, counts), map(int, sums), map(int, sums_of_squares)
    ):
        scaled_margin = math.isqrt(sigmas**2 * (n * sum_x2 - sum_x**2))
        bounds.append((-((scaled_margin - sum_x) // n), (sum_x + scaled_margin) // n))
    return np.array(bounds, np.int64).reshape(-1, 2).T


def _clip_in_tasks(blocks: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    @arrow_udf(SUMMARY_SCHEMA)
    def clip_histograms(histograms: pa.Array) -> pa.Array:
        first_values, counts = histograms.flatten().flatten()
        counts = counts.flatten().to_numpy().reshape(-1, BLOCK)
        block, slot = np.nonzero(counts)
        group_ids = np.repeat(
            np.arange(len(histograms)), histograms.value_lengths().to_numpy()
        )
        values = first_values.to_numpy()[block] + slot
        return _clip_until_converged(
            group_ids[block], values, counts[block, slot], sigmas
        )

    histogram = collect_list(struct("first_value", "counts"))
    groups = blocks.repartition(*keys).groupBy(*keys).agg(histogram.alias("histogram"))
    return groups.select(*keys, clip_histograms("histogram").alias("summary")).select(
        *keys, "summary.*"
    )


def _clip_until_converged(
    group_ids: np.ndarray, values: np.ndarray, counts: np.ndarray, sigmas: int
) -> pa.Array:
    """Clip the histograms of many groups at once. Bins must be sorted by ``group_ids``."""
    # Fall back to Python integers if a sum of squares could overflow int64.
    dtype = (
        np.int64
        if int(counts.sum()) * int(np.abs(values).max()) ** 2 < 2**63
        else object
    )
    initial_sizes = None
    passes = np.zeros(group_ids[-1] + 1, np.int32)
    while True:
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        weighted = counts.astype(dtype) * values
        group_sizes, sums, sums_of_squares = (
            np.add.reduceat(terms, group_starts)
            for terms in (counts, weighted, weighted * values)
        )
        initial_sizes = group_sizes if initial_sizes is None else initial_sizes
        low, high = _clipping_bounds(group_sizes, sums, sums_of_squares, sigmas)
        in_bounds = (values >= low[group_ids]) & (values <= high[group_ids])
        if in_bounds.all():
            break
        passes[np.unique(group_ids[~in_bounds])] += 1
        group_ids, values, counts = (
            group_ids[in_bounds],
            values[in_bounds],
            counts[in_bounds],
        )

    summary = {
        "kept": group_sizes,
        "dropped": initial_sizes - group_sizes,
        "passes": passes,
        "least": np.minimum.reduceat(values, group_starts).astype(np.int32),
        "greatest": np.maximum.reduceat(values, group_starts).astype(np.int32),
        "mean": (sums / group_sizes).astype(float),
    }
    return pa.record_batch(summary).to_struct_array()


def _clip_by_aggregation(
    blocks: DataFrame, keys: Sequence[str], sigmas: int
) -> DataFrame:
    @arrow_udf("low bigint, high bigint")
    def compute_bounds(
        counts: pa.Array, sums: pa.Array, sums_of_squares: pa.Array
    ) -> pa.Array:
        bounds = _clipping_bounds(
            counts.to_pylist(), sums.to_pylist(), sums_of_squares.to_pylist(), sigmas
        )
        return pa.StructArray.from_arrays(list(bounds), ["low", "high"])

    histogram = (
        blocks.select("*", posexplode("counts").alias("slot", "count"))
        .filter(col("count") > 0)
        .select(*keys, (col("first_value") + col("slot")).alias("value"), "count")
    )
    weighted = col("value").cast("decimal(10, 0)") * col("count")
    low = col("range.low")
    high = col("range.high")
    all_stats, materialized = None, []
    while all_stats is None or not histogram.isEmpty():
        sums = histogram.groupBy(*keys).agg(
            F.sum("count").alias("kept"),
            F.sum(weighted).alias("total"),
            F.sum(weighted * col("value")).alias("squares"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        pass_stats = materialize(
            sums.withColumn("range", compute_bounds("kept", "total", "squares")), "pass"
        )
        all_stats = (
            pass_stats if all_stats is None else all_stats.unionByName(pass_stats)
        )
        unconverged_df = pass_stats.filter(
            (col("least") < low) | (col("greatest") > high)
        )
        joined_df = lookup_join(
            histogram, unconverged_df.select(*keys, "range"), keys, "inner"
        )
        clipped_df = joined_df.filter(col("value").between(low, high)).drop("range")
        histogram = materialize(clipped_df, "histogram")
        release(*materialized)
        materialized = [histogram]

    return all_stats.groupBy(*keys).agg(
        F.min("kept").alias("kept"),
        (F.max("kept") - F.min("kept")).alias("dropped"),
        (count("*") - 1).cast("int").alias("passes"),
        F.max("least").alias("least"),
        F.min("greatest").alias("greatest"),
        min_by(col("total").cast("double") / col("kept"), "kept").alias("mean"),
    )
