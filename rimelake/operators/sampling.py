"""Reproducible fixed-size stratified sampling for heavily skewed groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rimelake.functions.columns import named
from rimelake.operators.joins import fits_broadcast, find_hot_keys
from rimelake.operators.ranking import top_k_per_group
from rimelake.sources.scratch import materialize

MANTISSA_BITS = 53
# The probability that a group has too few rows under its cutoff is below exp(-margin).
CUTOFF_SAFETY_MARGIN = 50


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per non-null key without replacement; ``group_rows`` is the group total.

    Each row gets an exponentially distributed priority derived from its content and the seed, and
    the smallest values are selected, so the sample is independent of file layout and row order.
    Duplicate rows are counted first, and only their ``size`` smallest priorities are generated.
    Rows above the priority cutoff have a negligible chance and are dropped before sorting.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    columns = [named(name) for name in df.columns]

    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))
    candidates = (
        _count_duplicates(df.dropna(subset=[key]), key)
        .withColumn("_identity", row_hash)
        .filter(_exponential_spacing(lit(1)) <= _priority_cutoff(size))
    )
    copy_numbers = sequence(lit(1), least("_copies", lit(size)))
    prioritised = candidates.withColumn("_copy", explode(copy_numbers)).select(
        *columns, "group_rows", _priority_at_rank(col("_copy")).alias("_wait")
    )
    return top_k_per_group(prioritised, [key], ["_wait"], size).select(
        *columns, "group_rows"
    )


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with ``_copies`` and ``group_rows`` counts, shuffling each row once.

    If the group totals are too large to broadcast, rows with regular keys are joined first and
    counted within the join's partitions. Rows with hot keys are counted first, then
    broadcast-joined to their few totals.
    """

    def count_copies(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*map(named, subset.columns)).agg(
            count("*").alias("_copies")
        )

    totals = materialize(df.groupBy(key).agg(count("*").alias("group_rows")), "totals")
    if fits_broadcast(totals):
        return count_copies(df).join(broadcast(totals), key)
    hot_keys = find_hot_keys(totals, xxhash64(key), col("group_rows"))
    is_hot = hot_keys.hash.isin(*hot_keys.shares)
    regular_counts = count_copies(df.filter(~is_hot).join(totals, key))
    hot_counts = count_copies(df.filter(is_hot)).join(
        broadcast(totals.filter(is_hot)), key
    )
    return regular_counts.unionByName(hot_counts)


def _priority_cutoff(size: int) -> Column:
    """Return a cutoff that keeps at least ``size`` rows with high probability (Chernoff bound)."""
    expected_rows = (
        size
        + CUTOFF_SAFETY_MARGIN
        + math.sqrt(CUTOFF_SAFETY_MARGIN**2 + 2 * size * CUTOFF_SAFETY_MARGIN)
    )
    fraction = expected_rows / col("group_rows")
    return when(fraction < 1, -log1p(-fraction)).otherwise(math.inf)


def _exponential_spacing(rank: Column) -> Column:
    """Return the gap between the priority at ``rank`` and the previous one among a row's copies.

    The gap is exponentially distributed, with a rate equal to the number of remaining copies.
    """
    # Cast to bigint because equal numbers of different types hash differently.
    bits = shiftrightunsigned(
        xxhash64("_identity", rank.cast("bigint")), 64 - MANTISSA_BITS
    )
    return -log((bits + 1) / 2.0**MANTISSA_BITS) / (col("_copies") - rank + 1)


def _priority_at_rank(rank: Column) -> Column:
    """Return the ``rank``-th smallest priority among a row's copies."""
    total = aggregate(
        sequence(lit(1), rank), lit(0.0), lambda acc, n: acc + _exponential_spacing(n)
    )
    return when(rank == 1, _exponential_spacing(rank)).otherwise(total)
