"""Join and union helpers, mainly for joining large, heavily skewed tables to lookup tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rimelake.functions.columns import named, unique_column_name

SALT = "_salt"
HOT_KEY_SAMPLE = 0.01
# A hot key's salt buckets are sized so that this many fill an average shuffle partition.
SLICES_PER_PARTITION = 16
# Estimated broadcast size of a row with a few key columns, regardless of on-disk compression.
BROADCAST_ROW_BYTES = 64


class HotKeys(NamedTuple):
    """The share of rows, by ``hash``, of each key exceeding half an average shuffle partition.

    Hot keys affect only partitioning, never results, and by definition there are fewer than twice
    as many as partitions. The hash may be coarser than the join key, such as month instead of day.
    """

    hash: Column
    shares: dict[int, float]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Sequence[DataFrame],
    on: Sequence[str],
    how: str = "left",
    *,
    shaped_like: DataFrame | None = None,
    hot: HotKeys | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a skew-aware ``rows.join(lookup, on, how)`` that spreads hot keys across tasks.

    A lookup under the session's broadcast threshold is left for Spark to broadcast, so ``rows`` is
    not shuffled. Otherwise, the hot keys of ``rows``, including null, are salted and only those
    keys' lookup rows are replicated. AQE skew join handling can't be relied on for this: it skips
    joins that read from or feed into an aggregation.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``; the columns of ``rows`` keep their order.
    Multiple lookups are joined in sequence, shuffling ``rows`` at most once. Unless ``hot`` is
    provided, detecting hot keys requires scanning the join keys of ``rows`` or of ``shaped_like``,
    a DataFrame with a similar key distribution that is cheaper to read.
    Set ``may_broadcast=False`` for a heavily exploded lookup, because Spark estimates its size from
    the rows before the explode.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup join can't be of type {how!r}")
    join_keys, output_columns = list(on), rows.columns
    key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in join_keys}
    lookups = [lookup] if isinstance(lookup, DataFrame) else lookup
    lookups = [table.withColumns(key_casts) for table in lookups]
    if how in ("left", "inner"):
        output_columns += [
            name for table in lookups for name in table.columns if name not in join_keys
        ]

    needs_shuffle = not (may_broadcast and all(map(fits_broadcast, lookups)))
    sample_source = rows if shaped_like is None else shaped_like
    if needs_shuffle and hot is None and not fits_broadcast(sample_source):
        hot = find_hot_keys(
            sample_source.select(*join_keys).sample(HOT_KEY_SAMPLE, seed=0),
            xxhash64(*join_keys),
        )
    if needs_shuffle and hot and hot.shares:
        num_buckets = _salt_buckets_per_key(
            hot, get_shuffle_partitions(rows.sparkSession)
        )
        salt_values = explode(sequence(lit(0), num_buckets - 1))
        salt_column = unique_column_name(rows, "salt")
        rows = rows.withColumn(salt_column, row_salt(rows, num_buckets))
        lookups = [table.withColumn(salt_column, salt_values) for table in lookups]
        join_keys.append(salt_column)
    for table in lookups:
        rows = rows.join(
            table if may_broadcast else table.hint("merge"), join_keys, how
        )
    return rows.select([named(name) for name in output_columns])


def prefilter(rows: DataFrame, wanted: DataFrame, count: int = 0) -> DataFrame:
    """Drop rows whose key isn't in ``wanted``, but only if ``wanted`` is small enough to broadcast.

    This only reduces work before an aggregation; the exact join must still follow. Pass the number
    of keys as ``count`` if they come from an explode, which Spark's size estimate ignores.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if fits_broadcast(wanted) and count * BROADCAST_ROW_BYTES <= threshold:
        return lookup_join(rows, wanted, wanted.columns, "semi")
    return rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the query planner's size estimate, which for a plain table is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(
    rows: DataFrame, key_hash: Column, weight: Column | None = None
) -> HotKeys:
    """Detect hot keys, optionally counting each row as ``weight`` rows."""
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    weighted_df = rows.select(key_hash, lit(1) if weight is None else weight).toDF(
        "hash", "rows"
    )
    counts_df = weighted_df.rollup("hash").agg(F.sum("rows").alias("count"))
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    total = top_counts.pop(None, 0)
    return HotKeys(
        key_hash,
        {key: n / total for key, n in top_counts.items() if n * max_hot_keys > total},
    )


def row_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in ``[0, num_buckets)`` that spreads rows, even duplicates, across buckets.

    The salt depends on a row's content and input partition but not on row order, so a task retried
    after an executor loss assigns every row to the same bucket as before.
    """
    hashable_columns = [
        named(name)
        for name, dtype in rows.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    return pmod(xxhash64(spark_partition_id(), *hashable_columns), num_buckets).cast(
        "int"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_buckets_per_key(hot: HotKeys, num_partitions: int) -> Column:
    """Return each key's bucket count, rounded up to a power of two to limit ``isin`` checks."""
    keys_by_bucket_count = defaultdict(list)
    for key, share in hot.shares.items():
        keys_by_bucket_count[
            2 ** math.ceil(math.log2(share * num_partitions * SLICES_PER_PARTITION))
        ].append(key)
    cases = (
        when(hot.hash.isin(keys), num_buckets)
        for num_buckets, keys in keys_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))
