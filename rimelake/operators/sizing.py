"""Fixed task sizing, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. An observation takes about three bytes on disk but on the
order of a hundred in a hash table or sort, so default-sized tasks hold gigabytes and spill.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from rimelake.operators.joins import get_shuffle_partitions
from rimelake.session import settings
from rimelake.sources.scratch import materialize

# Target bytes of on-disk input per task.
TASK_BYTES_SETTING = "spark.rimelake.taskBytes"
TASK_BYTES = 4 << 20
# Inputs that need at most this many tasks use the session's existing settings.
FEW_TASKS = 2
# The size Spark reports for a source with no statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle tasks for actions on this input."""
    return settings(df.sparkSession, _task_size_overrides(df))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` to a scratch table if its tasks would otherwise be too large."""
    if not (overrides := _task_size_overrides(df)):
        return df
    with settings(df.sparkSession, overrides):
        return materialize(df, label)


def repartition_by_size(
    df: DataFrame, *keys: str, density: int = 1, ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the input size.

    ``ranges`` selects range partitioning instead of hash partitioning. ``density`` is the amount
    of data per stored byte relative to raw input, and scales the partition count.
    """
    repartition = df.repartitionByRange if ranges else df.repartition
    task_count = _estimate_task_count(df)
    if task_count <= FEW_TASKS:
        return repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return repartition(max(task_count * density, parallelism), *keys)


def _task_size_overrides(df: DataFrame) -> dict[str, str]:
    """Return the config overrides needed to cap task size; they never make tasks larger."""
    spark = df.sparkSession
    task_count = _estimate_task_count(df)
    if task_count <= FEW_TASKS:
        return {}
    task_bytes = _get_task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes // 4,
    }
    overrides = {
        name: limit
        for name, limit in limits.items()
        if _parse_bytes(spark.conf.get(name)) > limit
    }
    if get_shuffle_partitions(spark) < 2 * task_count:
        overrides["spark.sql.shuffle.partitions"] = 2 * task_count
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            2 * task_count
        )
    return {name: str(value) for name, value in overrides.items()}


def _estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the plan's leaves, as size estimates multiply across joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    known_bytes = sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES)
    return math.ceil(known_bytes / _get_task_bytes(df.sparkSession))


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))


def _parse_bytes(setting: str) -> int:
    """Parse a Spark size string, such as ``1024``, ``16m`` or ``64MB``, into bytes."""
    text = setting.strip().lower().removesuffix("b")
    power = "kmgtp".find(text[-1]) + 1
    return int(text[:-1] if power else text) * 1024**power
