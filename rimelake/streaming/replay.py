"""Replay a stored table through a streaming job, for example to run a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from rimelake.operators.joins import estimate_size_bytes, get_shuffle_partitions
from rimelake.sources import storage
from rimelake.sources.scratch import scratch_location
from rimelake.streaming.feed import FileStreamSource

NUM_MICRO_BATCHES = 3
BYTES_PER_STATE_PARTITION = 32 * 1024**2


def replay(
    df: DataFrame,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_batches: int = NUM_MICRO_BATCHES,
) -> None:
    """Replay all rows, unchanged, through a streaming query in several micro-batches.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = scratch_location(spark, "deliveries")
    work_dir = scratch_location(spark, "feed")
    input_dir = storage.join(work_dir, "inbox")
    checkpoint_dir = storage.join(work_dir, "checkpoint")
    source = FileStreamSource(
        spark,
        input_dir,
        checkpoint_dir,
        state_partitions=_estimate_state_partitions(df),
    )
    storage.make_folder(spark, source.inbox)
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    for partition in (f"delivery={batch_id}" for batch_id in range(num_batches)):
        if storage.exists(spark, storage.join(staging_dir, partition)):
            storage.move_owned(
                spark,
                storage.join(staging_dir, partition),
                storage.join(source.inbox, partition),
            )
        start_query(source).awaitTermination()


def _estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the number of state partitions from the input size.

    Spark never coalesces state partitions, and each one adds a commit to every micro-batch.
    """
    spark = df.sparkSession
    num_partitions = estimate_size_bytes(df) // BYTES_PER_STATE_PARTITION
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
