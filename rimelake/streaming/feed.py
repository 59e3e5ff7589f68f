"""Shared streaming utilities: file sources, checkpointed queries and exactly-once commits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rimelake.session import settings
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import TableChange, VersionedTable, build_append_change

# These streams accept arbitrarily late data, so state is never evicted. RocksDB keeps it on
# executor disks rather than the heap, and each micro-batch checkpoints only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, the last batch may be replayed with the same ``number``."""

    rows: DataFrame
    stream_id: str
    number: int

    def commit(
        self,
        table: VersionedTable,
        build_change: Callable[[Snapshot | None], TableChange],
    ) -> None:
        """Commit a change as one snapshot, unless this batch is already committed to the table."""

        def build_idempotent_change(base: Snapshot | None) -> TableChange | None:
            progress = dict(base.progress) if base else {}
            if progress.get("stream_id", self.stream_id) != self.stream_id:
                raise ValueError(
                    f"{table.location} is fed by a stream with another checkpoint"
                )
            if progress.get("delivery", -1) >= self.number:
                # The state store only advances if the batch is evaluated, so run a no-op write.
                self.rows.write.format("noop").mode("append").save()
                return None
            updated_progress = progress | {
                "stream_id": self.stream_id,
                "delivery": self.number,
            }
            return replace(build_change(base), progress=updated_progress)

        table.commit(build_idempotent_change, creating=True)

    def append(self, table: VersionedTable, df: DataFrame) -> None:
        """Append rows derived from this batch exactly once, rebalancing to control file sizes."""
        self.commit(table, lambda base: build_append_change(base, df.hint("rebalance")))


@dataclass(frozen=True)
class FileStreamSource:
    """An input folder of Parquet files and the checkpoint of the single query that reads it.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes the available files
    and stops. ``state_partitions`` defaults to the session's shuffle partition count and cannot be
    changed after the first run.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    interval: str | None = None
    max_files_per_delivery: int = 10_000
    state_partitions: int | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the input folder as a streaming DataFrame with the given schema."""
        return (
            self.spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", self.max_files_per_delivery)
            # By default, Spark ignores files more than a week older than the latest file seen.
            .option("maxFileAge", "36500d")
            .parquet(str(self.inbox))
        )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint, calling ``batch_handler`` for each batch.

        ``STATE_SETTINGS`` provides defaults for options that are not set on the session.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            batch_handler(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
        )
        query_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with settings(self.spark, query_conf):
            return writer.start()
