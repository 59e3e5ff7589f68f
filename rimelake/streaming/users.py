"""Streaming jobs for user events and store writes. Each creates its output tables if needed."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rimelake.functions.dates import hour_start
from rimelake.functions.numbers import finite_or_null, money_sum
from rimelake.operators.hashes import get_latest_writes
from rimelake.sources.hash_store import HashStore
from rimelake.sources.lake import HASH_WRITES, USER_EVENTS
from rimelake.sources.scratch import cached
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import TableChange, VersionedTable
from rimelake.streaming.feed import MicroBatch, FileStreamSource
from rimelake.users.enrichment import deduplicate_events, enrich_from_store

ENRICHED_SCHEMA = f"{USER_EVENTS.schema}, country string, segment string"
SPEND_SCHEMA = (
    "hour_start timestamp_ntz, segment string, n_events bigint, amount_sum double"
)


def enrich_events(
    source: FileStreamSource, store: HashStore, table: VersionedTable
) -> StreamingQuery:
    """Append deduplicated events, enriched with the store's attributes at processing time."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as events_df:
            batch.append(table, enrich_from_store(events_df, store))

    table.create_if_missing(StructType.fromDDL(ENRICHED_SCHEMA))
    return source.start(
        deduplicate_events(source.read(USER_EVENTS.schema)), process_batch
    )


def apply_writes(source: FileStreamSource, store: HashStore) -> StreamingQuery:
    """Upsert a stream of field writes into the store, handling late and duplicate writes.

    Streaming state tracks the latest write per key and field. Each batch upserts the latest value
    of every affected field, so neither an older write nor a replay can overwrite a newer value.
    """
    latest_writes_df = get_latest_writes(source.read(HASH_WRITES.schema))
    return source.start(
        latest_writes_df, lambda batch: store.upsert(batch.rows), "update"
    )


def aggregate_hourly_spend(
    source: FileStreamSource, store: HashStore, table: VersionedTable
) -> StreamingQuery:
    """Maintain running event counts and total amounts per clock hour and segment."""
    events_df = source.read(USER_EVENTS.schema).filter(isnotnull("event_time"))

    def process_batch(batch: MicroBatch) -> None:
        def build_change(base: Snapshot) -> TableChange:
            increments_df = enrich_from_store(batch.rows, store, ["segment"]).select(
                hour_start(col("event_time")).alias("hour_start"),
                "segment",
                lit(1).alias("n_events"),
                finite_or_null(col("amount")).alias("amount_sum"),
            )
            totals_df = (
                increments_df.unionByName(table.scan(base.schema, base.paths))
                .groupBy("hour_start", "segment")
                .agg(
                    F.sum("n_events").alias("n_events"),
                    money_sum(col("amount_sum")).alias("amount_sum"),
                )
            )
            return TableChange("update", rows=[totals_df])

        with cached(batch.rows):
            batch.commit(table, build_change)

    table.create_if_missing(StructType.fromDDL(SPEND_SCHEMA))
    return source.start(deduplicate_events(events_df), process_batch)
