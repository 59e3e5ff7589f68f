"""The hash store interface and a table-backed implementation that needs no server."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from rimelake.functions.keys import KeyScheme
from rimelake.operators.hashes import FIELD_LIST_TYPE, build_field_lookups
from rimelake.operators.joins import fits_broadcast, lookup_join, prefilter
from rimelake.sources.datasets import create_dataframe, require_columns
from rimelake.sources.lake import USER_HASHES
from rimelake.sources.scratch import scratch_location
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import (
    TableChange,
    VersionedTable,
    build_append_change,
    get_write_operation,
)

MAX_UNCOMPACTED_UPSERTS = 32
# The operation that rewrites the whole store with one row per key and field.
COMPACTION_OPERATION = "fold"


class HashStore(Protocol):
    """A store that maps each key to a hash of string fields, with read-after-write consistency."""

    def upsert(self, entries_df: DataFrame) -> None:
        """Set each ``key``'s ``field`` to ``value``, leaving other fields unchanged.

        Each (key, field) pair must be unique in the input. Entries containing a null are skipped.
        Upserts are idempotent, so a failed one is safe to retry.
        """

    def attach(
        self, df: DataFrame, scheme: KeyScheme, fields: Sequence[str]
    ) -> DataFrame:
        """Add a column for each requested hash field, looked up by the row's id.

        Each input row is returned exactly once. Missing fields are null.
        """

    def read_hashes(self, keys_df: DataFrame) -> DataFrame:
        """Add a ``fields`` column with each hash's sorted entries; ``key`` must be unique."""


def hashes_to_entries(
    spark: SparkSession, hashes: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Flatten a mapping of hashes into a (key, field, value) DataFrame for ``upsert``."""
    entries = (
        (key, *item) for key, fields in hashes.items() for item in fields.items()
    )
    return create_dataframe(spark, entries, USER_HASHES.schema)


class TableHashStore:
    """A merge-on-read ``HashStore`` backed by a versioned table in shared storage.

    Lookups are joins. An upsert appends its entries with an increasing sequence number, so its
    cost depends only on its own size. Reads merge these deltas with the compacted base, which is
    not shuffled as long as the deltas are small. Once ``max_unfolded`` upserts have accumulated,
    the next one compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_unfolded: int = MAX_UNCOMPACTED_UPSERTS,
    ) -> None:
        self.table = VersionedTable(spark, location)
        self._max_unfolded = max_unfolded

    @classmethod
    def from_dump(cls, dump_df: DataFrame) -> TableHashStore:
        """Create a store in a scratch location and load the dump into it."""
        store = cls(
            dump_df.sparkSession, scratch_location(dump_df.sparkSession, "store")
        )
        store.upsert(dump_df)
        return store

    def upsert(self, entries_df: DataFrame) -> None:
        """Upsert the entries atomically as a single snapshot."""
        require_columns(entries_df, USER_HASHES.schema)
        valid_df = entries_df.select("key", "field", "value").dropna()

        def plan_upsert(base: Snapshot | None) -> TableChange:
            version = lit(base.version + 1 if base else 0).cast("bigint")
            if base and len(base.paths) <= self._max_unfolded:
                return build_append_change(base, valid_df.withColumn("upsert", version))
            compacted_df = (
                _merge_entries(self._content(base), valid_df, valid_df)
                if base
                else valid_df
            )
            return TableChange(
                COMPACTION_OPERATION, rows=[compacted_df.withColumn("upsert", version)]
            )

        self.table.commit(plan_upsert, creating=True)

    def attach(
        self, df: DataFrame, scheme: KeyScheme, fields: Sequence[str]
    ) -> DataFrame:
        """Join the requested fields onto ``df``; a small input never shuffles the store."""
        lookup_dfs = [
            (
                lookup_df
                if fits_broadcast(lookup_df)
                else prefilter(lookup_df, df.select(scheme.id_column))
            )
            for lookup_df in build_field_lookups(self.dump(), scheme, fields)
        ]
        return lookup_join(df, lookup_dfs, [scheme.id_column])

    def read_hashes(self, keys_df: DataFrame) -> DataFrame:
        """Collect the fields of the requested keys, joining first to avoid aggregating others."""
        entry = when(isnotnull("field"), struct("field", "value"))
        fields = sort_array(collect_list(entry)).cast(FIELD_LIST_TYPE)
        joined_df = keys_df.join(self.dump(), "key", "left")
        return joined_df.groupBy(keys_df.columns).agg(fields.alias("fields"))

    def dump(self) -> DataFrame:
        """Return the whole store as one row per ``key`` and ``field`` with its ``value``."""
        snapshot = self.table.log.newest()
        return (
            self._content(snapshot)
            if snapshot
            else hashes_to_entries(self.table.spark, {})
        )

    def _content(self, snapshot: Snapshot) -> DataFrame:
        base_paths = [
            path
            for path in snapshot.paths
            if get_write_operation(path) == COMPACTION_OPERATION
        ]
        delta_paths = [
            path
            for path in snapshot.paths
            if get_write_operation(path) != COMPACTION_OPERATION
        ]
        base_df = self.table.scan(snapshot.schema, base_paths).drop("upsert")
        if not delta_paths:
            return base_df
        delta_df = self.table.scan(snapshot.schema, delta_paths)
        if [get_write_operation(path) for path in delta_paths] == ["append"]:
            return _merge_entries(base_df, delta_df, delta_df.drop("upsert"))
        latest_df = delta_df.groupBy("key", "field").agg(
            max_by("value", "upsert").alias("value")
        )
        return _merge_entries(base_df, delta_df, latest_df)


def _merge_entries(
    base_df: DataFrame, updated_keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    return base_df.join(updated_keys_df, ["key", "field"], "anti").unionByName(
        updates_df
    )
