"""Versioned tables backed by plain Parquet files.

Data files are immutable. Each change is a regular Spark job that writes a new folder, followed by
a small metadata commit that lists the files in the new snapshot. Changes are atomic for readers,
a failed writer leaves the current snapshot intact, and earlier snapshots remain readable.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    crc32,
    lit,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rimelake.operators.joins import HotKeys, find_hot_keys, lookup_join
from rimelake.reporting import log_message
from rimelake.sources import storage
from rimelake.sources.datasets import SchemaMismatch, create_dataframe, require_columns
from rimelake.sources.scratch import materialize, release
from rimelake.sources.snapshots import (
    CommitConflict,
    Snapshot,
    SnapshotLog,
    UnknownSnapshot,
)

MAX_COMMIT_ATTEMPTS = 10
TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableChange:
    """A pending change: existing paths to retain (``kept``) and DataFrames to write (``rows``).

    Each DataFrame is written to its own folder, listed after the retained paths in the snapshot.
    The schema comes from ``rows``, falling back to ``schema`` and then to the base snapshot.
    ``progress`` also defaults to that of the base snapshot.

    ``apart`` names a boolean column used to split a single DataFrame into two folders in one write.
    Rows where it is true go to the second folder. The column itself is not stored.
    """

    operation: str
    kept: Sequence[str] = ()
    rows: Sequence[DataFrame] = ()
    progress: Mapping[str, Any] | None = None
    schema: StructType | None = None
    apart: str | None = None


class KeyBitmap(NamedTuple):
    """Bitmap encoding of a key: a non-null ``group`` and one ``bit`` in that group's bitmask."""

    group: Column
    bit: Column


class FileSplit(NamedTuple):
    """A snapshot split into the paths unaffected by a change and the rows of the affected files."""

    kept: Sequence[str]
    rows: DataFrame | None
    hot: HotKeys | None = None


class VersionedTable:
    """A stateless handle to the table at a location. Multiple handles can be open at once."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self.data_folder = storage.join(location, "data")
        self.log = SnapshotLog(spark, location)

    @classmethod
    def in_warehouse(
        cls, spark: SparkSession, warehouse: str, name: str
    ) -> VersionedTable:
        """Return the table with the given dotted name. The first commit creates its namespace."""
        return cls(spark, storage.join(warehouse, *table_name(name).split(".")))

    def snapshot(self, snapshot_id: int | None = None) -> Snapshot:
        """Return the snapshot with the given ID, or the current snapshot by default."""
        if snapshot_id is None:
            snapshot = self.log.newest()
        else:
            snapshot = next(
                (s for s in self.log.newest_first() if s.snapshot_id == snapshot_id),
                None,
            )
        if snapshot is None:
            requested = (
                "snapshots" if snapshot_id is None else f"snapshot {snapshot_id}"
            )
            raise UnknownSnapshot(f"{self.location} has no {requested}")
        return snapshot

    def snapshots(self) -> list[Snapshot]:
        """Return all unexpired snapshots in commit order."""
        return list(self.log.newest_first())[::-1]

    def history(self) -> DataFrame:
        """Return one row per snapshot: version, operation, current flag, IDs and commit time."""
        entries = (
            (
                s.version,
                s.operation,
                i == 0,
                s.snapshot_id,
                s.parent_id,
                s.committed_at_us,
            )
            for i, s in enumerate(self.log.newest_first())
        )
        return create_dataframe(
            self.spark,
            entries,
            "version int, operation string, is_current boolean,"
            " snapshot_id bigint, parent_id bigint, made_current_at timestamp",
        )

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read the given snapshot, or the current one by default, using that snapshot's schema."""
        snapshot = self.snapshot(snapshot_id)
        return self.scan(snapshot.schema, snapshot.paths)

    def scan(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        """Read the given paths, which are relative to the table's data folder."""
        locations = [storage.join(self.data_folder, path) for path in sorted(paths)]
        if not locations:
            return create_dataframe(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*locations)

    def files(self, snapshot: Snapshot) -> set[str]:
        """Return the relative paths of all data files in a snapshot."""
        return set(
            map(path_of, self.scan(snapshot.schema, snapshot.paths).inputFiles())
        )

    def create_if_missing(self, schema: StructType) -> Snapshot:
        """Create an empty table if it does not exist."""
        create_change = TableChange("create", schema=schema.toNullable())
        return self.commit(lambda base: None if base else create_change, creating=True)

    def replace(self, df: DataFrame) -> Snapshot:
        """Create the table or overwrite its data and schema, preserving its history."""
        return self.commit(
            lambda _: TableChange("replace", rows=[df], progress={}), creating=True
        )

    def append(self, df: DataFrame) -> Snapshot:
        """Append rows, creating the table if it does not exist."""
        return self.commit(lambda base: build_append_change(base, df), creating=True)

    def update(self, assignments: Mapping[str, Column], condition: Column) -> Snapshot:
        """Update the rows matching ``condition``. No snapshot is created if none match."""
        if unknown_columns := set(assignments) - set(self.snapshot().schema.names):
            raise SchemaMismatch(
                f"{self.location} has no column {min(unknown_columns)}"
            )

        def apply_assignments(df: DataFrame) -> DataFrame:
            dtypes = dict(df.dtypes)
            return df.withColumns(
                {
                    name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
                    for name, value in assignments.items()
                }
            )

        return self.rewrite(
            "update", lambda df: df.filter(condition), apply_assignments
        )

    def rewrite(
        self, operation: str, row_filter: Transform, transform: Transform
    ) -> Snapshot:
        """Apply ``transform`` to rewrite any files containing rows matched by ``row_filter``."""

        def build_change(base: Snapshot) -> TableChange | None:
            retained_paths, affected_df, _ = self.split(base, row_filter)
            return (
                None
                if affected_df is None
                else TableChange(operation, retained_paths, [transform(affected_df)])
            )

        return self.commit(build_change)

    def merging(
        self,
        base: Snapshot,
        keys_df: DataFrame,
        key_bitmap: KeyBitmap,
        source_df: DataFrame,
    ) -> TableChange:
        """Build a merge change that deletes rows matching ``keys_df`` and inserts ``source_df``.

        The keys must be distinct. ``source_df`` may add columns, which are null for existing rows.
        """
        require_columns(source_df, base.schema.toDDL())
        retained_paths, affected_df, hot_keys = self.split_by_keys(
            base, keys_df, key_bitmap
        )
        if affected_df is None:
            unmatched_df = self.scan(base.schema, [])
        else:
            unmatched_df = lookup_join(
                affected_df, keys_df, keys_df.columns, "anti", hot=hot_keys
            )
        return TableChange(
            "merge",
            retained_paths,
            [unmatched_df.unionByName(source_df, allowMissingColumns=True)],
        )

    def rollback(self, snapshot_id: int) -> Snapshot:
        """Restore an earlier snapshot by committing it as a new one, without copying data."""
        target = self.snapshot(snapshot_id)
        return self.commit(lambda _: build_restore_change(target, target.progress))

    def split(self, snapshot: Snapshot, row_filter: Transform) -> FileSplit:
        """Split a snapshot's files by whether they contain rows matched by ``row_filter``."""
        return self._split_at(snapshot, row_filter(self._tagged(snapshot)))

    def split_by_keys(
        self,
        snapshot: Snapshot,
        keys_df: DataFrame,
        key_bitmap: KeyBitmap,
        *,
        others: bool = False,
    ) -> FileSplit:
        """Find the files containing a key in ``keys_df`` or, with ``others``, a key not in it.

        Each file's rows are aggregated by key group before the shuffle. The group sizes also
        identify the table's hot keys, so the subsequent join can skip skew detection.
        """
        key_group = key_bitmap.group.alias("key_group")
        bitmask = bit_or(key_bitmap.bit)
        file_groups = self._tagged(snapshot).groupBy(key_group, "_file")
        file_groups = materialize(
            file_groups.agg(bitmask.alias("held"), count("*").alias("rows")), "keys"
        )
        key_masks_df = keys_df.dropna().groupBy(key_group).agg(bitmask.alias("wanted"))
        # Each group has at most one row per file, so this join has no hot keys.
        joined_df = file_groups.join(key_masks_df, "key_group", "left").fillna(
            {"wanted": 0}
        )
        matched_df = joined_df.filter(
            "(held & ~wanted) != 0" if others else "(held & wanted) != 0"
        )
        retained_paths, affected_df, _ = self._split_at(snapshot, matched_df)
        shares = find_hot_keys(file_groups, xxhash64("key_group"), col("rows")).shares
        release(file_groups)
        return FileSplit(
            retained_paths, affected_df, HotKeys(xxhash64(key_bitmap.group), shares)
        )

    def split_files(
        self, snapshot: Snapshot, is_affected: Callable[[str], bool]
    ) -> FileSplit:
        """Split a snapshot by a file predicate. Unaffected folders are not expanded into files."""
        files = self.files(snapshot)
        affected_files = set(filter(is_affected, files))
        affected_folders = {get_write_folder(file) for file in affected_files}
        retained_paths = [
            path
            for path in snapshot.paths
            if get_write_folder(path) not in affected_folders
        ]
        retained_paths += sorted(
            file
            for file in files - affected_files
            if get_write_folder(file) in affected_folders
        )
        return FileSplit(
            retained_paths,
            self.scan(snapshot.schema, affected_files) if affected_files else None,
        )

    def commit(
        self,
        build_change: Callable[[Snapshot], TableChange | None],
        *,
        base: Snapshot | None = None,
        creating: bool = False,
    ) -> Snapshot:
        """Build and commit a change against ``base``, which defaults to the current snapshot.

        Uses optimistic concurrency: on a conflict, the change is rebuilt from the latest snapshot.
        If ``build_change`` returns None, nothing is committed. With ``creating``, the table need
        not exist yet, in which case ``build_change`` receives None.
        """
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = base or (self.log.newest() if creating else self.snapshot())
            change = build_change(base)
            try:
                return base if change is None else self.commit_once(base, change)
            except CommitConflict as conflict:
                log_message(f"Commit to {self.location} refused: {conflict}")
                base = None
        raise CommitConflict(
            f"{self.location} changed during each of {MAX_COMMIT_ATTEMPTS} attempts"
        )

    def commit_once(self, base: Snapshot | None, change: TableChange) -> Snapshot:
        """Write and commit a change. If ``base`` is stale, delete the new files and raise."""
        progress = change.progress
        if progress is None:
            progress = base.progress if base else {}
        output_dfs = (
            [change.rows[0].drop(change.apart)] * 2 if change.apart else change.rows
        )
        schema = (
            output_dfs[0].schema.toNullable()
            if output_dfs
            else change.schema or base.schema
        )
        folders = [
            storage.reserve_location(self.data_folder, change.operation)
            for _ in output_dfs
        ]
        try:
            if change.apart:
                self._write_apart(change.rows[0], change.apart, folders)
            else:
                for df, folder in zip(output_dfs, folders):
                    df.write.parquet(folder)
        except Exception:
            self._discard(folders)
            raise
        paths = [*change.kept, *(folder.rpartition("/")[2] for folder in folders)]
        try:
            return self.log.add(base, change.operation, schema, paths, progress)
        except CommitConflict:
            # Clean up only on a conflict: after any other error, the commit may have succeeded.
            self._discard(folders)
            raise

    def _tagged(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot and add ``_file``, a file path checksum that is cheap to shuffle.

        A checksum collision only causes an unnecessary file rewrite.
        """
        checksum = crc32(substring_index("_metadata.file_path", "/", -2).cast("binary"))
        df = self.scan(snapshot.schema, snapshot.paths)
        return df.withColumn("_file", checksum if snapshot.paths else lit(0))

    def _split_at(self, snapshot: Snapshot, matched_df: DataFrame) -> FileSplit:
        checksums = {row[0] for row in matched_df.select("_file").distinct().collect()}
        return self.split_files(
            snapshot, lambda file: zlib.crc32(file.encode()) in checksums
        )

    def _write_apart(
        self, df: DataFrame, partition_col: str, folders: Sequence[str]
    ) -> None:
        staging_path = storage.reserve_location(self.data_folder, "staging")
        try:
            df.write.partitionBy(partition_col).parquet(staging_path)
            for value, folder in zip(("false", "true"), folders):
                if storage.exists(
                    self.spark,
                    partition_path := storage.join(
                        staging_path, f"{partition_col}={value}"
                    ),
                ):
                    storage.move_owned(self.spark, partition_path, folder)
                else:
                    storage.make_folder(self.spark, folder)
        finally:
            self._discard([staging_path])

    def _discard(self, folders: Iterable[str]) -> None:
        for folder in folders:
            storage.remove_owned(self.spark, folder)


def build_append_change(base: Snapshot | None, df: DataFrame) -> TableChange:
    """Build an append change. If the table exists, ``df`` must have exactly its columns."""
    if base is None:
        return TableChange("append", rows=[df])
    require_columns(df, base.schema.toDDL())
    if extra_columns := set(df.columns) - set(base.schema.names):
        raise SchemaMismatch(f"the table has no column {min(extra_columns)}")
    return TableChange("append", base.paths, [df.select(base.schema.names)])


def build_restore_change(target: Snapshot, progress: Mapping[str, Any]) -> TableChange:
    """Build a change that restores the data and schema of an earlier snapshot."""
    return TableChange(
        "rollback", target.paths, progress=progress, schema=target.schema
    )


def table_name(name: str) -> str:
    """Validate and return a dotted table name, such as ``weather.extreme_cold``."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name of the form namespace.table")
    return name


def path_of(file_uri: str) -> str:
    """Convert a data file URI to the relative path used in snapshots."""
    return "/".join(file_uri.split("/")[-2:])


def get_write_operation(path: str) -> str:
    """Return the name of the operation that wrote a snapshot path."""
    return get_write_folder(path).rpartition("-")[0]


def get_write_folder(path: str) -> str:
    """Return the output folder of the write that produced a snapshot path."""
    return path.partition("/")[0]
