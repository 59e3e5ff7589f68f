"""Versioned table maintenance: snapshot diffs, small file compaction and snapshot expiry."""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from rimelake.operators.joins import prefilter
from rimelake.reporting import log_message
from rimelake.sources import storage
from rimelake.sources.datasets import require_columns
from rimelake.sources.scratch import materialize
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import (
    TableChange,
    VersionedTable,
    get_write_folder,
    path_of,
)

TARGET_FILE_BYTES = 256 * 1024**2


class ExpiryResult(NamedTuple):
    """The expired snapshot count, deleted locations and locations left for external cleanup."""

    snapshots: int
    removed: list[str]
    released: list[str]


def diff_snapshots(
    table: VersionedTable, before_id: int, after_id: int | None = None
) -> DataFrame:
    """Return rows whose counts differ between snapshots, with ``rows_before`` and ``rows_after``.

    Files shared by both snapshots can't introduce a difference, so they are only scanned to count
    duplicates of changed rows. Columns added between the snapshots are null in the older one.
    """
    before = table.snapshot(before_id)
    after = table.snapshot(after_id)
    narrow_schema, wide_schema = sorted([before.schema, after.schema], key=len)
    require_columns(table.scan(wide_schema, []), narrow_schema.toDDL())
    old_files = table.files(before)
    new_files = table.files(after)

    old_df = table.scan(wide_schema, old_files - new_files).withColumn(
        "_is_new", lit(False)
    )
    new_df = table.scan(wide_schema, new_files - old_files).withColumn(
        "_is_new", lit(True)
    )
    diff_df = (
        old_df.unionByName(new_df)
        .groupBy(wide_schema.names)
        .agg(
            count_if(~col("_is_new")).alias("rows_before"),
            count_if("_is_new").alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
    )
    if old_files.isdisjoint(new_files):
        return diff_df

    # Use a struct as the join key so that columns are compared with null-safe equality.
    row_key = struct(wide_schema.names).alias("_row")
    diff_df = materialize(diff_df.select("*", row_key), "differing")
    shared_df = table.scan(wide_schema, old_files & new_files).select(row_key)
    shared_counts_df = (
        prefilter(shared_df, diff_df.select("_row"))
        .groupBy("_row")
        .agg(count("*").alias("_shared"))
    )
    totals = {
        name: col(name) + coalesce("_shared", lit(0))
        for name in ("rows_before", "rows_after")
    }
    return (
        diff_df.join(shared_counts_df, "_row", "left")
        .withColumns(totals)
        .drop("_row", "_shared")
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Compact files smaller than half the target size, leaving larger files unchanged.

    A no-op compaction is still committed, unless the previous commit was also a compaction.
    """

    def plan_compaction(base: Snapshot) -> TableChange | None:
        small_file_sizes = _list_small_files(table, base, target_bytes // 2)
        num_output_files = math.ceil(sum(small_file_sizes.values()) / target_bytes)
        if num_output_files >= len(small_file_sizes):
            return (
                None
                if base.operation == "compact"
                else TableChange("compact", base.paths)
            )
        retained_paths, rewrite_df, _ = table.split_files(
            base, lambda path: path in small_file_sizes
        )
        # Avoiding a shuffle preserves row clustering, so later updates still rewrite few files.
        return TableChange(
            "compact", retained_paths, [rewrite_df.coalesce(num_output_files)]
        )

    return table.commit(plan_compaction)


def expire_snapshots(table: VersionedTable, keep: int = 1) -> ExpiryResult:
    """Expire all but the latest ``keep`` snapshots and clean up the files left unreferenced.

    Files written by this run are deleted. The library never deletes files from earlier runs: their
    locations are listed, one per line, in a new manifest in the table's ``released`` folder for
    external cleanup. Uncommitted files belong to no snapshot, so they are never touched. Don't
    roll back a table while snapshot expiry is running.
    """
    if keep < 1:
        raise ValueError("the current snapshot must be kept")
    snapshots = table.snapshots()
    expired = snapshots[:-keep]
    retained = snapshots[-keep:]
    if not expired:
        return ExpiryResult(0, [], [])

    unreferenced = _find_unreferenced_locations(table, expired, retained)
    removed = [location for location in unreferenced if storage.is_owned(location)]
    released = [location for location in unreferenced if not storage.is_owned(location)]
    table.log.expire_before(retained[0].version)
    if released:
        folder = storage.join(table.location, "released")
        name = f"before-{retained[0].version}.txt"
        storage.write_text_if_absent(
            table.spark, folder, name, "".join(f"{line}\n" for line in released)
        )
        log_message(
            f"{len(released)} unused locations of earlier runs are listed in {folder}/{name}"
        )
    for location in removed:
        storage.remove_owned(table.spark, location)
    return ExpiryResult(len(expired), removed, released)


def _list_small_files(
    table: VersionedTable, snapshot: Snapshot, limit_bytes: int
) -> dict[str, int]:
    """Map a snapshot's small files to their sizes using Spark's file listing; no file is opened."""
    if not snapshot.paths:
        return {}
    locations = [storage.join(table.data_folder, path) for path in snapshot.paths]
    files_df = (
        table.spark.read.format("binaryFile").load(locations).select("path", "length")
    )
    small_files = files_df.filter(col("length") < limit_bytes).collect()
    return {path_of(file.path): file.length for file in small_files}


def _find_unreferenced_locations(
    table: VersionedTable, expired: list[Snapshot], retained: list[Snapshot]
) -> list[str]:
    """Return the locations referenced only by expired snapshots.

    A whole folder is returned if no retained snapshot references any of its files. Otherwise its
    unreferenced files are returned individually.
    """
    live_paths = set(
        itertools.chain.from_iterable(snapshot.paths for snapshot in retained)
    )
    live_folders = {get_write_folder(path) for path in live_paths}
    candidates = set()
    for path in set(
        itertools.chain.from_iterable(snapshot.paths for snapshot in expired)
    ):
        folder = get_write_folder(path)
        if folder not in live_folders:
            candidates.add(folder)
        elif folder not in live_paths and path != folder:
            candidates.add(path)
        elif folder not in live_paths:
            names = storage.list_names(
                table.spark, storage.join(table.data_folder, folder)
            )
            candidates.update(
                f"{folder}/{name}" for name in names if name.endswith(".parquet")
            )
    return sorted(
        storage.join(table.data_folder, path) for path in candidates - live_paths
    )
