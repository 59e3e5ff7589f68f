"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rimelake.session import settings
from rimelake.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_table_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint folder; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rimelake-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Reserve a unique location in the checkpoint folder that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        app_dir = _application_folders[checkpoint_dir] = storage.reserve_location(
            checkpoint_dir, "rimelake"
        )
        storage.make_folder(spark, app_dir)
        storage.remove_owned(spark, app_dir, at_exit=True)
    return storage.reserve_location(_application_folders[checkpoint_dir], prefix)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but preserves column pruning, filter pushdown and
    accurate size statistics for join planning. Upstream shuffle files are cleaned up as soon as
    the table is written, unless the session explicitly disables shuffle cleanup.
    """
    spark = rows.sparkSession
    location = scratch_location(spark, prefix)
    is_cleanup_configured = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None
    with settings(
        spark, {} if is_cleanup_configured else {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        rows.write.parquet(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _table_locations[materialized_df] = location
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``; they must not be read again."""
    for df in dfs:
        storage.remove_owned(df.sparkSession, _table_locations.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context; lost blocks are recomputed from lineage."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()
