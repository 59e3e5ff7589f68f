"""Test versioned table snapshots, commit conflicts, failure handling and maintenance."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from rimelake.session import run_concurrently
from rimelake.sources.datasets import SchemaMismatch, create_dataframe
from rimelake.sources.snapshots import CommitConflict, UnknownSnapshot
from rimelake.sources.upkeep import compact, diff_snapshots, expire_snapshots
from rimelake.sources.versioned import VersionedTable, build_append_change
from tests.support import (
    assert_rows_equal,
    list_parquet_files,
    collect_sorted_rows,
    make_partitioned_df,
    write_parquet,
)

SCHEMA = "name string, value int"
ROWS_BY_FILE = [
    [("a", 1), ("a", 1), (None, 2)],
    [("b", 3), ("b", None)],
    [("c", 4), ("a", 11)],
]
ROWS = [row for file_rows in ROWS_BY_FILE for row in file_rows]
UPDATED_ROWS = [("a", 11), ("a", 11), *ROWS[2:]]


@pytest.fixture
def first(spark, table, tmp_path):
    """Create the table's initial snapshot with three data files."""
    return table.replace(
        make_partitioned_df(spark, tmp_path / "input", ROWS_BY_FILE, SCHEMA)
    )


def increment_matching_rows(table):
    return table.update({"value": col("value") + 10}, col("value") == 1)


def test_update_rewrites_only_files_with_matching_rows(table, first):
    second = increment_matching_rows(table)
    assert_rows_equal(table.read(), UPDATED_ROWS)
    assert_rows_equal(table.read(first.snapshot_id), ROWS)
    assert len(table.files(first) & table.files(second)) == 2


def test_update_assignments_use_original_row_values(table, first):
    table.update({"value": lit(0), "name": col("value")}, col("value") == 4)
    assert ("4", 0) in collect_sorted_rows(table.read())


@pytest.mark.parametrize("condition", ["value = 99", "name = NULL"])
def test_update_without_matches_creates_no_snapshot(table, first, condition):
    assert table.update({"value": lit(0)}, expr(condition)) == first


def test_failed_update_leaves_snapshot_and_files_unchanged(table, first):
    files_before = list_parquet_files(table.location)
    with pytest.raises(Exception, match="on purpose"):
        table.update({"value": raise_error("on purpose")}, col("value") == 1)
    assert (
        table.snapshot() == first and list_parquet_files(table.location) == files_before
    )


def test_read_ignores_uncommitted_files(table, first):
    write_parquet(Path(table.data_folder, "update-0", "part-0.parquet"), ROWS, SCHEMA)
    assert_rows_equal(table.read(), ROWS)


def test_replace_and_rollback_preserve_history_and_snapshot_schemas(
    spark, table, first
):
    second = table.replace(spark.range(1))
    third = table.rollback(first.snapshot_id)
    reopened_table = VersionedTable(spark, table.location)
    assert_rows_equal(
        reopened_table.history().drop("made_current_at"),
        [
            (0, "replace", False, first.snapshot_id, None),
            (1, "replace", False, second.snapshot_id, first.snapshot_id),
            (2, "rollback", True, third.snapshot_id, second.snapshot_id),
        ],
    )
    assert reopened_table.read(second.snapshot_id).columns == ["id"]
    assert_rows_equal(reopened_table.read(), ROWS)


def test_rejects_unknown_snapshots_and_columns(spark, table, first):
    with pytest.raises(UnknownSnapshot):
        table.read(first.snapshot_id + 1)
    with pytest.raises(SchemaMismatch):
        table.update({"other": lit(0)}, lit(True))
    with pytest.raises(SchemaMismatch):
        table.append(create_dataframe(spark, [], f"{SCHEMA}, other int"))


def test_reading_missing_table_raises(table):
    with pytest.raises(UnknownSnapshot):
        table.read()


def test_table_name_cannot_resolve_outside_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="not a table name"):
        VersionedTable.in_warehouse(spark, str(tmp_path), "../elsewhere")
    VersionedTable.in_warehouse(spark, str(tmp_path), "weather.cold").replace(
        spark.range(1)
    )
    assert list_parquet_files(tmp_path / "weather" / "cold")


def test_commit_on_stale_snapshot_fails_without_orphan_files(spark, table, first):
    increment_matching_rows(table)
    files_before = list_parquet_files(table.location)
    with pytest.raises(CommitConflict):
        table.commit_once(
            first,
            build_append_change(first, create_dataframe(spark, [("z", 0)], SCHEMA)),
        )
    assert list_parquet_files(table.location) == files_before
    assert_rows_equal(table.read(), UPDATED_ROWS)


def test_concurrent_writers_do_not_lose_updates(spark, table, first):
    def increment_value(amount):
        writer = VersionedTable(spark, table.location)
        return writer.update(
            {"value": col("value") + amount}, col("name") == "c"
        ).version

    assert sorted(run_concurrently(spark, increment_value, [10, 100, 1000])) == [
        1,
        2,
        3,
    ]
    assert_rows_equal(table.read().filter("name = 'c'"), [("c", 1114)])


def test_snapshot_diff_counts_duplicates_in_shared_files(table, first):
    increment_matching_rows(table)
    assert_rows_equal(
        diff_snapshots(table, first.snapshot_id), [("a", 1, 2, 0), ("a", 11, 1, 3)]
    )


def test_compaction_merges_small_files_and_is_idempotent(table, first):
    compacted_snapshot = compact(table)
    assert (
        len(table.files(compacted_snapshot)) == 1
        and compact(table) == compacted_snapshot
    )
    assert_rows_equal(table.read(), ROWS)


def test_compaction_skips_large_files(table, first):
    assert table.files(compact(table, target_bytes=100)) == table.files(first)


def test_expiry_deletes_only_files_exclusive_to_expired_snapshots(table, first):
    uncommitted_file = Path(table.data_folder, "append-0", "part-0.parquet")
    write_parquet(uncommitted_file, ROWS, SCHEMA)
    current_snapshot = increment_matching_rows(table)
    assert expire_snapshots(table).snapshots == 1
    referenced_files = {
        Path(table.data_folder, file) for file in table.files(current_snapshot)
    }
    assert list_parquet_files(table.location) == referenced_files | {uncommitted_file}
    assert (
        table.snapshots() == [current_snapshot]
        and expire_snapshots(table).snapshots == 0
    )
    assert_rows_equal(table.read(), UPDATED_ROWS)
    with pytest.raises(UnknownSnapshot):
        table.read(first.snapshot_id)


def test_expiry_lists_files_from_other_runs_without_deleting_them(
    spark, table, first, tmp_path
):
    copied_table = VersionedTable(
        spark, shutil.copytree(table.location, tmp_path / "inherited")
    )
    files_before = list_parquet_files(copied_table.location)
    compact(copied_table)
    expiry_result = expire_snapshots(copied_table)
    assert not expiry_result.removed and files_before < list_parquet_files(
        copied_table.location
    )
    released_paths = (
        Path(copied_table.location, "released", "before-1.txt").read_text().splitlines()
    )
    assert released_paths == expiry_result.released == [str(files_before.pop().parent)]
