"""Archive corrections and revisions are applied exactly once."""

import pytest

from rimelake.functions.numbers import INT_MAX
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.lake import CORRECTIONS, LATE_REPORTS, WEATHER
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.corrections import (
    apply_batches,
    correct_station_day,
    withdraw_batch,
)
from rimelake.weather.revisions import (
    delete_unregistered,
    merge_reports,
    refresh_cold_table,
)
from tests.support import (
    at,
    day,
    list_parquet_files,
    collect_sorted_rows,
    make_partitioned_df,
)

DAY = day("2020-01-01")
BATCHES = [(1, "A", 1), (2, "A", 10), (2, "C", 20), (3, "A", 100)]
CORRECTED_TEMPERATURES = {"A": 111, "B": 0, "C": 20, "D": 0, "E": 0}


@pytest.fixture
def archive(spark, table, tmp_path):
    partitions = [
        [(station.encode(), DAY, 0, 5) for station in ids] for ids in ("AB", "CD", "E")
    ]
    table.replace(
        make_partitioned_df(spark, tmp_path / "input", partitions, WEATHER.schema)
    )
    return table


def make_corrections(spark, batches):
    """Build corrections from (batch, station, delta) tuples, duplicating every row."""
    rows = [
        (correction_id, batch, station, DAY, delta, None)
        for correction_id, (batch, station, delta) in enumerate(batches)
    ]
    return create_dataframe(spark, rows * 2, CORRECTIONS.schema)


def make_late_report(spark, report_id, minute, station, temperature):
    row = (
        report_id,
        at("2023-01-01", 60 * minute),
        station.encode(),
        DAY,
        temperature,
        None,
    )
    return create_dataframe(spark, [row], LATE_REPORTS.schema)


def read_temperatures(table, snapshot=None):
    rows = collect_sorted_rows(table.read(snapshot and snapshot.snapshot_id))
    assert len(rows) == len({row[0] for row in rows})
    return {row[0].decode(): row[2] for row in rows}


def test_restart_skips_applied_batches(spark, archive):
    corrections_df = make_corrections(spark, BATCHES)
    assert list(apply_batches(archive, corrections_df, stop_after=1)) == [1]
    assert list(apply_batches(archive, corrections_df)) == [2, 3]
    assert apply_batches(archive, corrections_df) == {}
    assert (
        read_temperatures(archive) == CORRECTED_TEMPERATURES
        and archive.snapshot().version == 3
    )


def test_later_batches_rewrite_only_corrected_rows(spark, archive):
    original = archive.snapshot()
    snapshots = apply_batches(archive, make_corrections(spark, BATCHES))
    rewritten = archive.files(snapshots[3]) - archive.files(snapshots[1])
    assert [
        row[0] for row in collect_sorted_rows(archive.scan(original.schema, rewritten))
    ] == [b"A", b"C"]
    assert len(archive.files(original) & archive.files(snapshots[3])) == 1


def test_concurrent_write_between_batches_loses_no_updates(spark, archive, monkeypatch):
    commit_once = archive.commit_once

    def commit_with_concurrent_write(base, change):
        if base.version == 1:
            correct_station_day(VersionedTable(spark, archive.location), "B", DAY, 7)
        return commit_once(base, change)

    monkeypatch.setattr(archive, "commit_once", commit_with_concurrent_write)
    apply_batches(archive, make_corrections(spark, BATCHES))
    assert read_temperatures(archive) == CORRECTED_TEMPERATURES | {"B": 7}


def test_concurrent_runs_apply_each_batch_once(spark, archive):
    base_snapshot = archive.snapshot()
    for _ in range(2):
        apply_batches(archive, make_corrections(spark, BATCHES), base=base_snapshot)
    assert (
        read_temperatures(archive) == CORRECTED_TEMPERATURES
        and archive.snapshot().version == 3
    )


def test_overflowing_batch_commits_nothing(spark, archive):
    files = list_parquet_files(archive.location)
    with pytest.raises(Exception, match="tempAvg would overflow"):
        apply_batches(archive, make_corrections(spark, [*BATCHES, (1, "A", INT_MAX)]))
    assert (
        archive.snapshot().version == 0
        and list_parquet_files(archive.location) == files
    )


def test_withdrawn_batch_stays_in_history_and_is_not_reapplied(spark, archive):
    corrections_df = make_corrections(spark, BATCHES)
    snapshots = apply_batches(archive, corrections_df)
    current = withdraw_batch(archive, corrections_df, 2)
    assert [snapshot.operation for snapshot in archive.snapshots()[-2:]] == [
        "rollback",
        "correct",
    ]
    assert withdraw_batch(archive, corrections_df, 2) == current
    assert read_temperatures(archive) == CORRECTED_TEMPERATURES | {"A": 101, "C": 0}
    assert read_temperatures(archive, snapshots[3]) == CORRECTED_TEMPERATURES


def test_withdrawal_refuses_to_roll_back_unrelated_commits(spark, archive):
    corrections_df = make_corrections(spark, BATCHES[:1])
    apply_batches(archive, corrections_df)
    correct_station_day(archive, "B", DAY, 7)
    with pytest.raises(ValueError, match="would lose the update"):
        withdraw_batch(archive, corrections_df, 1)


def test_withdrawal_fails_when_batch_to_replay_is_missing(spark, archive):
    apply_batches(archive, make_corrections(spark, BATCHES))
    with pytest.raises(ValueError, match="would lose batch 3"):
        withdraw_batch(archive, make_corrections(spark, BATCHES[:3]), 2)
    assert read_temperatures(archive) == CORRECTED_TEMPERATURES


def test_merge_ignores_stale_and_duplicate_reports(spark, archive):
    newer_df = make_late_report(spark, 1, 5, "A", 50)
    older_df = make_late_report(spark, 2, 4, "A", 40)
    original = archive.snapshot()
    merged = merge_reports(archive, newer_df)
    assert (
        merge_reports(archive, older_df) == merge_reports(archive, newer_df) == merged
    )
    assert (
        read_temperatures(archive, original)["A"],
        read_temperatures(archive)["A"],
    ) == (0, 50)


def test_refresh_commits_one_snapshot_and_preserves_other_rows(spark, table):
    cold_rows = [(station, DAY, -900) for station in (b"A", b"B", b"C")]
    table.replace(
        create_dataframe(spark, cold_rows, "station_id binary, date date, tempAvg int")
    )
    reports_df = make_late_report(spark, 1, 0, "A", None).union(
        make_late_report(spark, 2, 0, "B", -820)
    )
    refresh_cold_table(
        table, reports_df.union(make_late_report(spark, 3, 0, "Z", -850))
    )
    assert read_temperatures(table) == {"B": -820, "C": -900, "Z": -850}
    assert table.snapshot().version == 1


def test_repeated_delete_creates_no_snapshot(spark, archive):
    stations_df = create_dataframe(
        spark, zip(["A", "b", "C", "D"]), "station_id string"
    )
    snapshot = delete_unregistered(archive, stations_df)
    assert delete_unregistered(archive, stations_df) == snapshot
    assert list(read_temperatures(archive)) == ["A", "C", "D"]


def test_batch_can_be_withdrawn_before_it_is_applied(spark, archive):
    corrections_df = make_corrections(spark, BATCHES)
    without_batch_2 = CORRECTED_TEMPERATURES | {"A": 101, "C": 0}
    apply_batches(archive, corrections_df, stop_after=1)
    snapshot = withdraw_batch(archive, corrections_df, 2)
    assert read_temperatures(archive) == without_batch_2
    assert snapshot.progress == {"applied_batches": [1, 3], "withdrawn_batches": [2]}
    assert apply_batches(archive, corrections_df) == {}
    assert (
        withdraw_batch(archive, corrections_df, 2).snapshot_id == snapshot.snapshot_id
    )
    withdraw_batch(archive, corrections_df, 1)
    assert read_temperatures(archive) == without_batch_2 | {"A": 100}


def test_restart_applies_new_corrections_to_rows_not_previously_isolated(
    spark, archive
):
    apply_batches(archive, make_corrections(spark, BATCHES), stop_after=1)
    apply_batches(archive, make_corrections(spark, [*BATCHES, (3, "B", 7)]))
    assert read_temperatures(archive) == CORRECTED_TEMPERATURES | {"B": 7}
