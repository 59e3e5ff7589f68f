"""Test that streaming queries keep exactly-once semantics across crashes and restarts."""

import dataclasses
import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rimelake.sources.hash_store import TableHashStore, hashes_to_entries
from rimelake.sources.lake import HASH_WRITES, LATE_REPORTS, USER_EVENTS, WEATHER
from rimelake.sources.snapshots import SnapshotLog
from rimelake.sources.versioned import VersionedTable
from rimelake.streaming import users, weather
from rimelake.streaming.feed import STATE_SETTINGS, FileStreamSource
from tests.support import assert_rows_equal, at, day, write_parquet

DAY = day("2023-01-01")
NOON = at("2023-01-01 12:00")
A_YEAR_LATER = at("2024-01-01 12:00")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(
        spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def store(spark):
    return TableHashStore.from_dump(
        hashes_to_entries(spark, {"user:1": {"segment": "trial"}})
    )


@pytest.fixture
def run_with_crash(feed, monkeypatch):
    """Run a stream over two batches, crashing between its first commit and its checkpoint."""
    original_add = SnapshotLog.add
    commit_counter = itertools.count()

    def add_and_crash(log, parent, *args):
        snapshot = original_add(log, parent, *args)
        if parent and next(commit_counter) == 0:
            raise RuntimeError("crash on purpose")
        return snapshot

    def run(start_query, schema, first_batch, second_batch):
        monkeypatch.setattr(SnapshotLog, "add", add_and_crash)
        write_parquet(Path(feed.inbox, "first.parquet"), first_batch, schema)
        with pytest.raises(StreamingQueryException, match="crash on purpose"):
            start_query().awaitTermination()
        write_parquet(Path(feed.inbox, "second.parquet"), second_batch, schema)
        start_query().awaitTermination()

    return run


def test_append_cold_rows_preserves_duplicates_and_skips_replayed_batch(
    feed, table, run_with_crash
):
    cold_row = (b"A", DAY, -820, 0)
    warmer_row = (b"A", DAY, -819, 0)
    run_with_crash(
        lambda: weather.append_cold_rows(feed, table),
        WEATHER.schema,
        [cold_row, cold_row, warmer_row],
        [cold_row],
    )
    assert [
        table.read(snapshot.snapshot_id).count() for snapshot in table.snapshots()
    ] == [0, 2, 3]


def test_recovers_from_crash_between_sink_commits(
    spark, feed, table, tmp_path, run_with_crash
):
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine"))
    valid_report = (1, NOON, b"A", DAY, 0, 0)
    invalid_report = (2, NOON, b"A", day("2023-01-02"), 0, 0)
    late_report = (3, A_YEAR_LATER, b"A", DAY, 0, 0)
    run_with_crash(
        lambda: weather.land_reports(feed, table, quarantine),
        LATE_REPORTS.schema,
        [valid_report, invalid_report],
        [late_report, valid_report, invalid_report],
    )
    assert_rows_equal(table.read(), [valid_report, late_report])
    assert_rows_equal(quarantine.read(), [invalid_report])


def test_only_newer_report_retracts_rain_day(feed, table, run_with_crash):
    def make_report(report_id, received_at, day_offset, precipitation):
        return (
            report_id,
            received_at,
            b"A",
            day("2023-01-01", day_offset),
            0,
            precipitation,
        )

    run_with_crash(
        lambda: weather.count_monthly_rain(feed, table),
        LATE_REPORTS.schema,
        [make_report(1, NOON, 0, 5), make_report(2, A_YEAR_LATER, 30, 5)],
        [make_report(3, NOON, 0, None), make_report(4, NOON, 30, 0)],
    )
    first_day_bit, last_day_bit = 1, 1 << 30
    day_bitmasks = {
        "reported": first_day_bit | last_day_bit,
        "measured": last_day_bit,
        "rain": last_day_bit,
    }
    assert_rows_equal(table.read(), [("A", DAY, 2, 1, 1, day_bitmasks)])


def test_enrichment_deduplicates_events_regardless_of_lateness(
    feed, store, table, run_with_crash
):
    old_event = (1, 1, 1.0, NOON)
    new_event = (2, 2, 2.0, A_YEAR_LATER)
    null_time_event = (3, None, None, None)
    run_with_crash(
        lambda: users.enrich_events(feed, store, table),
        USER_EVENTS.schema,
        [old_event, new_event],
        [old_event, null_time_event],
    )
    assert_rows_equal(
        table.read(),
        [
            (*old_event, None, "trial"),
            (*new_event, None, None),
            (*null_time_event, None, None),
        ],
    )


def test_hourly_spend_counts_each_event_once(feed, store, table, run_with_crash):
    run_with_crash(
        lambda: users.aggregate_hourly_spend(feed, store, table),
        USER_EVENTS.schema,
        [(1, 1, 1.5, NOON), (2, None, None, A_YEAR_LATER)],
        [(1, 1, 1.5, NOON), (3, 1, -0.25, at("2023-01-01 12:59:59"))],
    )
    assert_rows_equal(
        table.read(), [(NOON, "trial", 2, 1.25), (A_YEAR_LATER, None, 1, None)]
    )


def test_stale_write_does_not_overwrite_newer_value(feed, store, run_with_crash):
    run_with_crash(
        lambda: users.apply_writes(feed, store),
        HASH_WRITES.schema,
        [(1, A_YEAR_LATER, "user:1", "country", "new")],
        [(2, NOON, "user:1", "country", "old"), (3, NOON, "user:1", "segment", None)],
    )
    assert_rows_equal(
        store.dump(), [("user:1", "country", "new"), ("user:1", "segment", "trial")]
    )


def test_lost_checkpoint_does_not_duplicate_rows(spark, feed, table, tmp_path):
    write_parquet(
        Path(feed.inbox, "first.parquet"), [(b"A", DAY, -900, 0)], WEATHER.schema
    )
    weather.append_cold_rows(feed, table).awaitTermination()
    feed_with_new_checkpoint = dataclasses.replace(
        feed, checkpoint=str(tmp_path / "another")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        weather.append_cold_rows(feed_with_new_checkpoint, table).awaitTermination()
    assert table.read().count() == 1
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_single_month_batch_does_not_rewrite_files_of_other_months(
    feed, table, as_if_large
):
    def ingest_batch(name, months, first_id):
        station_days = [
            (b"S%d" % n, day(f"2022-{month:02}-05"))
            for month in months
            for n in range(30)
        ]
        reports = [
            (first_id + n, NOON, *key, 0, first_id)
            for n, key in enumerate(station_days)
        ]
        write_parquet(Path(feed.inbox, f"{name}.parquet"), reports, LATE_REPORTS.schema)
        weather.count_monthly_rain(feed, table).awaitTermination()
        return table.files(table.snapshot())

    files_before = ingest_batch("year", range(1, 13), 0)
    files_after = ingest_batch("may", [5], 1000)
    assert len(files_before) == 8 and len(files_before - files_after) <= 2
    assert_rows_equal(table.read().groupBy("rain_days").count(), [(0, 330), (1, 30)])
