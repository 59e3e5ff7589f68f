"""Curation shuffles the archive only once and preserves duplicate rows in the quarantine."""

from rimelake.plans.landing import curate_daily_archive
from rimelake.session import settings
from rimelake.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, at, day, measure_row_metrics, write_lake

START = "2020-01-01"
STATIONS = [(f"S{n}", None, None, None, None, None) for n in range(20)]


def test_shuffles_archive_once_when_updates_exceed_broadcast_threshold(spark, tmp_path):
    weather = [
        (row[0].encode(), day(START, n), n, 0) for row in STATIONS for n in range(500)
    ]
    lake = write_lake(
        tmp_path / "lake",
        weather=weather,
        stations=STATIONS,
        late_reports=[
            (n, at("2023-01-01 12:00"), b"S1", day(START, n), n, 0) for n in range(400)
        ],
        corrections=[(n, 1, "S2", day(START, n), -n, None) for n in range(400)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        metrics = measure_row_metrics(
            spark, tmp_path, lambda: curate_daily_archive(spark, lake)
        )
    # Allow up to four separate shuffles for each of the 800 late reports and corrections.
    assert metrics["shuffled"] <= len(weather) + 4 * 800


def test_quarantines_all_duplicates_of_invalid_row(spark, tmp_path):
    date = day(START)
    quarantine_path = str(tmp_path / "quarantine")
    weather = [(b"S1", date, 700, 1)] * 9000 + [
        (b"S1", date, 701, None),
        (b"S1", date, 5, 2),
    ]
    lake = write_lake(tmp_path / "lake", weather=weather, stations=STATIONS)
    daily_df = curate_daily_archive(spark, lake, quarantine=quarantine_path)
    assert_rows_equal(daily_df, [("S1", date, 1, 5.0, 2, None, 0)])
    assert_rows_equal(
        VersionedTable(spark, quarantine_path).read(),
        [("S1", *row[1:], None, "bad_temperature", 0) for row in weather[:-1]],
    )
