"""Test physical plans for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from rimelake.plans import neighbours, profiling, rain, temperature, users, versions
from rimelake.sources.lake import WEATHER
from tests.support import (
    assert_rows_equal,
    day,
    get_physical_plan,
    measure_row_metrics,
    write_lake,
)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (rain.station_day_slice, ["EqualTo(station_id", "In(date"]),
        (temperature.extreme_cold, ["LessThanOrEqual(tempAvg,-820)"]),
        (temperature.extreme_cold_spells, ["LessThanOrEqual(tempAvg,-820)"]),
        (rain.rain_days_rollup, ["GreaterThanOrEqual(precipitation,0)"]),
        (
            users.kv_enrich_from_dump,
            ["EqualTo(field,country)", "StringStartsWith(key,user:)"],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_lake, query, pushed):
    filters = " ".join(
        re.findall("PushedFilters: .*", get_physical_plan(query(spark, small_lake)))
    )
    assert all(predicate in filters for predicate in pushed)


@pytest.mark.parametrize(
    ("query", "unread", "most_shuffles"),
    [
        (temperature.extreme_cold, "precipitation", 0),
        (temperature.monthly_temperature_anomalies, "precipitation", 2),
        (temperature.record_lows, "precipitation", 2),
        (temperature.approx_cold_thresholds, "date", 1),
        (rain.rain_days_by_station, "tempAvg", 2),
        (rain.longest_wet_and_dry_spells, "tempAvg", 2),
        (rain.wettest_four_days, "tempAvg", 2),
        (profiling.approx_weather_profile, "tempAvg", 2),
        (users.kv_enrich_from_dump, "event_time", 0),
    ],
)
def test_queries_prune_columns_and_limit_shuffles(
    spark, small_lake, query, unread, most_shuffles
):
    plan = get_physical_plan(query(spark, small_lake))
    assert not re.search(f"ReadSchema: .*{unread}", plan)
    assert count_shuffles(plan) <= most_shuffles and "Python" not in plan


@pytest.mark.parametrize(
    "query", [temperature.coldest_days_by_year, users.top_users_by_segment]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_lake, query):
    assert re.search(
        r"row_number\(\), 10, Partial", get_physical_plan(query(spark, small_lake))
    )


@pytest.mark.parametrize(
    ("query", "most_reads", "most_shuffles"),
    [
        (versions.apply_correction_batches, 4.7, 1.3),
        (versions.merge_late_reports, 4.5, 1.4),
        (versions.delete_unregistered_stations, 5.1, 1.1),
        (profiling.sample_station_rows, 3.1, 1.2),
        (neighbours.homogenised_temperature_trend, 1.3, 1.0),
    ],
)
def test_archive_is_shuffled_once_without_broadcasts(
    spark, medium_lake, as_if_large, tmp_path, query, most_reads, most_shuffles
):
    """Limits are multiples of the archive's row count, including its load and the result read."""
    archive_row_count = WEATHER.read(spark, medium_lake).count()
    metrics = measure_row_metrics(spark, tmp_path, lambda: query(spark, medium_lake))
    assert 1 <= metrics["read"] / archive_row_count <= most_reads
    assert metrics["shuffled"] / archive_row_count <= most_shuffles


def test_dates_of_year_long_requests_are_not_broadcast(spark, tmp_path):
    dates = [str(day("2021-01-01", n)) for n in range(365)]
    requests = [(n, f"S{n}", dates) for n in range(600)]
    lake = write_lake(
        tmp_path, rain_requests=requests, weather=[(b"S1", day(dates[9]), 0, 3)]
    )
    result_df = rain.rain_days_for_requests(spark, lake)
    assert "LeftSemi" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df, [(n, "ok", int(n == 1), int(n == 1)) for n in range(600)]
    )
