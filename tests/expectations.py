"""Brute-force and error-bound checks for queries that have no exact SQL reference.

Each check is named after its query and takes the query result and the data directory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from rimelake.plans.fragments import (
    COLD_CTE,
    DATED_CTE,
    STATION_DAYS_CTE,
    DISTANCES_CTE,
    LOOKUPS_CTE,
)
from rimelake.plans.temperature import STATION_TEMPERATURE_TREND_SQL
from tests.support import assert_rows_equal, collect_sorted_rows, sql

TEXT_ROWS = (
    "SELECT decode(station_id) AS station_id, date, tempAvg, precipitation FROM weather"
)


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(sql(data_dir, statement))


def assert_columns(result: DataFrame, expected: str) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes) == expected


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def reference_sigma_clip(values: list[int], sigmas: int = 3) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [
            value for value in remaining if (value - mean) ** 2 <= sigmas**2 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(values) - len(remaining),
                iterations,
                min(remaining),
                max(remaining),
                float(mean),
            )
        remaining, iterations = inliers, iterations + 1


def profile_weather_dataset(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "ordinal int, column_name string, data_type string, nullable boolean, column_count int,"
        " row_count bigint, min_date date, max_date date, example_value string",
    )
    [totals] = fetch_rows(
        data_dir, "SELECT count(*), min(date), max(date) FROM weather"
    )
    expected_types = {
        "station_id": "binary",
        "date": "date",
        "tempAvg": "int",
        "precipitation": "int",
    }
    assert_rows_equal(
        result.drop("example_value"),
        [
            (ordinal, *column, True, 4, *totals)
            for ordinal, column in enumerate(expected_types.items())
        ],
    )
    string_rows = fetch_rows(data_dir, f"SELECT COLUMNS(*)::VARCHAR FROM ({TEXT_ROWS})")
    assert tuple(row[-1] for row in collect_sorted_rows(result)) in (
        string_rows or [(None,) * 4]
    )


def version_history(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "version int, operation string, row_count bigint, temp_sum bigint, is_current boolean,"
        " snapshot_id bigint, parent_id bigint, made_current_at timestamp",
    )
    [(row_count, temp_sum, match_count)] = fetch_rows(
        data_dir,
        f"""WITH {COLD_CTE} SELECT count(*), coalesce(sum(tempAvg), 0)::BIGINT,
            count(*) FILTER (station_id = 'AYM00089606' AND date = '1997-07-27') FROM cold""",
    )
    run_versions = [("replace", row_count, temp_sum)] + [
        ("update", row_count, temp_sum + 10 * match_count)
    ] * bool(match_count)
    history = collect_sorted_rows(result)
    assert [row[:4] for row in history] == [
        (n, *state) for n, state in enumerate(run_versions * 2)
    ]
    current_flags, snapshot_ids, parent_ids, timestamps = zip(
        *(row[4:] for row in history)
    )
    assert current_flags == (False,) * (len(history) - 1) + (True,)
    assert len(set(snapshot_ids) - {None}) == len(snapshot_ids) and parent_ids == (
        None,
        *snapshot_ids[:-1],
    )
    assert list(timestamps) == sorted(timestamps)


def approx_weather_profile(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result, "year int, n_rows bigint, n_stations bigint, n_station_days bigint"
    )
    exact_rows = fetch_rows(
        data_dir,
        f"""WITH {DATED_CTE} SELECT year(date), count(*), count(DISTINCT station_id),
            count(DISTINCT (station_id, date))
            FROM dated GROUP BY ROLLUP (1) HAVING count(*) > 0""",
    )
    for actual, expected in zip(collect_sorted_rows(result), exact_rows, strict=True):
        assert actual[:2] == expected[:2] and all(
            map(is_near, actual[2:], expected[2:])
        )


def approx_active_users(result: DataFrame, data_dir: str) -> None:
    assert_columns(result, "day date, segment string, users_1d bigint, users_7d bigint")
    exact_rows = fetch_rows(
        data_dir,
        f"""WITH {LOOKUPS_CTE},
        active AS (SELECT DISTINCT event_time::DATE AS day, segment, user_id FROM enriched
                   WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
        SELECT day, segment, count(*), (
            SELECT count(DISTINCT user_id) FROM active b
            WHERE b.segment IS NOT DISTINCT FROM a.segment AND a.day - b.day BETWEEN 0 AND 6)
        FROM active a GROUP BY day, segment""",
    )
    for actual, expected in zip(collect_sorted_rows(result), exact_rows, strict=True):
        assert actual[:2] == expected[:2] and all(
            map(is_near, actual[2:], expected[2:])
        )


def approx_cold_thresholds(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result, "station_id string, n_readings bigint, p01 int, p50 int, p99 int"
    )
    stations = fetch_rows(
        data_dir,
        f"""SELECT station_id, list(tempAvg) FROM ({TEXT_ROWS})
            WHERE station_id IS NOT NULL AND tempAvg IS NOT NULL GROUP BY ALL""",
    )
    for (station, n, *quantiles), (expected_station, readings) in zip(
        collect_sorted_rows(result), stations, strict=True
    ):
        assert (station, n) == (
            expected_station,
            len(readings),
        ) and quantiles == sorted(quantiles)
        for q, value in zip((0.01, 0.5, 0.99), quantiles):
            assert value in readings
            assert sum(reading < value for reading in readings) <= (q + 0.002) * n + 1
            assert sum(reading <= value for reading in readings) >= (q - 0.002) * n - 1


def approx_hot_keys(result: DataFrame, data_dir: str) -> None:
    assert_columns(result, "key string, lookups bigint, total_lookups bigint")
    counts_sql = "SELECT 'user:' || user_id, count(*) FROM user_events WHERE user_id NOTNULL GROUP BY 1"
    exact_counts = dict(fetch_rows(data_dir, counts_sql))
    total = sum(exact_counts.values())
    actual_rows = collect_sorted_rows(result)
    keys = [row[0] for row in actual_rows]
    assert len(set(keys)) == len(keys)
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(keys)
    for key, lookups, total_lookups in actual_rows:
        assert total_lookups == total and exact_counts[key] >= 0.001 * total
        assert abs(lookups - exact_counts[key]) <= 0.001 * total


def sample_station_rows(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "station_id string, date date, tempAvg int, precipitation int, station_rows bigint",
    )
    source = fetch_rows(data_dir, f"{TEXT_ROWS} WHERE station_id NOTNULL")
    sample = collect_sorted_rows(result)
    row_counts = Counter(row[0] for row in source)
    assert Counter(row[:4] for row in sample) <= Counter(source)
    assert Counter(row[0] for row in sample) == {
        s: min(n, 100) for s, n in row_counts.items()
    }
    assert all(row[4] == row_counts[row[0]] for row in sample)

    medians_sql = (
        f"SELECT station_id, quantile_disc(date, 0.5) FROM ({TEXT_ROWS}) GROUP BY ALL"
    )
    median_dates = dict(fetch_rows(data_dir, medians_sql))
    for predicate in (
        lambda row: row[1] and row[1] < median_dates[row[0]],
        lambda row: (row[3] or 0) > 0,
    ):
        mean = variance = 0.0
        for station, n_matches in Counter(
            row[0] for row in source if predicate(row)
        ).items():
            n, sample_size = row_counts[station], min(row_counts[station], 100)
            mean += sample_size * n_matches / n
            variance += (
                sample_size
                * n_matches
                / n
                * (1 - n_matches / n)
                * (n - sample_size)
                / max(n - 1, 1)
            )
        assert (
            abs(sum(bool(predicate(row)) for row in sample) - mean)
            <= 5 * variance**0.5 + 1e-6
        )


def clip_temperature_outliers(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "station_id string, month int, kept bigint, dropped bigint, rounds int,"
        " min_temp int, max_temp int, mean_temp double",
    )
    groups = fetch_rows(
        data_dir,
        f"""WITH {DATED_CTE} SELECT station_id, month(date), list(tempAvg) FROM dated
            WHERE tempAvg IS NOT NULL GROUP BY ALL""",
    )
    assert_rows_equal(
        result, [(*key, *reference_sigma_clip(values)) for *key, values in groups]
    )


def rain_systems(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "start_date date, first_station string, end_date date, n_stations bigint,"
        " rain_days bigint, precipitation_sum bigint",
    )
    neighbours = defaultdict(list)
    for station, neighbour, _ in fetch_rows(
        data_dir, f"WITH {DISTANCES_CTE} FROM distances WHERE #3 <= 50000"
    ):
        neighbours[station].append(neighbour)
    rain_days_sql = f"""WITH {STATION_DAYS_CTE}, {DISTANCES_CTE} SELECT date, station_id, rain
                FROM station_days JOIN located USING (station_id) WHERE rain > 0"""
    unvisited = {
        (row[0].toordinal(), row[1]): row for row in fetch_rows(data_dir, rain_days_sql)
    }
    systems = []
    while unvisited:
        component = [unvisited.popitem()[1]]
        for date, station, _ in component:
            for neighbour in (station, *neighbours[station]):
                adjacent_keys = (
                    (date.toordinal() + offset, neighbour) for offset in (-1, 0, 1)
                )
                component += [
                    unvisited.pop(key) for key in adjacent_keys if key in unvisited
                ]
        dates, stations, amounts = zip(*component)
        start = min(component)[:2]
        systems.append(
            (*start, max(dates), len(set(stations)), len(dates), sum(amounts))
        )
    assert_rows_equal(result, systems)


def assert_clear_shifts_detected(stations: set[str], data_dir: str) -> None:
    """Assert that at least 85% of the stations with a clear level shift were detected.

    A shift is clear if the first and last sixths of a station's series differ by at least
    1.5 degrees relative to its neighbours.
    """
    shifted = fetch_rows(
        data_dir,
        f"""WITH {STATION_DAYS_CTE}, {DISTANCES_CTE},
        differences AS (
            SELECT a.station_id, neighbour_id, a.temp - b.temp AS excess,
                   ntile(6) OVER (PARTITION BY a.station_id, neighbour_id ORDER BY a.date) AS part
            FROM station_days a
            JOIN distances n ON n.station_id = a.station_id AND distance_m < 100000
            JOIN station_days b ON b.station_id = neighbour_id AND b.date = a.date
            WHERE excess IS NOT NULL),
        pairs AS (
            SELECT station_id,
                   median(excess) FILTER (part = 6) - median(excess) FILTER (part = 1) AS shift
            FROM differences GROUP BY station_id, neighbour_id HAVING count(*) >= 360)
        SELECT station_id FROM pairs GROUP BY station_id
        HAVING count(*) >= 3 AND abs(median(shift)) >= 15""",
    )
    assert sum(station in stations for (station,) in shifted) >= 0.85 * len(shifted)


def detect_station_breaks(result: DataFrame, data_dir: str) -> None:
    """Check recall on clear shifts and confirm each break by pairwise neighbour comparison."""
    assert_columns(
        result,
        "station_id string, break_date date, shift double, score double,"
        " start_date date, end_date date, delta bigint",
    )
    differences = sql(
        data_dir,
        f"""WITH {STATION_DAYS_CTE}, {DISTANCES_CTE}
        SELECT a.station_id, neighbour_id, a.date, a.temp - b.temp AS excess
        FROM station_days a JOIN distances n ON n.station_id = a.station_id AND distance_m < 100000
        JOIN station_days b ON b.station_id = neighbour_id AND b.date = a.date""",
    ).to_pandas()
    breaks = collect_sorted_rows(result)
    assert_clear_shifts_detected({row[0] for row in breaks}, data_dir)
    for station, break_date, shift, _, start_date, end_date, _ in breaks:
        assert start_date <= end_date and (break_date - end_date).days == 1
        station_diffs = differences[
            (differences.station_id == station) & (differences.date >= start_date)
        ]
        medians = (
            station_diffs.groupby(["neighbour_id", station_diffs.date >= break_date])
            .excess.median()
            .unstack()
        )
        assert (medians[True] - medians[False]).median() / shift > 0.5


def homogenised_temperature_trend(result: DataFrame, data_dir: str) -> None:
    """Check that removing level shifts, which cause spurious trends, flattens trends overall."""
    assert_columns(
        result,
        "station_id string, breaks bigint, n_months int,"
        " observed_trend double, homogenised_trend double",
    )
    trends = {
        row[0]: row[-1] for row in fetch_rows(data_dir, STATION_TEMPERATURE_TREND_SQL)
    }
    stations = collect_sorted_rows(result)
    assert_clear_shifts_detected({row[0] for row in stations}, data_dir)
    for station, n_breaks, n_months, observed, homogenised in stations:
        assert n_breaks >= 1 and (station in trends) == (n_months >= 24) == (
            homogenised is not None
        )
        assert math.isclose(observed or 0, trends.get(station, 0), abs_tol=1e-6)
    if len(fitted := [row for row in stations if row[0] in trends]) >= 3:
        assert sum(abs(row[4]) for row in fitted) < sum(abs(row[3]) for row in fitted)


def rain_tomorrow_model(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result, "station_id string, date date, wet boolean, probability double"
    )
    examples = fetch_rows(
        data_dir,
        f"""WITH {STATION_DAYS_CTE} SELECT a.station_id, a.date, a.rain > 0
        FROM station_days a
        JOIN station_days b ON b.station_id = a.station_id AND b.date = a.date - 1
        WHERE a.rain IS NOT NULL AND b.rain IS NOT NULL""",
    )
    train_labels = [row[2] for row in examples if row[1].year < 2018]
    scored = collect_sorted_rows(result)
    assert [row[:3] for row in scored] == [
        row for row in examples if row[1].year >= 2018
    ]
    assert all(0 <= row[3] <= 1 for row in scored)
    if min(len(train_labels), len(scored)) >= 1000:
        labels, probabilities = np.array([row[2:] for row in scored], float).T
        assert np.mean((probabilities - labels) ** 2) <= 0.93 * np.mean(
            (np.mean(train_labels) - labels) ** 2
        )


def temperature_fill_model(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result, "station_id string, date date, observed double, estimate double"
    )
    expected_rows = fetch_rows(
        data_dir,
        f"""WITH {STATION_DAYS_CTE},
        marked AS (SELECT *, if(day(date) <> 15, temp, NULL) AS known FROM station_days)
        SELECT station_id, date, temp,
               coalesce(avg(known) OVER (PARTITION BY station_id, month(date)),
                        avg(known) OVER (PARTITION BY station_id))
        FROM marked QUALIFY count(known) OVER (PARTITION BY station_id) >= 30 AND known IS NULL""",
    )
    assert_rows_equal(result.drop("estimate"), [row[:3] for row in expected_rows])
    estimates = [row[3] for row in collect_sorted_rows(result)]
    assert all(map(math.isfinite, estimates))
    holdout = [
        (*row[2:], prediction)
        for row, prediction in zip(expected_rows, estimates)
        if row[2] is not None
    ]
    if len(holdout) >= 1000:
        observed, baseline, estimate = np.array(holdout).T
        assert (
            np.abs(estimate - observed).mean()
            <= 0.8 * np.abs(baseline - observed).mean()
        )


def station_climate_clusters(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "station_id string, mean_temp double, temp_spread double, rain_share double, cluster int",
    )
    features_sql = f"""WITH {STATION_DAYS_CTE} SELECT station_id, avg(temp), stddev_pop(temp), avg((rain > 0)::INT)
                   FROM station_days GROUP BY ALL HAVING least(count(temp), count(rain)) >= 180"""
    assert_rows_equal(result.drop("cluster"), fetch_rows(data_dir, features_sql))
    if not (stations := collect_sorted_rows(result)):
        return
    points, labels = np.array([row[1:4] for row in stations]), np.array(
        [r[4] for r in stations]
    )
    assert set(labels) <= {0, 1, 2, 3}
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in cluster_ids]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(1)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()


def predict_user_segment(result: DataFrame, data_dir: str) -> None:
    assert_columns(
        result,
        "user_id bigint, known_segment string, held_out boolean, predicted_segment string",
    )
    segments = ("trial", "standard", "premium", "business")
    users_sql = f"""WITH {LOOKUPS_CTE}
        SELECT DISTINCT user_id, if(segment IN {segments}, segment, NULL), user_id % 5 = 0
        FROM enriched WHERE user_id IS NOT NULL AND isfinite(amount)"""
    predictions = collect_sorted_rows(result)
    assert [row[:3] for row in predictions] == fetch_rows(data_dir, users_sql)
    assert all(row[3] in segments for row in predictions)
    holdout = [
        (label, prediction)
        for _, label, held_out, prediction in predictions
        if held_out and label
    ]
    if len(holdout) >= 200:
        majority_count = Counter(label for label, _ in holdout).most_common(1)[0][1]
        assert sum(
            label == prediction for label, prediction in holdout
        ) >= majority_count + 0.1 * len(holdout)
