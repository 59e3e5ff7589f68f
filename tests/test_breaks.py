"""Breaks injected into synthetic groups of six stations are detected, dated and corrected."""

import math
import random
from functools import partial

import pytest

from rimelake.operators import joins
from rimelake.session import settings
from rimelake.sources.lake import STATIONS, WEATHER
from rimelake.sources.scratch import materialize
from rimelake.weather import blocks
from rimelake.weather.breaks import (
    BreakRules,
    detect_breaks,
    homogenise,
    trends_without_breaks,
)
from rimelake.weather.climate import fit_temperature_trends
from tests.support import day, measure_row_metrics, collect_sorted_rows, write_lake

START, DAYS = "2010-01-01", 2200
GROUPS = ("clean", "noisy", "gappy", "double", "short", "mixed", "turnover", "trio")
# Maps each station to its breaks as (start day offset, temperature shift) pairs.
INJECTED_BREAKS = {
    "clean0": [(700, 25), (1510, -40)],
    "clean3": [(1100, 20)],
    "double0": [(1100, 40), (1400, 40)],
    "gappy0": [(1100, 40)],
    "noisy0": [(1100, 200)],
    "short0": [(250, 30)],
    # In a group of three, including a station in its own reference series would mask its shift.
    "trio0": [(900, 30)],
}


def has_reading(group, station_index, offset):
    match group:
        case "clean":
            return station_index < 5 or offset > 400
        case "gappy":
            return station_index > 0 or offset % 3 > 0
        case "short":
            return offset < 500
        case "turnover":
            return station_index == 2 or (
                offset <= 800 if station_index < 2 else offset >= 1400
            )
    return group != "trio" or station_index < 3


def generate_true_temperatures():
    """Generate break-free temperatures keyed by (station, day offset).

    Stations in a group share the same weather and warming trend, except that half of the
    "mixed" group has a different climate.
    """
    rng, truth = random.Random(0), {}
    for group in GROUPS:
        anomalies, monthly_noise = [0.0, 0.0], 0.0
        for offset in range(DAYS):
            anomalies = [0.7 * previous + rng.gauss(0, 25) for previous in anomalies]
            monthly_noise = (
                rng.gauss(0, 30) if day(START, offset).day == 1 else monthly_noise
            )
            for index in range(6):
                climate = group == "mixed" and index >= 3
                seasonal = (80 + 90 * climate) * math.sin(2 * math.pi * offset / 365.25)
                noise = rng.gauss(20 * index, 4) + monthly_noise * (
                    group == "noisy" and index == 0
                )
                if has_reading(group, index, offset):
                    reading = seasonal + anomalies[climate] + offset / 100 + noise
                    truth[f"{group}{index}", offset] = round(reading)
    return truth


def get_injected_shift(station, offset):
    return sum(
        shift for start, shift in INJECTED_BREAKS.get(station, []) if start <= offset
    )


def make_station_network(spark, directory, temperatures):
    latitudes = [
        (f"{g}{n}", 5.0 * i + n / 50) for i, g in enumerate(GROUPS) for n in range(6)
    ]
    lake = write_lake(
        directory,
        weather=[
            (s.encode(), day(START, n), temp, None)
            for (s, n), temp in temperatures.items()
        ],
        stations=[
            (station, None, None, latitude, 8.0, None)
            for station, latitude in latitudes
        ],
    )
    return WEATHER.read(spark, lake), STATIONS.read(spark, lake)


@pytest.fixture(scope="module")
def truth():
    return generate_true_temperatures()


@pytest.fixture(scope="module")
def shifted(spark, tmp_path_factory, truth):
    readings = {key: value + get_injected_shift(*key) for key, value in truth.items()}
    return make_station_network(spark, tmp_path_factory.mktemp("shifted"), readings)


def test_detects_and_corrects_exactly_the_injected_breaks(shifted, truth):
    breaks_df = materialize(detect_breaks(*shifted), "breaks")
    expected = [
        (station, *step)
        for station, steps in sorted(INJECTED_BREAKS.items())
        for step in steps
    ]
    for actual, (station, start, shift) in zip(
        collect_sorted_rows(breaks_df), expected, strict=True
    ):
        assert actual[0] == station and abs((actual[1] - day(START, start)).days) <= 2
        assert actual[2] == pytest.approx(shift, abs=3, rel=0.1 * (station == "noisy0"))

    homogenised_df = homogenise(shifted[0], breaks_df)
    assert homogenised_df.dtypes == shifted[0].dtypes
    errors = [
        value
        - truth[name.decode(), (date - day(START)).days]
        - get_injected_shift(name.decode(), DAYS)
        for name, date, value, _ in collect_sorted_rows(homogenised_df)
        if name != b"noisy0"
    ]
    assert (
        len(errors) == len(truth) - DAYS
        and sum(abs(error) > 3 for error in errors) <= 6
    )


def test_recovers_true_trend_for_every_station_with_breaks(
    spark, tmp_path, shifted, truth
):
    unshifted_df, _ = make_station_network(spark, tmp_path, truth)
    true_trends = {
        row[0]: row[-1]
        for row in collect_sorted_rows(fit_temperature_trends(unshifted_df))
    }
    actual = {
        station: rest
        for station, *rest in collect_sorted_rows(trends_without_breaks(*shifted))
    }
    assert actual.keys() == INJECTED_BREAKS.keys()
    assert actual.pop("short0") == [1, 16, None, None]
    for station, (break_count, _, observed, homogenised) in actual.items():
        assert break_count == len(INJECTED_BREAKS[station])
        assert (
            abs(homogenised - true_trends[station])
            < abs(observed - true_trends[station]) / 5
        )


def test_detects_break_when_nearest_stations_have_no_overlapping_readings(
    spark, tmp_path, truth
):
    active = {"clean3": 0.0, "clean1": 0.5, "clean2": 0.89}
    idle = {f"idle{n}": (n + 1) / 1000 for n in range(14)}
    # Same shift, but with only one neighbour to confirm it: the other is just outside the radius.
    distant = {"CLEAN3": 20.0, "CLEAN1": 20.5, "CLEAN2": 20.91}
    weather = [
        (
            name.encode(),
            day(START, n),
            truth[name.lower(), n] + get_injected_shift(name.lower(), n),
            None,
        )
        for name in active | distant
        for n in range(DAYS)
    ]
    for index, name in enumerate(idle):
        start, temp = (-400, 50) if index % 2 else (1000, None)
        weather += [(name.encode(), day(START, start + n), temp, 0) for n in range(200)]
    latitudes = active | idle | distant
    stations = [
        (name, None, None, latitude, 8.0, None) for name, latitude in latitudes.items()
    ]
    lake = write_lake(tmp_path, weather=weather, stations=stations)
    breaks = collect_sorted_rows(
        detect_breaks(WEATHER.read(spark, lake), STATIONS.read(spark, lake))
    )
    assert [row[0] for row in breaks] == ["clean3"]
    assert abs((breaks[0][1] - day(START, 1100)).days) <= 2
    assert breaks[0][2] == pytest.approx(20, abs=3)


def measure_shuffles_per_station_month(spark, directory, truth, operator):
    """Return the rows shuffled per station-month for 24 stations that all neighbour each other."""
    names = [f"dense{n}" for n in range(24)]
    months = 48
    weather = [
        (
            name.encode(),
            day(START, n),
            truth["clean0", n] + 40 * (name == names[0] and n >= 700),
            0,
        )
        for name in names
        for n in range(1461)
    ]
    stations = [(name, None, None, n / 100, 8.0, None) for n, name in enumerate(names)]
    lake = write_lake(directory / "lake", weather=weather, stations=stations)

    def run_query():
        tables = WEATHER.read(spark, lake), STATIONS.read(spark, lake)
        result_df = materialize(operator(*tables), "found")
        assert [row[0] for row in collect_sorted_rows(result_df)] == names[:1]
        return result_df

    return measure_row_metrics(spark, directory, run_query)["shuffled"] / (
        len(names) * months
    )


def test_trends_do_not_shuffle_station_months_per_neighbour(
    spark, tmp_path, truth, as_if_large
):
    assert (
        measure_shuffles_per_station_month(
            spark, tmp_path, truth, trends_without_breaks
        )
        < 10
    )


def test_detection_does_not_shuffle_station_months_per_neighbour(
    spark, tmp_path, truth, as_if_large
):
    assert (
        measure_shuffles_per_station_month(spark, tmp_path, truth, detect_breaks) < 10
    )


def test_breaks_are_unchanged_when_neighbours_span_blocks(shifted, monkeypatch):
    expected = collect_sorted_rows(detect_breaks(*shifted))
    monkeypatch.setattr(blocks, "BLOCK_STATIONS", 2)
    assert collect_sorted_rows(detect_breaks(*shifted)) == expected


def test_breaks_are_unchanged_when_station_spans_arrow_batches(spark, shifted):
    expected = collect_sorted_rows(detect_breaks(*shifted))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(detect_breaks(*shifted)) == expected


@pytest.fixture
def unsalted(as_if_large, monkeypatch):
    """Disable hot key sampling.

    With so few stations, sampling flags cells as hot by chance, which would distort the row counts.
    """
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.0)


def test_extra_comparisons_do_not_reshuffle_station_months(
    spark, tmp_path, truth, unsalted
):
    detector = partial(detect_breaks, rules=BreakRules(comparisons=4))
    assert measure_shuffles_per_station_month(spark, tmp_path, truth, detector) < 3


def test_shuffled_rows_scale_linearly_with_station_count(spark, tmp_path, unsalted):
    def measure_shuffles_per_station(count):
        directory = tmp_path / str(count)
        stations = [
            (f"S{n}", None, None, n / count / 2, 8.0, None) for n in range(count)
        ]
        weather = [(station[0].encode(), day(START), 50, 0) for station in stations]
        lake = write_lake(directory / "lake", weather=weather, stations=stations)
        tables = WEATHER.read(spark, lake), STATIONS.read(spark, lake)
        return (
            measure_row_metrics(spark, directory, lambda: detect_breaks(*tables))[
                "shuffled"
            ]
            / count
        )

    assert measure_shuffles_per_station(400) < 1.1 * measure_shuffles_per_station(100)
