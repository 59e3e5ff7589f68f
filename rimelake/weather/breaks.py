"""Detect breaks: persistent temperature shifts, e.g. after a relocation or instrument change.

Weather variability masks a shift in the station's own series, but nearby stations share the same
weather, so a break appears as a step in the daily difference between a station and a neighbour. The
step is attributed to the station if most of its neighbours show it. Detection is then repeated with
known steps removed from the neighbours' series. Finally, each step is dated from daily readings.

Differences are computed within blocks of nearby stations, so pairwise series are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    get,
    lag,
    lit,
    month,
    regr_sxx,
    regr_sxy,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from rimelake.functions.numbers import checked_add, snap_to_zero
from rimelake.operators.joins import lookup_join
from rimelake.operators.proximity import locate_points, find_neighbours_within
from rimelake.operators.sizing import materialize_if_large, limit_task_size
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.scratch import materialize, release
from rimelake.weather.blocks import (
    Block,
    Station,
    to_unix_days,
    assign_blocks,
    map_blocks,
    pack_month_arrays,
)
from rimelake.weather.climate import MIN_MONTHS_FOR_TREND
from rimelake.weather.daily import (
    MIN_DAYS_PER_MONTH,
    STATION_MONTH,
    explode_days,
    build_temperature_arrays,
)
from rimelake.weather.steps import StepDetectionConfig, find_steps

pickle_module_by_value(__name__)

# Months are counted from 1970. The date is null if no supporting neighbour has data near the step.
STEP_SCHEMA = (
    "station_id string, first_after int, shift double, score double, break_date date"
)
LEVEL_MONTHS = 3
# Votes are summed in fixed point, so that ties compare exactly equal.
VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class BreakRules(StepDetectionConfig):
    """Step detection settings, plus the neighbour search radius and number of detection passes."""

    radius_m: int = 100_000
    comparisons: int = 2


def detect_breaks(
    observations: DataFrame, stations: DataFrame, rules: BreakRules = BreakRules()
) -> DataFrame:
    """Return one row per break with its ``break_date``, ``shift``, ``score`` and correction.

    Adding ``delta`` to the station's temperatures from ``start_date`` to ``end_date``, the period
    preceding the break, aligns them with the station's latest level.

    Every day that a station shares with a neighbour is used, however noisy or sparse its record. A
    break is undetectable only if fewer than ``min_neighbours`` reported on both sides of it.
    """
    return _detect_breaks_from_arrays(
        _materialize_month_arrays(observations), stations, rules
    )


def homogenise(observations: DataFrame, breaks: DataFrame) -> DataFrame:
    """Return all observations, adding each break's ``delta`` to the temperatures in its period."""
    joined = lookup_join(
        observations, _collect_correction_periods(breaks), ["station_id"]
    )
    return joined.withColumn("tempAvg", checked_add("tempAvg", _delta_for_date())).drop(
        "stretches"
    )


def trends_without_breaks(
    observations: DataFrame, stations: DataFrame, rules: BreakRules = BreakRules()
) -> DataFrame:
    """Return the observed and homogenised trend per decade for every station with ``breaks``.

    Trends are fitted as in ``fit_temperature_trends``, and are null if ``n_months`` is too low.
    """
    month_arrays = _materialize_month_arrays(observations)
    periods = materialize(
        _collect_correction_periods(
            _detect_breaks_from_arrays(month_arrays, stations, rules)
        ),
        "stretches",
    )
    series = {"observed": col("temp"), "homogenised": col("temp") + _delta_for_date()}
    monthly_means = (
        explode_days(month_arrays.join(periods, "station_id"), "temp")
        .groupBy(*STATION_MONTH, size("stretches").cast("bigint").alias("breaks"))
        .agg(
            count("*").alias("days"),
            *(avg(series[name]).alias(name) for name in series),
        )
    )
    year = when(col("days") >= MIN_DAYS_PER_MONTH, F.year("month_start"))
    regression_sums = monthly_means.groupBy(
        "station_id", "breaks", month("month_start")
    ).agg(
        count(year).alias("months"),
        regr_sxx("observed", year).alias("squares"),
        *(regr_sxy(name, year).alias(name) for name in series),
    )

    def trend_expr(name: str) -> Column:
        per_decade = snap_to_zero(10 * try_divide(F.sum(name), F.sum("squares")))
        return when(F.sum("months") >= MIN_MONTHS_FOR_TREND, per_decade).alias(
            f"{name}_trend"
        )

    n_months = F.sum("months").cast("int").alias("n_months")
    trends = regression_sums.groupBy("station_id", "breaks").agg(
        n_months, *map(trend_expr, series)
    )
    return materialize_if_large(trends, "trends")


def _materialize_month_arrays(observations: DataFrame) -> DataFrame:
    with limit_task_size(observations):
        month_arrays = build_temperature_arrays(
            observations, F.min("date").alias("first_date")
        )
        return materialize(month_arrays, "sheets")


def _detect_breaks_from_arrays(
    month_arrays: DataFrame, stations: DataFrame, rules: BreakRules
) -> DataFrame:
    if rules.comparisons < 1:
        raise ValueError("at least one comparison is needed")

    def find_pairs(locations: DataFrame) -> DataFrame:
        return find_neighbours_within(
            locations, "station_id", rules.radius_m, keep=["block", "seat"]
        )

    with limit_task_size(month_arrays):
        membership = assign_blocks(locate_points(stations, "station_id"), find_pairs)
        packed = materialize(pack_month_arrays(membership, month_arrays), "parcels")
        steps, scratch_dfs = create_dataframe(
            month_arrays.sparkSession, [], STEP_SCHEMA
        ), [membership, packed]
        for _ in range(rules.comparisons):
            scratch_dfs.append(
                steps := materialize(
                    _detect_steps(membership, packed, steps, rules), "steps"
                )
            )
    release(*scratch_dfs[:-1])
    return _build_corrections(steps.dropna(subset=["break_date"]), month_arrays)


def _detect_steps(
    membership: DataFrame, packed: DataFrame, known_steps: DataFrame, rules: BreakRules
) -> DataFrame:
    """Re-detect each station's steps after removing ``known_steps`` from its neighbours' series."""
    shifts = sort_array(collect_list(struct("first_after", "shift"))).alias("known")
    membership = membership.join(
        known_steps.groupBy("station_id").agg(shifts), "station_id", "left"
    )
    return map_blocks(
        membership, packed, partial(_detect_block_steps, rules=rules), STEP_SCHEMA
    )


def _detect_block_steps(block: Block, rules: BreakRules) -> Iterator[tuple]:
    known_steps = block.roster["known"].to_pylist()
    for station in block.stations():
        yield from _detect_station_steps(block, station, known_steps, rules)


def _detect_station_steps(
    block: Block,
    station: Station,
    known_steps: list[list[dict] | None],
    rules: BreakRules,
) -> Iterator[tuple]:
    """Yield a ``STEP_SCHEMA`` row for each step detected at one station."""
    diffs, days = _monthly_difference_series(block, station)
    valid_rows = np.flatnonzero(days.any(axis=1))
    valid_cols = np.flatnonzero(days.any(axis=0))
    if not len(valid_rows):
        return
    diffs, days = (
        diffs[np.ix_(valid_rows, valid_cols)],
        days[np.ix_(valid_rows, valid_cols)],
    )
    station_months = station.months.astype(np.int64)
    months = station_months[valid_cols]
    known_shifts = np.zeros_like(diffs)
    for row, neighbour in enumerate(station.neighbours[valid_rows]):
        steps = known_steps[neighbour] or []
        known_shifts[row] = sum(
            step["shift"] * (months >= step["first_after"]) for step in steps
        )

    def estimate_midpoint(row: int, split: int) -> float:
        before, after = np.split(
            diffs[row, days[row] > 0], [np.count_nonzero(days[row, :split])]
        )
        return np.mean(
            [np.median(before[-LEVEL_MONTHS:]), np.median(after[:LEVEL_MONTHS])]
        )

    for split, shift, score, supporting_rows in find_steps(
        months, diffs + known_shifts, days, rules
    ):
        in_window = (station_months >= months[split - 1] - 1) & (
            station_months <= months[split] + 1
        )
        neighbour_temps = block.temps[
            station.near_rows[np.ix_(valid_rows[supporting_rows], in_window)]
        ]
        midpoints = np.array(
            [estimate_midpoint(row, split) for row in supporting_rows]
        )[:, None, None]
        # A day's vote is -0.5 at the old level and +0.5 at the new level.
        votes = (station.temps[in_window] - neighbour_temps - midpoints) / shift
        date = _estimate_break_day(station.months[in_window], np.clip(votes, -1, 1))
        yield station.number, int(months[split]), shift, score, date


def _monthly_difference_series(
    block: Block, station: Station
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median daily difference and the number of shared days, by neighbour and month.

    Differences are station minus neighbour. The median is robust, so no outlier filter is needed.
    """
    cells = np.nonzero(station.near_rows >= 0)
    daily_diffs = station.temps[cells[1]]
    daily_diffs -= block.temps[station.near_rows[cells]]
    daily_diffs.sort(axis=1)
    counts = np.count_nonzero(~np.isnan(daily_diffs), axis=1)
    low, high = daily_diffs[
        np.arange(len(daily_diffs)), [(counts - 1) // 2, counts // 2]
    ]
    medians, days = np.zeros((2, *station.near_rows.shape))
    medians[cells], days[cells] = np.where(counts > 0, (low + high) / 2, 0), counts
    return medians, days


def _estimate_break_day(months: np.ndarray, votes: np.ndarray) -> int | None:
    """Return the day that maximizes the suffix sum of votes, taking the latest on ties.

    ``votes`` is indexed by supporting neighbour, month and day offset.
    """
    rows, day_offsets = np.nonzero(~np.isnan(votes).all(axis=0))
    if not len(rows):
        return None
    scaled_votes = np.sign(votes) * np.floor(
        np.round(np.abs(votes) * VOTE_SCALE, 9) + 0.5
    )
    suffix_sums = np.cumsum(np.nansum(scaled_votes, axis=0)[rows, day_offsets][::-1])
    return int(to_unix_days(months[rows], day_offsets)[::-1][suffix_sums.argmax()])


def _build_corrections(breaks: DataFrame, month_arrays: DataFrame) -> DataFrame:
    first_dates = month_arrays.groupBy("station_id").agg(
        F.min("first_date").alias("first")
    )
    station_window = Window.partitionBy("station_id").orderBy(
        "break_date", "first_after"
    )
    suffix_window = station_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return breaks.join(first_dates, "station_id").select(
        "station_id",
        "break_date",
        F.round("shift", 1).alias("shift"),
        F.round("score", 1).alias("score"),
        coalesce(lag("break_date").over(station_window), "first").alias("start_date"),
        date_sub("break_date", 1).alias("end_date"),
        F.round(F.sum("shift").over(suffix_window)).cast("bigint").alias("delta"),
    )


def _collect_correction_periods(breaks: DataFrame) -> DataFrame:
    period = struct("start_date", "end_date", "delta")
    return breaks.groupBy("station_id").agg(collect_list(period).alias("stretches"))


def _delta_for_date() -> Column:
    date = col("date")
    matching = F.filter(
        "stretches", lambda p: date.between(p["start_date"], p["end_date"])
    )
    return coalesce(get(matching, 0)["delta"], lit(0))
