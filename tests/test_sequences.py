"""Test that sequence operators return the same results with and without chunking."""

import bisect
import itertools
import random

import pytest

from rimelake.operators.sequences import (
    CHUNK,
    ChunkBoundaries,
    as_of_join,
    build_validity_periods,
)
from tests.support import assert_rows_equal, collect_sorted_rows, make_partitioned_df

pytestmark = pytest.mark.usefixtures("as_if_large")

TIMES_BY_KEY = {
    "hot": range(6000),
    "warm": range(0, 6000, 4),
    "quiet": range(0, 6000, 900),
}


@pytest.mark.parametrize("changes_per_key", [3, 500])
def test_as_of_join_finds_latest_change_across_chunks(spark, tmp_path, changes_per_key):
    rng = random.Random(changes_per_key)
    events = [
        (key, 2 * time + 1) for key, times in TIMES_BY_KEY.items() for time in times
    ]
    changes = [
        (key, 2 * time, rng.choice([None, time, time]))
        for key in TIMES_BY_KEY
        for time in sorted(rng.sample(range(6000), changes_per_key))
    ]
    non_null_changes = sorted(change for change in changes if change[2] is not None)

    def get_value_as_of(key, time):
        preceding = non_null_changes[: bisect.bisect(non_null_changes, (key, time))]
        return preceding[-1][2] if preceding and preceding[-1][0] == key else None

    events_df = make_partitioned_df(
        spark, tmp_path / "events", [events], "key string, time int"
    )
    changes_df = make_partitioned_df(
        spark, tmp_path / "changes", [changes], "key string, time int, value int"
    )
    result_df = as_of_join(
        events_df, changes_df, ["value"], ChunkBoundaries(events_df, ["key"], ["time"])
    )
    assert_rows_equal(
        result_df, [(*event, get_value_as_of(*event)) for event in events]
    )


@pytest.mark.parametrize("run_length", [1, 7, 2500])
def test_validity_periods_are_versioned_and_closed_across_chunks(
    spark, tmp_path, run_length
):
    writes, expected = [], []
    for key, times in TIMES_BY_KEY.items():
        timeline = [
            (None, "a"),
            *((time, "ab"[time // run_length % 2]) for time in times),
        ]
        writes += [(key, *write) for write in timeline]
        period_starts = [
            next(run) for _, run in itertools.groupby(timeline, lambda write: write[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            itertools.pairwise([*period_starts, (None, None)]), start=1
        ):
            expected.append((key, version, value, start, end))

    df = make_partitioned_df(
        spark, tmp_path, [writes], "key string, time int, value string"
    )
    assert_rows_equal(
        build_validity_periods(df, "value", ChunkBoundaries(df, ["key"], ["time"])),
        expected,
    )


def test_only_hot_keys_are_split_into_chunks(spark, tmp_path):
    events = [(key, time) for key, times in TIMES_BY_KEY.items() for time in times]
    df = make_partitioned_df(
        spark, tmp_path / "events", [events], "key string, time int"
    )
    chunk_sizes = collect_sorted_rows(
        ChunkBoundaries(df, ["key"], ["time"])
        .with_chunks(df)
        .groupBy("key", CHUNK)
        .count()
    )
    assert max(size for _, _, size in chunk_sizes) < len(events) / 8
    assert [key for key, _, _ in chunk_sizes].count("quiet") == 1
