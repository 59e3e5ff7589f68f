"""Lookup joins return the same rows as a plain join and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import xxhash64

from rimelake.operators.joins import find_hot_keys, lookup_join, prefilter
from tests.support import (
    assert_rows_equal,
    measure_max_task_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(1, 1000, 2).selectExpr("CAST(id AS INT) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, lookup, how, as_if_large):
    duplicated_df = lookup.union(lookup)
    joined_df = lookup_join(rows, duplicated_df, ["key"], how)
    assert_rows_equal(
        joined_df,
        collect_sorted_rows(
            rows.join(duplicated_df, "key", how).select(joined_df.columns)
        ),
    )


def test_hot_keys_are_distributed_across_tasks(rows, lookup, as_if_large):
    assert len(find_hot_keys(rows, xxhash64("key")).shares) == 2
    assert measure_max_task_share(rows.join(lookup, "key", "left")) > 1 / 3
    assert measure_max_task_share(lookup_join(rows, lookup, ["key"])) < 0.2


def test_small_lookup_is_broadcast_without_shuffle(rows, lookup):
    plan = get_physical_plan(lookup_join(rows, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_broadcast_can_be_disabled(rows, lookup):
    assert "Broadcast" not in get_physical_plan(
        lookup_join(rows, lookup, ["key"], may_broadcast=False)
    )


def test_large_lookup_is_never_broadcast(rows, lookup, as_if_large):
    assert "Broadcast" not in get_physical_plan(lookup_join(rows, lookup, ["key"]))
    assert prefilter(rows, lookup.select("key")) is rows
