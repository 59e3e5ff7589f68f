"""Test general-purpose operators against their reference definitions."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from rimelake.functions.numbers import INT_MAX, INT_MIN
from rimelake.operators.clipping import MAX_BLOCKS_IN_TASK, sigma_clip
from rimelake.operators.components import connected_components
from rimelake.operators.heavy_hitters import find_heavy_hitters
from rimelake.operators.ranking import GROUP_LIMIT_SETTING, top_k_per_group
from rimelake.operators.sampling import sample_per_group
from rimelake.session import settings
from rimelake.sources.datasets import create_dataframe
from tests.expectations import reference_sigma_clip
from tests.support import assert_rows_equal, collect_sorted_rows


def test_connected_components_of_long_chain_star_and_self_loop(spark, as_if_large):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 6001)
    chain = nodes[:3000]
    star = nodes[3000:6000]
    isolated_node = nodes[6000]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (isolated_node, isolated_node),
    ]
    labels = collect_sorted_rows(
        connected_components(create_dataframe(spark, edges, "src bigint, dst bigint"))
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        [sorted(chain), sorted(star), [isolated_node]]
    )


@pytest.mark.parametrize("max_blocks_in_task", [1, MAX_BLOCKS_IN_TASK])
def test_in_task_and_aggregated_sigma_clip_match_reference(spark, max_blocks_in_task):
    groups = {
        "exactly at the limit": [0] * 9 + [10],
        "just beyond it": [0] * 10 + [10],
        "equal": [-5] * 4,
        "peeled in many passes": [-1, 0, 1] * 10 + [10**power for power in range(2, 6)],
        "extreme": [INT_MAX - 1, INT_MAX] * 10 + [INT_MIN],
    }
    readings = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_dataframe(spark, [*readings, (None, 1)], "name string, reading int")
    assert_rows_equal(
        sigma_clip(df, ["name"], "reading", max_blocks_in_task=max_blocks_in_task),
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 60 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(300_000, numPartitions=5).selectExpr(value_expr)
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(df, "value", share=0.01, error=0.0025)
    )
    assert [(value, total) for value, _, total in heavy_hitters] == [
        (-2, 300_000),
        (-1, 300_000),
    ]
    assert [row[1] for row in heavy_hitters] == pytest.approx([5_000, 100_000], abs=750)


@pytest.mark.parametrize("group_limit", ["-1", "1000"])
def test_top_k_with_and_without_window_group_limit(spark, group_limit):
    df = spark.range(1000).selectExpr("nullif(id % 2, 0) AS parity", "id")
    with settings(spark, {GROUP_LIMIT_SETTING: group_limit}):
        top_k_df = top_k_per_group(df, ["parity"], [desc("id")], 2)
        assert_rows_equal(
            top_k_df, [(None, 998, 1), (None, 996, 2), (1, 999, 1), (1, 997, 2)]
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 3 AS key", "id % 400 AS value")
    sample = collect_sorted_rows(sample_per_group(df, "key", 20, seed=1))
    assert sample == collect_sorted_rows(
        sample_per_group(df.repartition(5), "key", 20, seed=1)
    )
    assert sample != collect_sorted_rows(sample_per_group(df, "key", 20, seed=2))


def test_samples_duplicate_and_unique_rows_with_equal_probability(spark):
    df = spark.range(180_000).selectExpr(
        "id % 200 AS key", "if(id % 3 = 0, NULL, id) AS value"
    )
    sample = collect_sorted_rows(sample_per_group(df, "key", 30, seed=0))
    assert Counter(row[0] for row in sample) == dict.fromkeys(range(200), 30)
    assert sum(row[1] is None for row in sample) / len(sample) == pytest.approx(
        1 / 3, abs=0.025
    )
