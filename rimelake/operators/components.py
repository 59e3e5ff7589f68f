"""Connected components by iterative contraction, for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from rimelake.operators.joins import lookup_join
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.scratch import materialize, release

pickle_module_by_value(__name__)


def connected_components(
    edges: DataFrame, locality_columns: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` has bigint ``src`` and ``dst`` columns. Each task finds the components of its own
    partition. Nodes that appear in several partitions link those components, and the links form the
    next pass's graph. Edges are partitioned by the endpoint with the higher random rank, which
    shrinks any graph by a constant factor per pass on average, so long chains take logarithmically
    many passes. No component has to be collected into a single task.

    ``locality_columns`` names columns whose values connected edges tend to share. The first pass
    partitions by them, which usually resolves most of the graph.
    """
    is_link = col("root") != col("component")
    passes: list[DataFrame] = []
    while True:
        passes.append(
            _contract_edges(edges, () if passes else locality_columns, seed=len(passes))
        )
        links = (
            passes[-1].filter(is_link).select("root", "component").toDF("src", "dst")
        )
        if links.isEmpty():
            break
        edges = links.distinct()

    labels = passes.pop()
    while passes:
        fine_labels, coarse_labels = passes.pop(), labels
        component_mapping = coarse_labels.select("node", "component").toDF(
            "component", "merged"
        )
        joined_df = lookup_join(
            fine_labels.filter(~is_link), component_mapping, ["component"]
        )
        labels = joined_df.select(
            "node", coalesce("merged", "component").alias("component")
        )
        labels = materialize(labels, "components")
        release(fine_labels, coarse_labels)
    return labels.select("node", "component")


def _contract_edges(
    edges: DataFrame, locality_columns: Sequence[str], seed: int
) -> DataFrame:
    """Return every partition-local ``root`` of each node, with the minimum as its ``component``."""
    ranked_edges = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    ).withColumn("owner", greatest("src_rank", "dst_rank"))
    # Rebalancing splits oversized groups, which bounds the edges that a task holds in memory.
    rebalanced_edges = ranked_edges.hint("rebalance", *(locality_columns or ["owner"]))
    roots = rebalanced_edges.select("src", "dst", "src_rank", "dst_rank").mapInArrow(
        _merge_within_partition, "node bigint, root bigint"
    )
    # A node has at most one row per task, so the window size is bounded by the task count.
    min_root = F.min("root").over(Window.partitionBy("node"))
    distinct_roots = roots.repartition("node").distinct()
    return materialize(distinct_roots.withColumn("component", min_root), "contraction")


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    src, dst, src_rank, dst_rank = (
        c.to_numpy() for c in pa.Table.from_batches(buffered_batches).columns
    )
    nodes, first_indices, endpoint_indices = np.unique(
        np.r_[src, dst], return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.r_[src_rank, dst_rank][first_indices], kind="stable")
    left, right = np.argsort(rank_order)[endpoint_indices].reshape(2, -1)
    nodes = nodes[rank_order]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[min_component_labels(left, right, len(nodes))]}
    )


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
