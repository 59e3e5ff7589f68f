"""Mergeable approximate distinct counts using HyperLogLog sketches (standard error under 1%)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

LOG2_BUCKETS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate distinct value combinations into an HLL sketch; the columns must not be null."""
    return hll_sketch_agg(xxhash64(*columns), LOG2_BUCKETS)


def estimate_union(sketches: Column | str) -> Column:
    """Merge a group's HLL sketches and return the estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))
