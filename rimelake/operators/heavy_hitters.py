"""Find a column's most frequent values in a single scan, without shuffling the rare ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from rimelake.operators.joins import get_shuffle_partitions

# A frequent-items sketch tracking n values has a maximum error of SKETCH_ERROR * total / n.
SKETCH_ERROR = 3.5


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return frequent non-null values with their estimated ``frequency`` and the exact ``total``.

    Estimates are within ``error * total`` of the true count. Every value with at least ``share`` of
    the total is reported, and none with less than ``share - 2 * error``.

    Each task builds a sketch of bounded size. Sketches are merged in two stages, so no single task
    has to combine all of them.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            "the error must lie below half the share, and both between 0 and 1"
        )
    max_items_tracked = lit(math.ceil(SKETCH_ERROR / error))
    max_results = lit(math.ceil(1 / (share - 2 * error)))
    merge_bucket = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    merged_sketch = (
        df.select(column, merge_bucket.alias("_lane"))
        .dropna()
        .groupBy("_lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
        # Group by a constant: in a global aggregation, Spark fails on tasks that have no sketches.
        .groupBy(lit("all"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        merged_sketch.select(inline(top_items), "total")
        .toDF(column, "frequency", "total")
        .filter(col("frequency") >= (share - error) * col("total"))
    )
