"""Size-bounded sampling of training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rimelake.operators.joins import get_shuffle_partitions
from rimelake.operators.ranking import top_k_per_group


def bounded_sample(
    df: DataFrame, random_col: str, size: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Return the ``size`` distinct rows per stratum with the lowest ``random_col`` (0 to 1).

    Rows are first ranked within hash buckets, so the final ranking task reads one sample per
    bucket rather than one from every upstream task.
    """
    num_buckets = round(get_shuffle_partitions(df.sparkSession) ** 0.5)
    df = df.distinct().withColumn("slice", pmod(xxhash64(random_col), lit(num_buckets)))
    top_per_bucket = top_k_per_group(df, [*strata, "slice"], [random_col], size).drop(
        "slice", "position"
    )
    if not strata:
        return top_per_bucket.orderBy(random_col).limit(size)
    return top_k_per_group(top_per_bucket, strata, [random_col], size).drop("position")
