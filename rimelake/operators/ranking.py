"""Top-N selection over a whole table or within each group."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from rimelake.functions.columns import named
from rimelake.operators.joins import SALT, row_salt, get_shuffle_partitions

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a 1-based ``position``.

    Each task keeps only its own top rows, avoiding a full sort or shuffle. The result is collected
    eagerly, so logging it and then using it costs a single scan.
    """
    sort_columns = [named(name).asc_nulls_last() for name in order_by]
    top = df.orderBy(sort_columns).limit(limit).toArrow()
    positions = pa.array(range(1, top.num_rows + 1), pa.int32())
    schema = StructType([StructField("position", IntegerType()), *df.schema])
    return df.sparkSession.createDataFrame(
        top.add_column(0, "position", positions), schema
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    To avoid shuffling an entire group to one task, Spark limits each group to ``k`` rows per task
    before the shuffle (``WindowGroupLimit``). If ``k`` exceeds the threshold for that optimisation,
    groups are first ranked within salted buckets.
    """

    def select_top_k(candidates: DataFrame, *partition_keys: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(col("position") <= k)

    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salted = df.withColumn(
            SALT, row_salt(df, lit(get_shuffle_partitions(df.sparkSession)))
        )
        df = select_top_k(salted, *keys, SALT).drop(SALT, "position")
    return select_top_k(df, *keys)
