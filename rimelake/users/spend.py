"""Spend aggregations by user attribute.

Events are aggregated per user before attributes are joined. Both sides of the join then have one
row per user, so high-volume accounts do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, isnotnull, lit

from rimelake.functions.numbers import finite_or_null, money_sum
from rimelake.operators.ranking import top_k_per_group
from rimelake.users.enrichment import deduplicate_events, enrich_totals


def aggregate_spend_by_attributes(
    events_df: DataFrame, dump_df: DataFrame
) -> DataFrame:
    """Aggregate events, users and spend by country and segment, with subtotals and a grand total."""
    group_totals_df = (
        _aggregate_spend_per_user(events_df, dump_df)
        .groupBy("country", "segment")
        .agg(
            F.sum("n_events").alias("n_events"),
            count("user_id").alias("n_users"),
            money_sum(col("amount_sum")).alias("amount_sum"),
        )
    )
    # Each user belongs to exactly one group, so distinct user counts are additive.
    cube_df = group_totals_df.cube("country", "segment").agg(
        lit(["both", "country", "segment", "total"])[grouping_id().cast("int")].alias(
            "level"
        ),
        F.sum("n_events").alias("n_events"),
        F.sum("n_users").alias("n_users"),
        money_sum(col("amount_sum")).alias("amount_sum"),
    )
    return cube_df.select(
        "level", "country", "segment", "n_events", "n_users", "amount_sum"
    )


def get_top_spenders(events_df: DataFrame, dump_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` users by total spend per segment, breaking ties by lowest user ID."""
    valid_df = events_df.filter(
        isnotnull("user_id") & finite_or_null(col("amount")).isNotNull()
    )
    user_spend_df = _aggregate_spend_per_user(valid_df, dump_df).withColumn(
        "amount_sum", F.round("amount_sum", 2)
    )
    top_df = top_k_per_group(
        user_spend_df, ["segment"], [desc("amount_sum"), "user_id"], k
    )
    return top_df.select(
        "segment", "position", "user_id", "country", "n_events", "amount_sum"
    )


def _aggregate_spend_per_user(events_df: DataFrame, dump_df: DataFrame) -> DataFrame:
    totals_df = (
        deduplicate_events(events_df)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            money_sum(finite_or_null(col("amount"))).alias("amount_sum"),
        )
    )
    return enrich_totals(totals_df, dump_df)
