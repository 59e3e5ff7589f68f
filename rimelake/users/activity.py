"""User activity metrics: per-user totals, active users by day and segment, and hot store keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    isnotnull,
    lit,
    size,
    to_date,
    when,
)

from rimelake.functions.keys import USER_KEYS
from rimelake.functions.sketches import distinct_sketch, estimate_union
from rimelake.operators.heavy_hitters import find_heavy_hitters
from rimelake.sources.hash_store import HashStore
from rimelake.users.enrichment import enrich_from_dump


def publish_activity(events_df: DataFrame, store: HashStore) -> None:
    """Upsert each user's ``event_count`` and, if any of their events has a timestamp, ``last_seen``.

    Totals are overwritten rather than incremented, so task retries and reruns are idempotent.
    """
    activity_df = (
        events_df.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            count_distinct("event_id").cast("string").alias("event_count"),
            to_date(F.max("event_time")).cast("string").alias("last_seen"),
        )
        .withColumn("key", USER_KEYS.key())
    )
    store.upsert(
        activity_df.unpivot("key", ["event_count", "last_seen"], "field", "value")
    )


def get_active_user_hashes(events_df: DataFrame, store: HashStore) -> DataFrame:
    """Return all hash fields for each user with events, or an empty list if there is no hash."""
    keys_df = (
        events_df.select("user_id")
        .dropna()
        .distinct()
        .withColumn("key", USER_KEYS.key())
    )
    return store.read_hashes(keys_df).withColumn("field_count", size("fields"))


def estimate_active_users(
    events_df: DataFrame, dump_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct users per segment for each day and the rolling window ending on that day.

    Window counts are computed by merging daily sketches, which avoids copying events per window.
    """
    user_days_df = events_df.select(
        "user_id", to_date("event_time").alias("day")
    ).dropna()
    sketches_df = (
        enrich_from_dump(user_days_df, dump_df, ["segment"])
        .groupBy("day", "segment")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    is_same_day = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("day", "age").alias("day"), "segment")
        .agg(
            estimate_union(when(is_same_day, col("users"))).alias("users_1d"),
            estimate_union("users").alias(f"users_{window_days}d"),
        )
        .filter(col("users_1d") > 0)
    )


def find_hot_keys(events_df: DataFrame, min_share: float) -> DataFrame:
    """Find store keys receiving at least ``min_share`` of lookups, to within ``min_share / 4``."""
    return find_heavy_hitters(
        events_df, "user_id", min_share, error=min_share / 4
    ).select(
        USER_KEYS.key().alias("key"),
        col("frequency").alias("lookups"),
        col("total").alias("total_lookups"),
    )
