"""Enrich events with current or point-in-time user attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_date,
    when,
)

from rimelake.functions.keys import USER_KEYS, KeyScheme
from rimelake.operators.hashes import (
    build_field_lookups,
    select_fields_by_scheme,
    value_of,
)
from rimelake.operators.joins import lookup_join
from rimelake.operators.sequences import (
    ChunkBoundaries,
    as_of_join,
    build_validity_periods,
)
from rimelake.sources.hash_store import HashStore
from rimelake.sources.scratch import materialize
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import VersionedTable

ATTRIBUTES = ("country", "segment")
# Valid segment values in the store.
SEGMENTS = ("trial", "standard", "premium", "business")


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``."""
    return events_df.dropDuplicates(["event_id"])


def enrich_from_store(
    df: DataFrame,
    store: HashStore,
    fields: Sequence[str] = ATTRIBUTES,
    prefix: str = USER_KEYS.prefix,
) -> DataFrame:
    """Add fields from the store, looked up by the key prefix and each row's ``user_id``."""
    return store.attach(df, KeyScheme(prefix, "user_id"), fields)


def enrich_from_dump(
    df: DataFrame,
    dump_df: DataFrame,
    fields: Sequence[str] = ATTRIBUTES,
    prefix: str = USER_KEYS.prefix,
) -> DataFrame:
    """Join user fields from a store dump, avoiding load on the live store."""
    return lookup_join(
        df,
        build_field_lookups(dump_df, KeyScheme(prefix, "user_id"), fields),
        ["user_id"],
    )


def enrich_totals(
    totals_df: DataFrame, dump_df: DataFrame, fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Join user fields from a store dump onto pre-aggregated rows.

    Unlike ``enrich_from_dump``, this assumes only a few rows per user and skips skew handling.
    """
    for lookup_df in build_field_lookups(dump_df, USER_KEYS, fields):
        totals_df = totals_df.join(lookup_df, "user_id", "left")
    return totals_df


def enrich_as_of(
    events_df: DataFrame,
    dump_df: DataFrame,
    writes_df: DataFrame,
    fields: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Deduplicate events and add each user's field values as of ``event_time``.

    The dump provides the initial values before any write, and is also used for events with a null
    timestamp.
    """

    def to_changes(entries_df: DataFrame, *order_cols: Column | str) -> DataFrame:
        user_entries_df = select_fields_by_scheme(entries_df, USER_KEYS, fields)
        return user_entries_df.select("user_id", *order_cols, *map(value_of, fields))

    valid_writes_df = writes_df.filter(isnotnull("value"))
    updates_df = to_changes(
        valid_writes_df, col("written_at").alias("event_time"), "write_id"
    )
    changes_df = updates_df.distinct().unionByName(
        to_changes(dump_df), allowMissingColumns=True
    )
    # Nulls sort first, so dump rows come first and writes precede events with the same timestamp.
    timeline_df = events_df.unionByName(updates_df, allowMissingColumns=True)
    boundaries = ChunkBoundaries(
        timeline_df, ["user_id"], ["event_time", "event_id", "write_id"]
    )
    return as_of_join(deduplicate_events(events_df), changes_df, fields, boundaries)


def build_attribute_history(
    dump_df: DataFrame, writes_df: DataFrame, fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build SCD Type 2 validity periods for each key and field, numbered by ``version``."""
    field_filter = col("field").isin(*fields)
    valid_writes_df = writes_df.filter(field_filter & isnotnull("value"))
    deduplicated_df = valid_writes_df.groupBy("key", "field", "written_at").agg(
        max_by("value", "write_id").alias("value")
    )
    values_df = deduplicated_df.unionByName(
        dump_df.filter(field_filter), allowMissingColumns=True
    )
    return build_validity_periods(
        values_df,
        "value",
        ChunkBoundaries(valid_writes_df, ["key", "field"], ["written_at"]),
    )


def count_lookup_outcomes(events_df: DataFrame, dump_df: DataFrame) -> DataFrame:
    """Count daily lookups by outcome: ``complete``, or missing a user, hash or attributes."""
    has_country, has_segment = (bool_or(col("field") == field) for field in ATTRIBUTES)
    hit_outcome = (
        when(~has_country & ~has_segment, "no_attributes")
        .when(~has_country, "no_country")
        .when(~has_segment, "no_segment")
        .otherwise("complete")
    )
    user_fields_df = dump_df.select(
        USER_KEYS.owner(col("key")).alias("user_id"), "field"
    ).dropna()
    user_outcomes_df = user_fields_df.groupBy("user_id").agg(hit_outcome.alias("found"))

    user_days_df = events_df.groupBy(
        "user_id", to_date("event_time").alias("day")
    ).count()
    miss_outcome = when(isnull("user_id"), "no_user").otherwise("no_hash")
    return (
        user_days_df.join(user_outcomes_df, "user_id", "left")
        .groupBy("day", coalesce("found", miss_outcome).alias("outcome"))
        .agg(F.sum("count").alias("lookups"), count("user_id").alias("n_users"))
    )


def refresh_attributes(
    table: VersionedTable, store: HashStore, fields: Sequence[str] = ATTRIBUTES
) -> Snapshot:
    """Update a table of enriched events with the store's current attribute values.

    The store is queried once per user, and only files containing a changed user are rewritten.
    No snapshot is created if nothing changed.
    """
    users_df = (
        table.read().filter(isnotnull("user_id")).select("user_id", *fields).distinct()
    )
    existing_df = materialize(users_df, "users").select(
        "user_id", struct(*fields).alias("held")
    )
    changed_df = materialize(
        enrich_from_store(existing_df, store, fields)
        .withColumn("fresh", struct(*fields))
        .filter(col("fresh") != col("held"))
        .select("user_id", "fresh")
        .dropDuplicates(["user_id"]),
        "changed-users",
    )
    updates = {
        field: when(isnull("fresh"), col(field)).otherwise(col("fresh")[field])
        for field in fields
    }
    return table.rewrite(
        "update",
        lambda df: lookup_join(df, changed_df, ["user_id"], "semi"),
        lambda df: lookup_join(df, changed_df, ["user_id"])
        .withColumns(updates)
        .drop("fresh"),
    )


def diff_attributes(
    before_df: DataFrame, after_df: DataFrame, fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return events whose fields differ between two versions, with ``old_`` and ``new_`` values."""
    old_df = before_df.select("event_id", "user_id", struct(*fields).alias("old"))
    new_df = after_df.select("event_id", struct(*fields).alias("new"))
    prefixes = ("old", "new")
    value_cols = [
        col(prefix)[field].alias(f"{prefix}_{field}")
        for field in fields
        for prefix in prefixes
    ]
    changed_df = old_df.join(new_df, "event_id").filter(col("old") != col("new"))
    return changed_df.select("event_id", "user_id", *value_cols)
