"""Queries for user events and the key-value store of user attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rimelake.functions.keys import USER_KEYS
from rimelake.jobs import enrich
from rimelake.operators.hashes import get_latest_writes
from rimelake.plans.fragments import LOOKUPS_CTE, UPDATED_STORE_CTE
from rimelake.sources.datasets import write_dataset
from rimelake.sources.hash_files import export_hashes
from rimelake.sources.hash_server import ClientFactory, ServerHashStore
from rimelake.sources.hash_store import HashStore, TableHashStore
from rimelake.sources.lake import HASH_WRITES, USER_EVENTS, USER_HASHES
from rimelake.sources.scratch import materialize, scratch_location
from rimelake.sources.versioned import VersionedTable
from rimelake.users import activity, enrichment, hygiene, spend


def enrich_events_from_store(
    spark: SparkSession, data_dir: str, store: HashStore | None = None
) -> DataFrame:
    """Load the user hashes into a store, upsert two users, and enrich events by user lookup."""
    store = store or TableHashStore(spark, scratch_location(spark, "store"))
    return enrich.run(
        spark, USER_EVENTS.location(data_dir), store, USER_HASHES.location(data_dir)
    )


ENRICH_EVENTS_FROM_STORE_SQL = f"""
WITH {LOOKUPS_CTE}
SELECT event_id, user_id, amount,
       CASE user_id WHEN 42 THEN 'RU' WHEN 17 THEN 'KZ' ELSE country END AS country,
       CASE user_id WHEN 42 THEN 'premium' WHEN 17 THEN 'standard' ELSE segment END AS segment
FROM lookups
"""


def kv_enrich_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its user's country and segment from a dump of the store."""
    events_df = USER_EVENTS.read(spark, data_dir).select(
        "event_id", "user_id", "amount"
    )
    return enrichment.enrich_from_dump(events_df, USER_HASHES.read(spark, data_dir))


KV_ENRICH_FROM_DUMP_SQL = f"""
WITH {LOOKUPS_CTE} SELECT event_id, user_id, amount, country, segment FROM lookups
"""


def kv_enrich_lookup(
    spark: SparkSession,
    data_dir: str,
    prefix: str = USER_KEYS.prefix,
    fields: Sequence[str] = enrichment.ATTRIBUTES,
    connect: ClientFactory | None = None,
) -> DataFrame:
    """Enrich each event with its user's fields using store lookups on the executors.

    ``connect`` is the client factory. The default client reads user hashes from shared files.
    """
    if connect is None:
        dump_df = USER_HASHES.read(spark, data_dir)
        client_factory = export_hashes(dump_df, scratch_location(spark, "hashes"))
        store = ServerHashStore(client_factory, in_key_order=True)
    else:
        store = ServerHashStore(connect)
    events_path = USER_EVENTS.location(data_dir)
    return enrich.run(
        spark, events_path, store, upserts={}, fields=fields, prefix=prefix
    )


KV_ENRICH_LOOKUP_SQL = KV_ENRICH_FROM_DUMP_SQL


def kv_upsert_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log and return the store's entries with each field's last-write metadata."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    latest_writes_df = materialize(
        get_latest_writes(HASH_WRITES.read(spark, data_dir)), "winners"
    )
    store.upsert(latest_writes_df)
    return store.dump().join(latest_writes_df.drop("value"), ["key", "field"], "left")


KV_UPSERT_HASHES_SQL = f"WITH {UPDATED_STORE_CTE} SELECT * FROM store"


def kv_read_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hash fields for each user with at least one event."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    return activity.get_active_user_hashes(USER_EVENTS.read(spark, data_dir), store)


KV_READ_HASHES_SQL = """
SELECT user_id, key,
       coalesce(list(struct_pack(field, value) ORDER BY field) FILTER (field IS NOT NULL), [])
           AS fields,
       count(field)::INT AS field_count
FROM (SELECT DISTINCT user_id, 'user:' || user_id AS key FROM user_events WHERE user_id IS NOT NULL)
LEFT JOIN user_hashes USING (key) GROUP BY ALL
"""


def publish_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's event count and last-seen date, and return the store's contents."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    activity.publish_activity(USER_EVENTS.read(spark, data_dir), store)
    return store.dump()


PUBLISH_USER_ACTIVITY_SQL = """
WITH published AS (
    SELECT 'user:' || user_id AS key, 'event_count' AS field,
           count(DISTINCT event_id)::VARCHAR AS value
    FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'user:' || user_id, 'last_seen', max(event_time)::DATE::VARCHAR
    FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
)
SELECT * FROM published UNION ALL SELECT * FROM user_hashes ANTI JOIN published USING (key, field)
"""


def enrich_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its user's country and segment as of the event time."""
    input_dfs = (
        table.read(spark, data_dir) for table in (USER_EVENTS, USER_HASHES, HASH_WRITES)
    )
    return enrichment.enrich_as_of(*input_dfs)


ENRICH_AT_EVENT_TIME_SQL = f"""
WITH {LOOKUPS_CTE},
settled AS (
    SELECT key, field, written_at, arg_max(value, write_id) AS value
    FROM hash_writes WHERE value IS NOT NULL GROUP BY ALL
)
SELECT event_id, user_id, amount, event_time,
       coalesce(c.value, country) AS country, coalesce(s.value, segment) AS segment
FROM enriched
ASOF LEFT JOIN (FROM settled WHERE field = 'country') c
    ON c.key = 'user:' || user_id AND event_time >= c.written_at
ASOF LEFT JOIN (FROM settled WHERE field = 'segment') s
    ON s.key = 'user:' || user_id AND event_time >= s.written_at
"""


def user_attribute_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of the country and segment attributes."""
    dump_df = USER_HASHES.read(spark, data_dir)
    writes_df = HASH_WRITES.read(spark, data_dir)
    history_df = enrichment.build_attribute_history(dump_df, writes_df)
    return write_dataset(history_df, destination or scratch_location(spark, "history"))


USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH {UPDATED_STORE_CTE},
settled AS (
    SELECT * FROM entries WHERE field IN ('country', 'segment')
    QUALIFY row_number() OVER (PARTITION BY key, field, written_at ORDER BY write_id DESC) = 1
),
changes AS (
    SELECT * FROM settled
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY key, field ORDER BY written_at NULLS FIRST)
)
SELECT key, field, (row_number() OVER by_time)::INT AS version, value, written_at AS valid_from,
       lead(written_at) OVER by_time AS valid_to
FROM changes WINDOW by_time AS (PARTITION BY key, field ORDER BY written_at NULLS FIRST)
"""


def reenrich_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a versioned table of enriched events after store updates and return the diff."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    table = VersionedTable(spark, scratch_location(spark, "enriched"))
    events_df = enrichment.deduplicate_events(USER_EVENTS.read(spark, data_dir))
    initial_snapshot = table.replace(enrichment.enrich_from_store(events_df, store))
    store.upsert(get_latest_writes(HASH_WRITES.read(spark, data_dir)))
    enrichment.refresh_attributes(table, store)
    return enrichment.diff_attributes(
        table.read(initial_snapshot.snapshot_id), table.read()
    )


REENRICH_CHANGED_USERS_SQL = f"""
WITH {LOOKUPS_CTE}, {UPDATED_STORE_CTE}
SELECT event_id, user_id, country AS old_country, c.value AS new_country,
       segment AS old_segment, s.value AS new_segment
FROM enriched
LEFT JOIN store c ON c.key = 'user:' || user_id AND c.field = 'country'
LEFT JOIN store s ON s.key = 'user:' || user_id AND s.field = 'segment'
WHERE country IS DISTINCT FROM c.value OR segment IS DISTINCT FROM s.value
"""


def enrichment_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookup hits and misses, with misses broken down by reason."""
    events_df = USER_EVENTS.read(spark, data_dir)
    dump_df = USER_HASHES.read(spark, data_dir)
    return enrichment.count_lookup_outcomes(events_df, dump_df)


ENRICHMENT_MISS_REPORT_SQL = f"""
WITH {LOOKUPS_CTE}
SELECT event_time::DATE AS day,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN 'user:' || user_id NOT IN (SELECT key FROM user_hashes) THEN 'no_hash'
            WHEN country IS NULL AND segment IS NULL THEN 'no_attributes'
            WHEN country IS NULL THEN 'no_country'
            WHEN segment IS NULL THEN 'no_segment' ELSE 'complete' END AS outcome,
       count(*) AS lookups, count(DISTINCT user_id) AS n_users
FROM lookups GROUP BY 1, 2
"""


def store_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid country and segment entries and those with a malformed key, field or value."""
    return hygiene.audit_attributes(USER_HASHES.read(spark, data_dir))


STORE_HYGIENE_REPORT_SQL = """
SELECT attribute,
       CASE WHEN key IS DISTINCT FROM 'user:' || try_cast(key[6:] AS BIGINT) THEN 'stray_key'
            WHEN field <> attribute THEN 'misspelt_field'
            WHEN regexp_full_match(value, pattern) THEN 'ok'
            WHEN regexp_full_match(trim(value, ' '), pattern, 'i') THEN 'untidy_value'
            ELSE 'unknown_value' END AS finding,
       count(*) AS entries, min(key) AS example_key
FROM user_hashes
JOIN (VALUES ('country', '[A-Z]{2}'), ('segment', 'trial|standard|premium|business'))
    AS rules(attribute, pattern) ON attribute = lower(trim(field, ' '))
GROUP BY 1, 2
"""


def spend_by_country_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, distinct users and spend by country and segment, with subtotals."""
    events_df = USER_EVENTS.read(spark, data_dir)
    dump_df = USER_HASHES.read(spark, data_dir)
    return spend.aggregate_spend_by_attributes(events_df, dump_df)


SPEND_BY_COUNTRY_SEGMENT_SQL = f"""
WITH {LOOKUPS_CTE}
SELECT ['both', 'country', 'segment', 'total'][1 + grouping(country, segment)] AS level,
       country, segment, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       sum(amount) FILTER (isfinite(amount)) AS amount_sum
FROM enriched GROUP BY CUBE (country, segment) HAVING count(*) > 0
"""


def top_users_by_segment(
    spark: SparkSession, data_dir: str, per_segment: int = 10
) -> DataFrame:
    """Return the highest-spending users in each segment."""
    events_df = USER_EVENTS.read(spark, data_dir)
    dump_df = USER_HASHES.read(spark, data_dir)
    return spend.get_top_spenders(events_df, dump_df, per_segment)


TOP_USERS_BY_SEGMENT_SQL = f"""
WITH {LOOKUPS_CTE},
users AS (
    SELECT segment, user_id, country, count(*) AS n_events, round(sum(amount), 2) AS amount_sum
    FROM enriched WHERE user_id IS NOT NULL AND isfinite(amount) GROUP BY ALL
)
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY amount_sum DESC, user_id))::INT
           AS position,
       user_id, country, n_events, amount_sum
FROM users QUALIFY position <= 10
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users per segment."""
    events_df = USER_EVENTS.read(spark, data_dir)
    dump_df = USER_HASHES.read(spark, data_dir)
    return activity.estimate_active_users(events_df, dump_df)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the hot keys that account for the largest share of enrichment lookups."""
    return activity.find_hot_keys(USER_EVENTS.read(spark, data_dir), min_share)
