"""Queries that replay a table through a streaming job and return the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimelake.operators.hashes import summarize_hashes
from rimelake.plans.fragments import (
    COLD_CTE,
    LOOKUPS_CTE,
    LATEST_REPORTS_CTE,
    UPDATED_STORE_CTE,
)
from rimelake.sources.hash_store import TableHashStore
from rimelake.sources.lake import (
    HASH_WRITES,
    LATE_REPORTS,
    USER_EVENTS,
    USER_HASHES,
    WEATHER,
)
from rimelake.sources.scratch import scratch_location
from rimelake.sources.versioned import VersionedTable
from rimelake.streaming import users, weather
from rimelake.streaming.replay import replay
from rimelake.users.enrichment import ATTRIBUTES
from rimelake.weather.daily import with_text_ids


def stream_extreme_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extreme-cold observations into a versioned table and return its contents."""
    table = _create_scratch_table(spark, "extreme-cold")
    replay(
        WEATHER.read(spark, data_dir),
        lambda stream: weather.append_cold_rows(stream, table),
    )
    return with_text_ids(table.read())


STREAM_EXTREME_COLD_SQL = f"WITH {COLD_CTE} SELECT * FROM cold"


def stream_land_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late reports and return daily landed and quarantined counts and maximum delay."""
    sinks = _create_scratch_table(spark, "landed"), _create_scratch_table(
        spark, "quarantine"
    )
    replay(
        LATE_REPORTS.read(spark, data_dir),
        lambda stream: weather.land_reports(stream, *sinks),
    )
    return weather.summarize_daily_arrivals(*(table.read() for table in sinks))


STREAM_LAND_REPORTS_SQL = """
SELECT received_day, count(*) FILTER (usable) AS landed,
       count(*) FILTER (NOT usable) AS quarantined,
       (max(received_day - date) FILTER (usable))::INT AS max_delay_days
FROM (
    SELECT DISTINCT *, received_at::DATE AS received_day,
           (station_id IS NOT NULL AND date <= received_at::DATE) IS TRUE AS usable
    FROM late_reports
) GROUP BY ALL
"""


def stream_rain_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count monthly rain days per station from streamed reports and revisions."""
    table = _create_scratch_table(spark, "monthly-rain")
    replay(
        LATE_REPORTS.read(spark, data_dir),
        lambda stream: weather.count_monthly_rain(stream, table),
    )
    return table.read().drop("days")


STREAM_RAIN_DAYS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT station_id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS reported_days,
       (count(*) FILTER (precipitation >= 0))::INT AS measured_days,
       (count(*) FILTER (precipitation > 0))::INT AS rain_days
FROM winners GROUP BY ALL
"""


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed events from the hash store, writing each event exactly once."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    table = _create_scratch_table(spark, "enriched")
    replay(
        USER_EVENTS.read(spark, data_dir),
        lambda stream: users.enrich_events(stream, store, table),
    )
    return table.read()


STREAM_ENRICH_EVENTS_SQL = f"WITH {LOOKUPS_CTE} SELECT * FROM enriched"


def stream_hash_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed writes into the store and return each key's attributes and field count."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    replay(
        HASH_WRITES.read(spark, data_dir),
        lambda stream: users.apply_writes(stream, store),
    )
    return summarize_hashes(store.dump(), ATTRIBUTES)


STREAM_HASH_UPSERTS_SQL = f"""
WITH {UPDATED_STORE_CTE}
SELECT key, max(value) FILTER (field = 'country') AS country,
       max(value) FILTER (field = 'segment') AS segment, count(*)::INT AS field_count
FROM store GROUP BY ALL
"""


def stream_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed events into hourly counts and spend per segment."""
    store = TableHashStore.from_dump(USER_HASHES.read(spark, data_dir))
    table = _create_scratch_table(spark, "hourly-spend")
    events_df = USER_EVENTS.read(spark, data_dir)
    replay(events_df, lambda stream: users.aggregate_hourly_spend(stream, store, table))
    return table.read()


STREAM_SEGMENT_SPEND_SQL = f"""
WITH {LOOKUPS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, segment, count(*) AS n_events,
       sum(amount) FILTER (isfinite(amount)) AS amount_sum
FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL
"""


def _create_scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, scratch_location(spark, label))
