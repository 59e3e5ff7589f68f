"""Streaming jobs for observations and late reports. Each creates its output tables if needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rimelake.sources.lake import LATE_REPORTS, WEATHER
from rimelake.sources.scratch import cached
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import TableChange, VersionedTable
from rimelake.streaming.feed import MicroBatch, FileStreamSource
from rimelake.weather.cold import EXTREME_COLD_THRESHOLD, filter_cold_rows
from rimelake.weather.daily import STATION_MONTH, with_day_slots, with_text_ids
from rimelake.weather.revisions import get_latest_reports

# Day categories to count, each with the SQL predicate that a day's latest report must satisfy.
DAY_PREDICATES = {
    "reported": "true",
    "measured": "precipitation >= 0",
    "rain": "precipitation > 0",
}
MONTHLY_RAIN_SCHEMA = (
    "station_id string, month_start date, reported_days int, measured_days int, rain_days int,"
    " days struct<reported: bigint, measured: bigint, rain: bigint>"
)


def append_cold_rows(
    source: FileStreamSource,
    table: VersionedTable,
    threshold: int = EXTREME_COLD_THRESHOLD,
) -> StreamingQuery:
    """Append observations at or below the threshold, committing one snapshot per micro-batch."""
    cold_df = filter_cold_rows(source.read(WEATHER.schema), threshold)
    table.create_if_missing(cold_df.schema)
    return source.start(cold_df, lambda batch: batch.append(table, batch.rows))


def land_reports(
    source: FileStreamSource, landing: VersionedTable, quarantine: VersionedTable
) -> StreamingQuery:
    """Deduplicate and ingest reports, quarantining invalid ones.

    A report is invalid if its station or date is null, or it is dated after it was received.
    """
    reports_df = source.read(LATE_REPORTS.schema).dropDuplicates(["report_id"])
    is_not_future = col("date") <= to_date("received_at")
    is_valid = isnotnull("station_id") & isnotnull("date") & is_not_future

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append(landing, batch_df.filter(is_valid))
            batch.append(quarantine, batch_df.filter(~is_valid))

    landing.create_if_missing(reports_df.schema)
    quarantine.create_if_missing(reports_df.schema)
    return source.start(reports_df, process_batch)


def summarize_daily_arrivals(
    landed_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count landed and quarantined reports per day received, with the max delay of landed ones."""
    is_landed = col("is_landed")
    received_day = to_date("received_at")
    return (
        landed_df.withColumn("is_landed", lit(True))
        .unionByName(quarantined_df.withColumn("is_landed", lit(False)))
        .groupBy(received_day.alias("received_day"))
        .agg(
            count_if(is_landed).alias("landed"),
            count_if(~is_landed).alias("quarantined"),
            F.max(when(is_landed, datediff(received_day, "date"))).alias(
                "max_delay_days"
            ),
        )
    )


def count_monthly_rain(
    source: FileStreamSource, table: VersionedTable
) -> StreamingQuery:
    """Maintain monthly counts of reported, measured and rainy days for each station.

    Streaming state tracks the latest report per station and day. Alongside its counts, each monthly
    row stores one bitmask per day category in ``days``. A batch overwrites the bits of the days it
    updates, so a revision can retract a rain day. The table is clustered by month, so a batch only
    rewrites files for the months it contains.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(_build_day_bitmasks(batch.rows)) as updates_df:
            batch.commit(
                table, lambda base: _build_merge_change(table, base, updates_df)
            )

    table.create_if_missing(StructType.fromDDL(MONTHLY_RAIN_SCHEMA))
    return source.start(
        get_latest_reports(source.read(LATE_REPORTS.schema)), process_batch, "update"
    )


def _build_day_bitmasks(latest_reports_df: DataFrame) -> DataFrame:
    bitmasks = (
        expr(f"bit_or(if({condition}, shiftleft(1L, slot), 0))").alias(category)
        for category, condition in DAY_PREDICATES.items()
    )
    by_station_month = with_day_slots(with_text_ids(latest_reports_df)).groupBy(
        STATION_MONTH
    )
    return by_station_month.agg(struct(*bitmasks).alias("news"))


def _build_merge_change(
    table: VersionedTable, base: Snapshot, updates_df: DataFrame
) -> TableChange:
    def merge_bitmask(category: str) -> Column:
        bitmask = expr(f"(days.{category} & ~news.reported) | news.{category}")
        return coalesce(bitmask, f"news.{category}", f"days.{category}")

    # Distinct months are few enough to collect, and filtering on them enables file skipping.
    batch_months = updates_df.select(unix_date("month_start")).distinct().collect()
    months_sql = ", ".join(
        f"date_from_unix_date({epoch_day})" for (epoch_day,) in batch_months
    )
    month_filter = expr(f"month_start IN ({months_sql or 'NULL'})")
    retained_paths, existing_df, _ = table.split(
        base, lambda df: df.filter(month_filter).join(updates_df, STATION_MONTH, "semi")
    )
    if existing_df is None:
        existing_df = table.scan(base.schema, [])
    merged_df = existing_df.join(updates_df, STATION_MONTH, "full").select(
        *STATION_MONTH,
        *(
            bit_count(merge_bitmask(category)).alias(f"{category}_days")
            for category in DAY_PREDICATES
        ),
        struct(
            *(merge_bitmask(category).alias(category) for category in DAY_PREDICATES)
        ).alias("days"),
    )
    return TableChange(
        "merge", retained_paths, [merged_df.orderBy("month_start", "station_id")]
    )
