"""Build the curated daily table for analysts from the archive, reports and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from rimelake.operators.joins import lookup_join, union_all
from rimelake.operators.sizing import limit_task_size
from rimelake.sources import storage
from rimelake.sources.datasets import is_within_folder
from rimelake.sources.scratch import materialize, release
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.corrections import compute_net_deltas
from rimelake.weather.daily import STATION_DAY, with_text_ids
from rimelake.weather.landing import ValidationLimits
from rimelake.weather.revisions import READING_COLUMNS, get_latest_reports

# Duplicate quarantined rows are exploded in chunks of this size to keep array sizes bounded.
MAX_COPIES_PER_CHUNK = 4096


def curate_daily(
    observations: DataFrame,
    reports: DataFrame,
    corrections: DataFrame,
    stations: DataFrame,
    daily: VersionedTable,
    quarantine: VersionedTable,
    limits: ValidationLimits = ValidationLimits(),
) -> Snapshot:
    """Publish one row per station-day, and quarantine invalid rows with a ``reason``.

    Rows without a date or a registered station, and reports dated after their receipt, are
    quarantined first. The latest remaining report for a day replaces that day's rows, and
    corrections are added to the temperatures. Rows then outside the limits are quarantined too.

    Each table is replaced in one snapshot, the daily one last. Both are derived only from the
    inputs, so reruns are idempotent and never apply a correction twice.
    """
    uris = [
        storage.qualify_uri(table.spark, table.location)
        for table in (daily, quarantine)
    ]
    if is_within_folder(*uris) or is_within_folder(*reversed(uris)):
        raise ValueError("the daily table and the quarantine need separate locations")
    with limit_task_size(observations):
        df = _reconcile(
            *map(with_text_ids, (observations, reports)), corrections, stations
        )
        df = df.withColumn("reason", coalesce("reason", limits.breach()))
        validated = materialize(_aggregate_daily_rows(df), "judged")
    quarantine.replace(_explode_duplicates(validated.filter(isnotnull("reason"))))
    columns = ["n_rows", "temp_mean", "precipitation", "report_id", "delta_sum"]
    snapshot = daily.replace(
        validated.filter(isnull("reason")).select(*STATION_DAY, *columns)
    )
    release(validated)
    return snapshot


def _aggregate_daily_rows(df: DataFrame) -> DataFrame:
    """Aggregate valid rows per station-day, and collapse duplicate rejected rows into a count.

    The join with the amendments already co-located each day's rows, so there is no extra shuffle.
    """
    rejected = (
        when(isnotnull("reason"), col(n)).alias(f"rejected_{n}")
        for n in READING_COLUMNS
    )
    return df.groupBy(*STATION_DAY, "report_id", "delta_sum", "reason", *rejected).agg(
        count("*").alias("n_rows"),
        avg("tempAvg").alias("temp_mean"),
        F.max("precipitation").alias("precipitation"),
    )


def _explode_duplicates(rejected: DataFrame) -> DataFrame:
    """Restore duplicates by repeating each quarantined row ``n_rows`` times."""
    chunk_starts = sequence(lit(1), "n_rows", lit(MAX_COPIES_PER_CHUNK))
    chunk = sequence("first", least("n_rows", col("first") + MAX_COPIES_PER_CHUNK - 1))
    readings = (col(f"rejected_{name}").alias(name) for name in READING_COLUMNS)
    return (
        rejected.withColumn("first", explode(chunk_starts))
        .hint("rebalance")
        .withColumn("copy", explode(chunk))
        .select(*STATION_DAY, *readings, "report_id", "reason", "delta_sum")
    )


def _reconcile(
    observations: DataFrame,
    reports: DataFrame,
    corrections: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return rows not superseded by a report, correcting those without a rejection ``reason``."""
    # Unregistered ids are far fewer than registered ones, so this join rarely shuffles the archive.
    ids = union_all(
        df.select("station_id") for df in (observations, reports)
    ).distinct()
    unregistered = ids.join(stations, "station_id", "anti").withColumn(
        "is_stranger", lit(True)
    )
    unregistered = materialize(unregistered, "strangers")

    def add_rejection_reason(df: DataFrame, is_future: Column) -> DataFrame:
        reason = (
            when(isnull("date"), "no_date")
            .when(isnull("station_id") | col("is_stranger"), "unregistered_station")
            .when(is_future, "future_date")
        )
        return lookup_join(df, unregistered, ["station_id"]).withColumn(
            "reason", reason
        )

    # Duplicates don't affect which report is latest, so only rejected reports need deduplication.
    reports = add_rejection_reason(reports, col("date") > to_date("received_at"))
    latest_reports = materialize(
        get_latest_reports(reports.filter(isnull("reason"))), "winners"
    )
    columns = [*STATION_DAY, *READING_COLUMNS, "report_id", "reason"]
    sources = [
        add_rejection_reason(observations, lit(False)).withColumn(
            "report_id", lit(None)
        ),
        reports.filter(isnotnull("reason")).distinct(),
        latest_reports.withColumn("reason", lit(None)),
    ]
    amendments = [latest_reports.select(*STATION_DAY, col("report_id").alias("winner"))]
    amendments.append(materialize(compute_net_deltas(corrections), "deltas"))
    combined = union_all(source.select(columns) for source in sources)
    combined = lookup_join(combined, amendments, STATION_DAY, shaped_like=observations)
    delta = coalesce(when(isnull("reason"), col("delta")), lit(0))
    return (
        combined.filter("winner IS NULL OR report_id IS NOT NULL")
        .withColumns({"tempAvg": col("tempAvg") + delta, "delta_sum": delta})
        .drop("winner", "delta")
    )
