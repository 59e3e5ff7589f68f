"""Update versioned tables by upserting late reports and deleting unregistered stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from rimelake.operators.joins import lookup_join, prefilter
from rimelake.sources.scratch import materialize
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import TableChange, KeyBitmap, VersionedTable
from rimelake.weather.cold import EXTREME_COLD_THRESHOLD, filter_cold_rows
from rimelake.weather.daily import STATION_DAY, station_day_bitmap, with_text_ids

# Deduplication keeps the report that sorts highest on these columns for each station-day.
PRECEDENCE_COLUMNS = ("received_at", "report_id")
READING_COLUMNS = ("tempAvg", "precipitation")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each station-day, even if its readings are null."""
    return (
        reports.dropna(subset=STATION_DAY)
        .groupBy(STATION_DAY)
        .agg(F.max(struct(*PRECEDENCE_COLUMNS, *READING_COLUMNS)).alias("winner"))
        .select(*STATION_DAY, "winner.*")
    )


def append_late_reports(observations: DataFrame, reports: DataFrame) -> DataFrame:
    """Append the distinct late reports to the observations without replacing existing rows."""
    return observations.unionByName(reports.distinct().select(observations.columns))


def merge_reports(archive: VersionedTable, reports: DataFrame) -> Snapshot:
    """Upsert the latest report for each station-day, replacing all existing rows for that key.

    Merged rows keep their ``received_at`` and ``report_id``. A report that isn't newer than the one
    stored is skipped, so the merge is idempotent and batches can be applied in any order.
    """
    latest_reports = materialize(get_latest_reports(reports), "winners")

    def plan_merge(base: Snapshot) -> TableChange | None:
        updates = latest_reports
        if set(PRECEDENCE_COLUMNS) <= set(base.schema.names):
            updates = materialize(
                _filter_newer_reports(latest_reports, archive.read(base.snapshot_id)),
                "winners",
            )
            if updates.isEmpty():
                return None
        return archive.merging(
            base, updates.select(STATION_DAY), station_day_bitmap(), updates
        )

    return archive.commit(plan_merge)


def refresh_cold_table(
    table: VersionedTable, reports: DataFrame, threshold: int = EXTREME_COLD_THRESHOLD
) -> DataFrame:
    """Incrementally refresh an extreme-cold table from late reports, without reading the archive.

    Returns the change to each station-day, derived by comparing the snapshots before and after.
    """
    latest_reports = materialize(get_latest_reports(reports), "winners")
    revised_keys = latest_reports.select(STATION_DAY)
    cold_rows = filter_cold_rows(latest_reports, threshold)
    snapshot = table.commit(
        lambda base: table.merging(base, revised_keys, station_day_bitmap(), cold_rows)
    )

    def summarize_revised_days(
        snapshot_id: int, count_col: str, temp_col: str
    ) -> DataFrame:
        grouped = prefilter(table.read(snapshot_id), revised_keys).groupBy(STATION_DAY)
        return grouped.agg(
            count("*").alias(count_col), F.min("tempAvg").alias(temp_col)
        )

    action = (
        when(isnull("rows_before"), "insert")
        .when(isnull("rows_after"), "delete")
        .otherwise("update")
    )
    before = summarize_revised_days(snapshot.parent_id, "rows_before", "old_temp")
    after = summarize_revised_days(snapshot.snapshot_id, "rows_after", "new_temp")
    return with_text_ids(
        revised_keys.join(before, STATION_DAY, "left")
        .join(after, STATION_DAY, "left")
        .dropna(how="all", subset=["rows_before", "rows_after"])
        .select(
            *STATION_DAY, action.alias("action"), "rows_before", "old_temp", "new_temp"
        )
        .fillna({"rows_before": 0})
    )


def delete_unregistered(archive: VersionedTable, stations: DataFrame) -> Snapshot:
    """Delete rows with a null or unregistered station id; no snapshot is created if none match."""
    registered_ids = stations.select("station_id")
    station_bitmap = KeyBitmap(
        struct(col("station_id").cast("binary").alias("id")), lit(1)
    )

    def plan_delete(base: Snapshot) -> TableChange | None:
        unchanged, rows_to_rewrite, hot_keys = archive.split_by_keys(
            base, registered_ids, station_bitmap, others=True
        )
        if rows_to_rewrite is None:
            return None
        registered_rows = lookup_join(
            rows_to_rewrite, registered_ids, ["station_id"], "semi", hot=hot_keys
        )
        return TableChange("delete", unchanged, [registered_rows])

    return archive.commit(plan_delete)


def _filter_newer_reports(latest_reports: DataFrame, archive: DataFrame) -> DataFrame:
    precedence = struct(*PRECEDENCE_COLUMNS)
    stored_reports = archive.dropna(subset=["report_id"]).select(
        *STATION_DAY, precedence.alias("stored")
    )
    joined = latest_reports.join(stored_reports, STATION_DAY, "left")
    return joined.filter(isnull("stored") | (precedence > col("stored"))).drop("stored")
