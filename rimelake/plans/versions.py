"""Queries that build versioned weather tables, modify them, and read their snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from rimelake.jobs import extreme_cold
from rimelake.operators.joins import union_all
from rimelake.plans.fragments import COLD_CTE, CORRECTIONS_CTE, LATEST_REPORTS_CTE
from rimelake.sources.lake import CORRECTIONS, LATE_REPORTS, STATIONS, WEATHER
from rimelake.sources.scratch import scratch_location
from rimelake.sources.upkeep import compact, diff_snapshots, expire_snapshots
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.cold import (
    EXTREME_COLD_THRESHOLD,
    filter_cold_rows,
    save_cold_table,
)
from rimelake.weather.corrections import apply_batches, withdraw_batch
from rimelake.weather.daily import with_text_ids
from rimelake.weather.revisions import (
    delete_unregistered,
    merge_reports,
    refresh_cold_table,
)


def extreme_cold_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    **job_kwargs: str | int,
) -> DataFrame:
    """Run the extreme-cold job and return the table's rows before and after the correction."""
    warehouse = warehouse or scratch_location(spark, "warehouse")
    versions = extreme_cold.run(
        spark, WEATHER.location(data_dir), warehouse, **job_kwargs
    )
    return with_text_ids(
        union_all(
            df.select(lit(name).alias("version"), "*")
            for name, df in versions._asdict().items()
        )
    )


EXTREME_COLD_VERSIONS_SQL = f"""
WITH {COLD_CTE}
SELECT 'current' AS version, station_id, date,
       if(station_id = 'AYM00089606' AND date = '1997-07-27', tempAvg + 10, tempAvg) AS tempAvg
FROM cold
UNION ALL SELECT 'previous', * FROM cold
"""


def version_history(spark: SparkSession, data_dir: str, num_runs: int = 2) -> DataFrame:
    """Return the cold table's history and per-snapshot metrics after ``num_runs`` job runs."""
    warehouse = scratch_location(spark, "warehouse")
    for _ in range(num_runs):
        extreme_cold.run(spark, WEATHER.location(data_dir), warehouse)
    table = VersionedTable.in_warehouse(spark, warehouse, extreme_cold.TABLE)
    metrics_df = union_all(
        table.read(snapshot.snapshot_id).agg(
            lit(snapshot.version).alias("version"), *_summary_aggregates()
        )
        for snapshot in table.snapshots()
    )
    columns = ["version", "operation", "row_count", "temp_sum", "is_current"]
    history_df = table.history().join(metrics_df, "version")
    return history_df.select(*columns, "snapshot_id", "parent_id", "made_current_at")


def version_replace_table(
    spark: SparkSession, data_dir: str, new_threshold: int = -800
) -> DataFrame:
    """Replace the cold table using a new threshold and schema, and return both snapshots."""
    observations_df = WEATHER.read(spark, data_dir)
    table = _create_cold_table(observations_df)
    save_cold_table(
        table,
        filter_cold_rows(
            observations_df, new_threshold, tuple(observations_df.columns)
        ),
    )
    before_df, after_df = (
        table.read(snapshot.snapshot_id).select(
            lit(snapshot.version).alias("version"), "*"
        )
        for snapshot in table.snapshots()
    )
    return with_text_ids(before_df.unionByName(after_df, allowMissingColumns=True))


VERSION_REPLACE_TABLE_SQL = f"""
WITH {COLD_CTE}
SELECT 0 AS version, *, NULL::INT AS precipitation FROM cold
UNION ALL
SELECT 1, decode(station_id), date, tempAvg, precipitation FROM weather WHERE tempAvg <= -800
"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between the corrected cold table and its initial snapshot."""
    table = _create_cold_table(WEATHER.read(spark, data_dir))
    initial_snapshot = table.snapshot()
    apply_batches(table, CORRECTIONS.read(spark, data_dir), together=True)
    return with_text_ids(diff_snapshots(table, initial_snapshot.snapshot_id))


CORRECTED_COLD_TABLE_SQL = f"""
WITH {COLD_CTE}, {CORRECTIONS_CTE}
SELECT station_id, date, (tempAvg + coalesce(delta, 0))::INT AS tempAvg
FROM cold LEFT JOIN net USING (station_id, date)
"""

VERSION_DIFF_SQL = f"""
WITH {COLD_CTE}
SELECT station_id, date, tempAvg, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_after
FROM (
    SELECT *, false AS is_new FROM cold UNION ALL SELECT *, true FROM ({CORRECTED_COLD_TABLE_SQL})
)
GROUP BY ALL HAVING rows_before <> rows_after
"""


def version_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use time travel to compute cold table metrics initially and after each correction batch."""
    table = _create_cold_table(WEATHER.read(spark, data_dir))
    snapshots_by_batch = {None: table.snapshot()} | apply_batches(
        table, CORRECTIONS.read(spark, data_dir)
    )
    return union_all(
        table.read(snapshot.snapshot_id).agg(
            lit(step).alias("step"),
            lit(batch_no).cast("int").alias("batch_no"),
            *_summary_aggregates(),
            F.min("tempAvg").alias("min_temp"),
            count_if(col("tempAvg") > EXTREME_COLD_THRESHOLD).alias("above_limit"),
        )
        for step, (batch_no, snapshot) in enumerate(snapshots_by_batch.items())
    )


VERSION_TIME_TRAVEL_SQL = f"""
WITH {COLD_CTE}, {CORRECTIONS_CTE},
steps AS (
    SELECT (row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1)::INT AS step, batch_no
    FROM (SELECT batch_no FROM issued UNION SELECT NULL)
),
states AS (
    SELECT step, (tempAvg + coalesce((
        SELECT sum(delta) FROM issued i
        WHERE i.station_id = c.station_id AND i.date = c.date AND i.batch_no <= s.batch_no
    ), 0))::INT AS temp
    FROM steps s, cold c
)
SELECT step, batch_no, count(temp) AS row_count, coalesce(sum(temp), 0)::BIGINT AS temp_sum,
       min(temp) AS min_temp, count(*) FILTER (temp > -820) AS above_limit
FROM steps LEFT JOIN states USING (step) GROUP BY ALL
"""


def version_rollback(
    spark: SparkSession, data_dir: str, batch_no: int = 2
) -> DataFrame:
    """Apply all correction batches, revert batch ``batch_no``, and return the cold table."""
    table = _create_cold_table(WEATHER.read(spark, data_dir))
    corrections_df = CORRECTIONS.read(spark, data_dir)
    apply_batches(table, corrections_df)
    withdraw_batch(table, corrections_df, batch_no)
    return with_text_ids(table.read())


VERSION_ROLLBACK_SQL = f"""
WITH {COLD_CTE}, {CORRECTIONS_CTE},
upheld AS (
    SELECT station_id, date, sum(delta) AS delta FROM issued WHERE batch_no <> 2 GROUP BY ALL
)
SELECT station_id, date, (tempAvg + coalesce(delta, 0))::INT AS tempAvg
FROM cold LEFT JOIN upheld USING (station_id, date)
"""


def version_concurrent_updates(
    spark: SparkSession, data_dir: str, split_after_batch: int = 2
) -> DataFrame:
    """Return the cold table after two writers apply batches from the same base snapshot.

    The second writer hits a commit conflict and retries against the first writer's snapshot.
    """
    first_writer = _create_cold_table(WEATHER.read(spark, data_dir))
    second_writer = VersionedTable(spark, first_writer.location)
    base_snapshot = second_writer.snapshot()
    corrections_df = CORRECTIONS.read(spark, data_dir)
    is_early_batch = col("batch_no") <= split_after_batch
    apply_batches(
        first_writer,
        corrections_df.filter(is_early_batch),
        together=True,
        base=base_snapshot,
    )
    apply_batches(
        second_writer,
        corrections_df.filter(~is_early_batch),
        together=True,
        base=base_snapshot,
    )
    return with_text_ids(first_writer.read())


VERSION_CONCURRENT_UPDATES_SQL = CORRECTED_COLD_TABLE_SQL


def version_compact_and_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the corrected cold table, expire its older snapshots, then reopen and read it."""
    table = _create_cold_table(WEATHER.read(spark, data_dir))
    apply_batches(table, CORRECTIONS.read(spark, data_dir))
    compact(table)
    expire_snapshots(table, keep=1)
    return with_text_ids(VersionedTable(spark, table.location).read())


VERSION_COMPACT_AND_EXPIRE_SQL = CORRECTED_COLD_TABLE_SQL


def extreme_cold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late reports into the cold table and return the inserts, updates and deletes."""
    table = _create_cold_table(WEATHER.read(spark, data_dir))
    return refresh_cold_table(table, LATE_REPORTS.read(spark, data_dir))


EXTREME_COLD_REFRESH_SQL = f"""
WITH {COLD_CTE}, {LATEST_REPORTS_CTE},
revised AS (
    SELECT station_id, date, count(c.tempAvg) AS rows_before, min(c.tempAvg) AS old_temp,
           if(w.tempAvg <= -820, w.tempAvg, NULL) AS new_temp
    FROM winners w LEFT JOIN cold c USING (station_id, date) GROUP BY ALL
)
SELECT station_id, date,
       CASE WHEN rows_before = 0 THEN 'insert' WHEN new_temp IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       rows_before, old_temp, new_temp
FROM revised WHERE rows_before > 0 OR new_temp IS NOT NULL
"""


def apply_correction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a correction run after one batch, resume it, and return the full archive table."""
    table = _create_archive_table(spark, data_dir)
    corrections_df = CORRECTIONS.read(spark, data_dir)
    apply_batches(table, corrections_df, stop_after=1)
    reopened_table = VersionedTable(spark, table.location)
    apply_batches(reopened_table, corrections_df)
    return with_text_ids(reopened_table.read())


APPLY_CORRECTION_BATCHES_SQL = f"""
WITH {CORRECTIONS_CTE}
SELECT decode(w.station_id) AS station_id, w.date, (tempAvg + coalesce(delta, 0))::INT AS tempAvg,
       precipitation
FROM weather w LEFT JOIN net n ON n.station_id = decode(w.station_id) AND n.date = w.date
"""


def merge_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and revised observations, and return the full archive table."""
    table = _create_archive_table(spark, data_dir)
    merge_reports(table, LATE_REPORTS.read(spark, data_dir))
    columns = ["station_id", "date", "tempAvg", "precipitation", "report_id"]
    return with_text_ids(table.read().select(columns))


MERGE_LATE_REPORTS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT * FROM winners
UNION ALL
SELECT decode(w.station_id), w.date, w.tempAvg, w.precipitation, NULL
FROM weather w ANTI JOIN winners r ON r.station_id = decode(w.station_id) AND r.date = w.date
"""


def delete_unregistered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unregistered stations' rows and return per-station row counts before and after."""
    table = _create_archive_table(spark, data_dir)
    initial_snapshot = table.snapshot()
    delete_unregistered(table, STATIONS.read(spark, data_dir))
    before_df = table.read(initial_snapshot.snapshot_id).withColumn(
        "is_after", lit(False)
    )
    after_df = table.read().withColumn("is_after", lit(True))
    return with_text_ids(
        before_df.unionByName(after_df)
        .groupBy("station_id")
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )
    )


DELETE_UNREGISTERED_STATIONS_SQL = """
SELECT decode(w.station_id) AS station_id, count(*) AS rows_before,
       count(s.station_id) AS rows_after
FROM weather w LEFT JOIN stations s ON s.station_id = decode(w.station_id) GROUP BY w.station_id
"""


def _create_cold_table(observations_df: DataFrame) -> VersionedTable:
    spark = observations_df.sparkSession
    table = VersionedTable(spark, scratch_location(spark, "extreme-cold"))
    save_cold_table(table, filter_cold_rows(observations_df))
    return table


def _create_archive_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = VersionedTable(spark, scratch_location(spark, "archive"))
    table.replace(WEATHER.read(spark, data_dir))
    return table


def _summary_aggregates() -> list[Column]:
    temp_sum = coalesce(F.sum("tempAvg"), lit(0))
    return [count("*").alias("row_count"), temp_sum.alias("temp_sum")]
