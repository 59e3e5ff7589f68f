"""Queries for dataset profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimelake.jobs import profile_dataset
from rimelake.operators.joins import union_all
from rimelake.operators.profile import column_stats, dataset_overview
from rimelake.operators.ranking import top_n_rows
from rimelake.operators.sampling import sample_per_group
from rimelake.plans.fragments import DATED_CTE
from rimelake.reporting import PREVIEW_ROWS, log_preview
from rimelake.sources.lake import STATIONS, TABLES, WEATHER
from rimelake.weather import quality
from rimelake.weather.daily import with_text_ids


def profile_weather_dataset(
    spark: SparkSession, data_dir: str, date_column: str = "date"
) -> DataFrame:
    """Return the weather dataset's schema, row count, date range and one sample row."""
    return profile_dataset.run(spark, WEATHER.location(data_dir), date_column)


def preview_first_rows(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Log and return the earliest observations by date, independent of file order."""
    sort_columns = ["date", "station_id", "tempAvg", "precipitation"]
    preview_df = with_text_ids(
        top_n_rows(WEATHER.read(spark, data_dir), sort_columns, limit)
    )
    log_preview("First observations", preview_df, limit)
    return preview_df


PREVIEW_FIRST_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY date, w.station_id, tempAvg, precipitation))::INT AS position,
       decode(w.station_id) AS station_id, date, tempAvg, precipitation
FROM weather w QUALIFY position <= 10
"""


def profile_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake table's column count, row count, distinct row count and date range."""
    return union_all(
        dataset_overview(table.name, table.read(spark, data_dir), table.time_column)
        for table in TABLES
    )


PROFILE_ALL_DATASETS_SQL = "UNION ALL".join(f"""
    SELECT '{table.name}' AS dataset,
           (SELECT count(*) FROM (DESCRIBE {table.name}))::INT AS column_count,
           count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table.name})) AS distinct_rows,
           min({table.time_column or "NULL"}::DATE) AS min_date,
           max({table.time_column or "NULL"}::DATE) AS max_date
    FROM {table.name}
    """ for table in TABLES)


def profile_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of each weather column."""
    return column_stats(WEATHER.read(spark, data_dir))


PROFILE_COLUMN_STATS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
    FROM (SELECT * REPLACE (decode(station_id) AS station_id) FROM weather)
    """ for name in ("station_id", "date", "tempAvg", "precipitation"))


def profile_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's date range, completeness and longest gap, even if it has no data."""
    return quality.compute_station_coverage(
        WEATHER.read(spark, data_dir), STATIONS.read(spark, data_dir)
    )


PROFILE_STATION_COVERAGE_SQL = f"""
WITH {DATED_CTE},
stepped AS (
    SELECT station_id, date, date - lag(date) OVER (PARTITION BY station_id ORDER BY date) AS step
    FROM dated
)
SELECT coalesce(d.station_id, s.station_id) AS station_id,
       s.station_id IS NOT NULL AS registered,
       count(date) AS n_rows, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0) AS missing_days,
       greatest(max(step) - 1, 0) AS longest_gap
FROM stepped d FULL JOIN stations s ON d.station_id = s.station_id GROUP BY 1, 2
"""


def unregistered_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed station IDs missing from the stations table, with any likely match."""
    return quality.find_unregistered_ids(
        WEATHER.read(spark, data_dir), STATIONS.read(spark, data_dir)
    )


UNREGISTERED_STATION_IDS_SQL = """
SELECT station_id, n_rows, (
    SELECT if(count(*) = 1, min(s.station_id), NULL) FROM stations s
    WHERE upper(regexp_replace(s.station_id, '[^A-Za-z0-9]', '', 'g'))
        = nullif(upper(regexp_replace(w.station_id, '[^A-Za-z0-9]', '', 'g')), '')
) AS likely_id
FROM (SELECT decode(station_id) AS station_id, count(*) AS n_rows FROM weather GROUP BY ALL) w
ANTI JOIN stations USING (station_id) WHERE station_id IS NOT NULL
"""


def approx_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts, per year and overall."""
    return quality.estimate_cardinality(WEATHER.read(spark, data_dir))


def sample_station_rows(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible stratified sample of up to ``size`` rows per station."""
    sample_df = sample_per_group(
        WEATHER.read(spark, data_dir), "station_id", size, seed
    )
    return with_text_ids(sample_df).withColumnRenamed("group_rows", "station_rows")


def clip_temperature_outliers(
    spark: SparkSession, data_dir: str, sigmas: int = 3
) -> DataFrame:
    """Return sigma-clipped temperature ranges per station and calendar month."""
    return quality.compute_clipped_temperature_ranges(
        WEATHER.read(spark, data_dir), sigmas
    )
