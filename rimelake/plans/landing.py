"""Queries that land or rewrite the archive and read back the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, year

from rimelake.jobs import curate
from rimelake.plans.fragments import DATED_CTE, CORRECTIONS_CTE
from rimelake.sources.datasets import land_dataset, write_dataset
from rimelake.sources.lake import LATE_REPORTS, WEATHER
from rimelake.sources.scratch import scratch_location
from rimelake.weather.daily import is_rain, station_days, with_text_ids
from rimelake.weather.landing import (
    ValidationLimits,
    land_by_year,
    land_validated,
    reload_years,
)
from rimelake.weather.revisions import append_late_reports


def land_weather_dataset(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Land the archive twice to the same destination and return the stored rows."""
    destination = destination or scratch_location(spark, "landed")
    land_dataset(spark, WEATHER.location(data_dir), destination)
    return with_text_ids(land_dataset(spark, WEATHER.location(data_dir), destination))


LAND_WEATHER_DATASET_SQL = """
SELECT decode(station_id) AS station_id, date, tempAvg, precipitation FROM weather
"""


def land_validated_weather(
    spark: SparkSession,
    data_dir: str,
    clean: str | None = None,
    quarantine: str | None = None,
    **limits: int,
) -> DataFrame:
    """Land valid rows by year, quarantine invalid rows, and count both by year and ``verdict``."""
    landed = land_validated(
        WEATHER.read(spark, data_dir),
        clean or scratch_location(spark, "clean"),
        quarantine or scratch_location(spark, "quarantine"),
        ValidationLimits(**limits),
    )
    valid = landed.clean.select("year", lit("ok").alias("verdict"))
    invalid = landed.quarantined.select(year("date").alias("year"), "verdict")
    return (
        valid.unionByName(invalid)
        .groupBy("year", "verdict")
        .agg(count("*").alias("n_rows"))
    )


LAND_VALIDATED_WEATHER_SQL = """
SELECT year(date)::INT AS year,
       CASE WHEN regexp_full_match(decode(station_id), '[A-Z0-9]{11}') IS NOT TRUE
                THEN 'bad_station'
            WHEN date IS NULL THEN 'no_date'
            WHEN tempAvg < -950 OR tempAvg > 600 THEN 'bad_temperature'
            WHEN precipitation < 0 OR precipitation > 20000 THEN 'bad_precipitation'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM weather GROUP BY ALL
"""


def reland_years(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2022, 2023),
    destination: str | None = None,
) -> DataFrame:
    """Land the archive by year, backfill ``years`` with late reports, and return yearly totals."""
    destination = destination or scratch_location(spark, "by-year")
    observations = WEATHER.read(spark, data_dir)
    land_by_year(observations, destination)
    backfill = append_late_reports(observations, LATE_REPORTS.read(spark, data_dir))
    return (
        reload_years(backfill, destination, years)
        .groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            F.sum("tempAvg").alias("temp_sum"),
            count_if(is_rain()).alias("rain_days"),
        )
    )


RELAND_YEARS_SQL = """
SELECT year(date)::INT AS year, count(*) AS n_rows, sum(tempAvg)::BIGINT AS temp_sum,
       count(*) FILTER (precipitation > 0) AS rain_days
FROM (
    SELECT date, tempAvg, precipitation FROM weather
    UNION ALL
    SELECT date, tempAvg, precipitation FROM (SELECT DISTINCT * FROM late_reports)
    WHERE year(date) IN (2022, 2023)
) GROUP BY ALL
"""


def station_day_dedup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write and return the daily table, deduplicated to one row per station and day."""
    daily = station_days(WEATHER.read(spark, data_dir))
    return write_dataset(daily, destination or scratch_location(spark, "daily"))


STATION_DAY_DEDUP_SQL = f"""
WITH {DATED_CTE}
SELECT station_id, date, count(*) AS n_rows, avg(tempAvg) AS temp_mean,
       max(precipitation) AS precipitation,
       count(DISTINCT tempAvg) > 1 OR count(DISTINCT precipitation) > 1 AS conflicting
FROM dated GROUP BY ALL
"""


def curate_daily_archive(
    spark: SparkSession,
    data_dir: str,
    daily: str | None = None,
    quarantine: str | None = None,
    **limits: int,
) -> DataFrame:
    """Publish and return the daily table with late reports and corrections, minus invalid rows."""
    daily = daily or scratch_location(spark, "daily")
    quarantine = quarantine or scratch_location(spark, "quarantine")
    return curate.run(spark, data_dir, daily, quarantine, ValidationLimits(**limits))


CURATE_DAILY_ARCHIVE_SQL = f"""
WITH {DATED_CTE}, {CORRECTIONS_CTE},
reported AS (
    SELECT decode(station_id) AS station_id, date, tempAvg, precipitation, report_id
    FROM late_reports WHERE date <= received_at::DATE
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY received_at DESC, report_id DESC) = 1
),
merged AS (
    SELECT * FROM reported
    UNION ALL SELECT *, NULL FROM dated ANTI JOIN reported USING (station_id, date)
),
corrected AS (
    SELECT *, coalesce(delta, 0) AS delta_sum, tempAvg + coalesce(delta, 0) AS temp
    FROM merged LEFT JOIN net USING (station_id, date)
    WHERE station_id IN (SELECT station_id FROM stations)
)
SELECT station_id, date, count(*) AS n_rows, avg(temp) AS temp_mean,
       max(precipitation) AS precipitation, report_id, delta_sum
FROM corrected
WHERE (temp BETWEEN -950 AND 600 AND precipitation BETWEEN 0 AND 20000) IS NOT FALSE GROUP BY ALL
"""
