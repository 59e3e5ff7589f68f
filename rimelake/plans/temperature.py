"""Queries for cold extremes and climate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimelake.plans.fragments import (
    COLD_CTE,
    DATED_CTE,
    STATION_DAYS_CTE,
    CORRECTIONS_CTE,
    STATION_MONTHS_CTE,
)
from rimelake.sources.lake import CORRECTIONS, STATIONS, WEATHER
from rimelake.weather import climate, cold
from rimelake.weather.cold import EXTREME_COLD_THRESHOLD
from rimelake.weather.corrections import find_threshold_crossings, preview_corrections
from rimelake.weather.daily import with_text_ids


def extreme_cold(
    spark: SparkSession, data_dir: str, limit: int = EXTREME_COLD_THRESHOLD
) -> DataFrame:
    """Return source observations with an average temperature at or below ``limit``."""
    return with_text_ids(cold.filter_cold_rows(WEATHER.read(spark, data_dir), limit))


EXTREME_COLD_SQL = f"WITH {COLD_CTE} SELECT * FROM cold"


def extreme_cold_spells(
    spark: SparkSession, data_dir: str, limit: int = EXTREME_COLD_THRESHOLD
) -> DataFrame:
    """Return each station's runs of consecutive extreme-cold days."""
    return cold.find_cold_spells(WEATHER.read(spark, data_dir), limit)


EXTREME_COLD_SPELLS_SQL = f"""
WITH {STATION_DAYS_CTE},
marked AS (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS run
    FROM station_days WHERE min_temp <= -820
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
       min(min_temp) AS min_temp, first(date ORDER BY min_temp, date) AS coldest_date
FROM marked GROUP BY station_id, run
"""


def extreme_cold_drift(
    spark: SparkSession, data_dir: str, limit: int = EXTREME_COLD_THRESHOLD
) -> DataFrame:
    """Return rows that differ between correcting the cold table in place and a full rebuild."""
    return find_threshold_crossings(
        WEATHER.read(spark, data_dir), CORRECTIONS.read(spark, data_dir), limit
    )


EXTREME_COLD_DRIFT_SQL = f"""
WITH {CORRECTIONS_CTE}
SELECT n.station_id, n.date, tempAvg AS old_temp, tempAvg + delta AS new_temp,
       if(tempAvg <= -820, 'stale', 'missing') AS drift
FROM weather w JOIN net n ON n.station_id = decode(w.station_id) AND n.date = w.date
WHERE (tempAvg <= -820) <> (tempAvg + delta <= -820)
"""


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each correction and return its affected row count or the reason it is a no-op."""
    return preview_corrections(
        WEATHER.read(spark, data_dir), CORRECTIONS.read(spark, data_dir)
    )


CORRECTION_OUTCOMES_SQL = f"""
WITH {DATED_CTE}, {CORRECTIONS_CTE}
SELECT c.*,
       CASE WHEN c.station_id IS NULL OR c.date IS NULL OR delta IS NULL THEN 'incomplete'
            WHEN delta = 0 THEN 'zero_delta'
            WHEN count(d.date) = 0 THEN 'no_observation'
            WHEN count(tempAvg) = 0 THEN 'no_temperature' ELSE 'applies' END AS outcome,
       count(tempAvg) FILTER (delta <> 0) AS rows_changed
FROM issued c LEFT JOIN dated d ON d.station_id = c.station_id AND d.date = c.date
GROUP BY 1, 2, 3, 4, 5
"""


def coldest_days_by_year(
    spark: SparkSession, data_dir: str, per_year: int = 10
) -> DataFrame:
    """Return the coldest station-days of each year, with station name and country."""
    observations_df = WEATHER.read(spark, data_dir)
    stations_df = STATIONS.read(spark, data_dir)
    return cold.find_coldest_days(observations_df, stations_df, per_year)


COLDEST_DAYS_BY_YEAR_SQL = f"""
WITH {STATION_DAYS_CTE}
SELECT year(date)::INT AS year,
       (row_number() OVER (PARTITION BY year(date) ORDER BY min_temp, date, station_id))::INT
           AS position,
       station_id, date, min_temp, name, country
FROM station_days LEFT JOIN stations USING (station_id)
WHERE min_temp IS NOT NULL QUALIFY position <= 10
"""


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station broke its record low for that calendar month."""
    return cold.find_record_lows(WEATHER.read(spark, data_dir))


RECORD_LOWS_SQL = f"""
WITH {STATION_DAYS_CTE},
marked AS (
    SELECT station_id, date, min_temp, min(date) OVER earlier AS first_date,
           min(struct_pack(min_temp, date)) OVER earlier AS mark
    FROM station_days WHERE min_temp IS NOT NULL
    WINDOW earlier AS (PARTITION BY station_id, month(date) ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT station_id, date, min_temp, mark.min_temp AS previous_low, mark.date AS previous_date
FROM marked WHERE min_temp < mark.min_temp AND year(date) > year(first_date)
"""


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature anomalies relative to each station's calendar-month normal."""
    return climate.compute_monthly_anomalies(WEATHER.read(spark, data_dir))


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH {STATION_MONTHS_CTE},
normals AS (
    SELECT station_id, month, count(*)::INT AS n_years, avg(mean_temp) AS normal
    FROM station_months GROUP BY ALL
)
SELECT station_id, year, month, n_days, mean_temp, n_years, normal,
       if(abs(mean_temp - normal) <= 1e-9, 0, mean_temp - normal) AS anomaly
FROM station_months JOIN normals USING (station_id, month)
"""


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's seasonally adjusted temperature trend, expressed per decade."""
    return climate.fit_temperature_trends(WEATHER.read(spark, data_dir))


STATION_TEMPERATURE_TREND_SQL = f"""
WITH {STATION_MONTHS_CTE},
centred AS (
    SELECT station_id, year, year - avg(year) OVER same AS x,
           mean_temp - avg(mean_temp) OVER same AS y
    FROM station_months WINDOW same AS (PARTITION BY station_id, month)
),
fitted AS (
    SELECT station_id, count(*)::INT AS n_months, min(year) AS first_year, max(year) AS last_year,
           10 * sum(x * y) / sum(x * x) AS trend
    FROM centred GROUP BY ALL HAVING count(*) >= 24
)
SELECT * EXCLUDE (trend), if(abs(trend) <= 1e-9, 0, trend) AS trend_per_decade FROM fitted
"""


def network_temperature_series(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute network-wide annual temperature anomalies from stations covering different years."""
    return climate.compute_network_series(WEATHER.read(spark, data_dir), iterations)


NETWORK_TEMPERATURE_SERIES_SQL = (
    f"WITH {STATION_MONTHS_CTE}, series0 AS (SELECT DISTINCT year, 0::DOUBLE AS anomaly FROM station_months)"
    + "".join(f""",
        series{step + 1} AS (
            SELECT year, count(*) AS n_values, count(DISTINCT station_id) AS n_stations,
                   avg(mean_temp - station_offset) AS anomaly
            FROM (
                SELECT *, avg(mean_temp - anomaly) OVER (PARTITION BY station_id, month)
                              AS station_offset
                FROM station_months JOIN series{step} USING (year)
            ) GROUP BY year
        )""" for step in range(10))
    + " SELECT * REPLACE (if(abs(anomaly) <= 1e-9, 0, anomaly) AS anomaly) FROM series10"
)


def approx_cold_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's extreme-cold, median and extreme-heat temperature quantiles."""
    return climate.estimate_temperature_quantiles(WEATHER.read(spark, data_dir))
