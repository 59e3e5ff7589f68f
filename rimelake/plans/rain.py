"""Queries for rain-day and precipitation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rimelake.jobs import rain_days
from rimelake.plans.fragments import DATED_CTE, STATION_DAYS_CTE
from rimelake.sources.lake import RAIN_REQUESTS, STATIONS, WEATHER
from rimelake.weather import rain


def station_day_slice(
    spark: SparkSession,
    data_dir: str,
    station: str = rain_days.STATION,
    dates: Sequence[str] = rain_days.DATES,
) -> DataFrame:
    """Return a station's observations on the given dates, with its ID decoded to a string."""
    return rain.filter_station_dates(WEATHER.read(spark, data_dir), station, dates)


STATION_DAY_SLICE_SQL = """
SELECT date, decode(station_id) AS station_id, tempAvg, precipitation FROM weather
WHERE station_id = 'ASM00094998' AND date BETWEEN '2022-07-30' AND '2022-08-02'
"""


def rain_days_count(
    spark: SparkSession,
    data_dir: str,
    station: str = rain_days.STATION,
    dates: Sequence[str] = rain_days.DATES,
) -> DataFrame:
    """Count a station's observations with positive precipitation on the given dates."""
    return rain_days.run(spark, WEATHER.location(data_dir), station, dates)


RAIN_DAYS_COUNT_SQL = f"""
SELECT count(*) AS rain_days FROM ({STATION_DAY_SLICE_SQL}) WHERE precipitation > 0
"""


def rain_days_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, rain days and distinct rainy dates per station."""
    return rain.summarize_rain_by_station(WEATHER.read(spark, data_dir))


RAIN_DAYS_BY_STATION_SQL = """
SELECT decode(station_id) AS station_id, count(*) AS n_rows,
       count(*) FILTER (precipitation > 0) AS rain_days,
       count(DISTINCT date) FILTER (precipitation > 0) AS rain_dates
FROM weather GROUP BY ALL
"""


def rain_days_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rain days for each request, marking malformed requests as rejected."""
    return rain.count_rain_for_requests(
        RAIN_REQUESTS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


RAIN_DAYS_FOR_REQUESTS_SQL = f"""
WITH {DATED_CTE},
entries AS (SELECT DISTINCT request_id, station_id, unnest(dates) AS entry FROM rain_requests),
rejected AS (
    SELECT request_id FROM rain_requests WHERE station_id IS NULL OR dates IS NULL
    UNION
    SELECT request_id FROM entries
    WHERE (length(entry) = 10 AND try_cast(entry AS DATE)::VARCHAR = entry) IS NOT TRUE
),
matched AS (
    SELECT request_id, date, precipitation
    FROM entries e JOIN dated d ON d.station_id = e.station_id AND d.date::VARCHAR = e.entry
)
SELECT request_id, 'ok' AS status, count(date) AS matched_rows,
       count(*) FILTER (precipitation > 0) AS rain_days
FROM rain_requests LEFT JOIN matched USING (request_id)
WHERE request_id NOT IN (FROM rejected) GROUP BY ALL
UNION ALL
SELECT request_id, 'rejected', NULL, NULL FROM rejected
"""


def rain_days_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain days and precipitation by country, year and month, with subtotals."""
    return rain.summarize_rain_by_country(
        WEATHER.read(spark, data_dir), STATIONS.read(spark, data_dir)
    )


RAIN_DAYS_ROLLUP_SQL = f"""
WITH {STATION_DAYS_CTE},
measured AS (
    SELECT station_id, country, year(date)::INT AS year, month(date)::INT AS month, rain
    FROM station_days LEFT JOIN stations USING (station_id) WHERE rain IS NOT NULL
)
SELECT CASE grouping(country, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, year, month, count(DISTINCT station_id) AS n_stations, count(*) AS measured_days,
       count(*) FILTER (rain > 0) AS rain_days, sum(rain)::BIGINT AS precipitation_sum
FROM measured GROUP BY ROLLUP (country, year, month) HAVING count(*) > 0
"""


def longest_wet_and_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's longest runs of consecutive wet days and consecutive dry days."""
    return rain.find_longest_spells(WEATHER.read(spark, data_dir))


LONGEST_WET_AND_DRY_SPELLS_SQL = f"""
WITH {STATION_DAYS_CTE},
marked AS (
    SELECT station_id, date, if(rain > 0, 'wet', 'dry') AS kind,
           date - (row_number() OVER (PARTITION BY station_id, rain > 0 ORDER BY date))::INT AS run
    FROM station_days WHERE rain IS NOT NULL
),
runs AS (
    SELECT station_id, kind, count(*)::INT AS length, min(date) AS start_date, max(date) AS end_date
    FROM marked GROUP BY station_id, kind, run
)
SELECT station_id, kind, count(*) OVER (PARTITION BY station_id, kind) AS spells,
       length AS longest_days, start_date, end_date
FROM runs
QUALIFY row_number() OVER (PARTITION BY station_id, kind ORDER BY length DESC, start_date) = 1
"""


def wettest_four_days(spark: SparkSession, data_dir: str, days: int = 4) -> DataFrame:
    """Return the wettest window of ``days`` consecutive days per station and year."""
    return rain.find_wettest_periods(WEATHER.read(spark, data_dir), days)


WETTEST_FOUR_DAYS_SQL = f"""
WITH {STATION_DAYS_CTE},
periods AS (
    SELECT station_id, end_date, sum(rain)::BIGINT AS precipitation_sum,
           (count(*) FILTER (rain > 0))::INT AS rain_days
    FROM (SELECT station_id, rain, date + unnest([0, 1, 2, 3]) AS end_date FROM station_days)
    GROUP BY ALL HAVING count(rain) = 4
)
SELECT station_id, year(end_date)::INT AS year, end_date, precipitation_sum, rain_days FROM periods
QUALIFY row_number() OVER (
    PARTITION BY station_id, year(end_date) ORDER BY precipitation_sum DESC, end_date) = 1
"""
