"""Common table expressions shared by the reference SQL of several queries."""

DATED_CTE = """
dated AS (
    SELECT decode(station_id) AS station_id, date, tempAvg, precipitation
    FROM weather WHERE station_id IS NOT NULL AND date IS NOT NULL
)"""

STATION_DAYS_CTE = f"""{DATED_CTE},
station_days AS (
    SELECT station_id, date, avg(tempAvg) AS temp, min(tempAvg) AS min_temp,
           max(precipitation) FILTER (precipitation >= 0) AS rain
    FROM dated GROUP BY ALL
)"""

STATION_MONTHS_CTE = f"""{STATION_DAYS_CTE},
station_months AS (
    SELECT station_id, year(date)::INT AS year, month(date)::INT AS month,
           count(temp)::INT AS n_days, avg(temp) AS mean_temp
    FROM station_days GROUP BY ALL HAVING count(temp) >= 20
)"""

COLD_CTE = """
cold AS (SELECT decode(station_id) AS station_id, date, tempAvg FROM weather WHERE tempAvg <= -820)
"""

CORRECTIONS_CTE = """
issued AS (SELECT DISTINCT correction_id, batch_no, station_id, date, delta FROM corrections),
net AS (SELECT station_id, date, sum(delta)::BIGINT AS delta FROM issued GROUP BY ALL)
"""

LATEST_REPORTS_CTE = """
winners AS (
    SELECT decode(station_id) AS station_id, date, tempAvg, precipitation, report_id
    FROM late_reports WHERE station_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY received_at DESC, report_id DESC) = 1
)"""

DISTANCES_CTE = """
located AS (
    SELECT station_id, radians(latitude) AS phi, radians(longitude) AS lam FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2))))::BIGINT AS distance_m
    FROM located a JOIN located b ON a.station_id <> b.station_id
)"""

LOOKUPS_CTE = """
lookups AS (
    SELECT e.*, c.value AS country, s.value AS segment
    FROM user_events e
    LEFT JOIN user_hashes c ON c.key = 'user:' || e.user_id AND c.field = 'country'
    LEFT JOIN user_hashes s ON s.key = 'user:' || e.user_id AND s.field = 'segment'
),
enriched AS (SELECT DISTINCT * FROM lookups)
"""

UPDATED_STORE_CTE = """
entries AS (
    SELECT key, field, value, written_at, write_id FROM hash_writes WHERE value IS NOT NULL
    UNION SELECT key, field, value, NULL, NULL FROM user_hashes
),
store AS (
    SELECT key, field, value, write_id FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY key, field ORDER BY written_at DESC NULLS LAST, write_id DESC) = 1
)"""
