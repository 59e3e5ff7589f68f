"""Query that runs the lake's core jobs sequentially, simulating a scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimelake.jobs.catalog import submit
from rimelake.plans.fragments import COLD_CTE, LOOKUPS_CTE
from rimelake.plans.rain import RAIN_DAYS_COUNT_SQL
from rimelake.sources import storage
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.lake import USER_EVENTS, USER_HASHES, WEATHER
from rimelake.sources.scratch import scratch_location


def run_jobs_by_name(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Submit the landing, weather and enrichment jobs by name and return each result metric."""
    work_dir = work_dir or scratch_location(spark, "jobs")
    landing_path, warehouse_path, store_path = (
        storage.join(work_dir, name) for name in ("weather", "warehouse", "store")
    )
    events_path = USER_EVENTS.location(data_dir)
    dump_path = USER_HASHES.location(data_dir)
    args_by_job = {
        "land": ["--source", WEATHER.location(data_dir), "--destination", landing_path],
        "profile": ["--dataset", landing_path],
        "rain_days": ["--dataset", landing_path],
        "extreme_cold": ["--dataset", landing_path, "--warehouse", warehouse_path],
        "enrich": ["--events", events_path, "--dump", dump_path, "--store", store_path],
    }
    results = [(name, submit(name, args, spark)) for name, args in args_by_job.items()]
    return create_dataframe(spark, results, "job string, result bigint")


RUN_JOBS_BY_NAME_SQL = f"""
WITH {COLD_CTE}, {LOOKUPS_CTE}
SELECT 'land' AS job, count(*) AS result FROM weather
UNION ALL SELECT 'profile', count(*) FROM weather
UNION ALL SELECT 'rain_days', rain_days FROM ({RAIN_DAYS_COUNT_SQL})
UNION ALL SELECT 'extreme_cold', count(*) FROM cold
UNION ALL SELECT 'enrich', count(*) FROM lookups WHERE country IS NOT NULL OR user_id IN (42, 17)
"""
