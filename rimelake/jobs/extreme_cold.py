"""Save extreme-cold observations as a versioned table and correct one station-day in it."""

from __future__ import annotations

import sys
from argparse import Namespace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rimelake.functions.dates import DateLike, parse_date
from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.reporting import log_preview, log_message
from rimelake.sources.datasets import read_dataset
from rimelake.sources.versioned import VersionedTable, table_name
from rimelake.weather.cold import (
    EXTREME_COLD_THRESHOLD,
    filter_cold_rows,
    save_cold_table,
)
from rimelake.weather.corrections import correct_station_day

TABLE = "weather.extreme_cold"
# Default correction: add one degree to a single station-day.
STATION = "AYM00089606"
DATE = "1997-07-27"
INCREMENT = 10


class TableVersions(NamedTuple):
    """Table snapshots from after and before the correction."""

    current: DataFrame
    previous: DataFrame


def run(
    spark: SparkSession,
    dataset: str,
    warehouse: str,
    table: str = TABLE,
    limit: int = EXTREME_COLD_THRESHOLD,
    station: str = STATION,
    date: DateLike = DATE,
    increment: int = INCREMENT,
) -> TableVersions:
    """Overwrite the table, apply the correction, and log and return both versions.

    The table is rebuilt first, so the increment doesn't accumulate over reruns.
    """
    correction_date = parse_date(date)
    cold_table = VersionedTable.in_warehouse(spark, warehouse, table)
    save_cold_table(cold_table, filter_cold_rows(read_dataset(spark, dataset), limit))
    base_snapshot_id = cold_table.snapshot().snapshot_id
    log_message(f"Saved {table} as snapshot {base_snapshot_id}")
    correct_station_day(cold_table, station, correction_date, increment)

    versions = TableVersions(
        current=cold_table.read(), previous=cold_table.read(base_snapshot_id)
    )
    log_preview("Current version", versions.current)
    log_preview("Previous version", versions.previous)
    return versions


def _add_arguments(parameters: JobArgumentParser) -> None:
    add = parameters.add_argument
    add("--dataset", type=location, required=True, help="the observations")
    add(
        "--warehouse",
        type=location,
        required=True,
        help="folder of the versioned tables",
    )
    add("--table", type=table_name, default=TABLE, help="namespace.table")
    add(
        "--limit",
        type=int,
        default=EXTREME_COLD_THRESHOLD,
        help="highest temperature kept, in tenths",
    )
    add("--station", default=STATION, help="station to correct")
    add("--date", type=parse_date, default=DATE, help="day to correct, as yyyy-MM-dd")
    add("--increment", type=int, default=INCREMENT, help="tenths of a degree to add")


def _execute(spark: SparkSession, options: Namespace) -> int:
    return run(spark, **vars(options)).current.count()


JOB = Job("extreme_cold", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
