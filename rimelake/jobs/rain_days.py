"""Count how many of one station's observations on given dates had precipitation."""

from __future__ import annotations

import sys
from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rimelake.functions.dates import DateLike, parse_date
from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.reporting import log_preview, log_message
from rimelake.sources.datasets import create_dataframe, read_dataset
from rimelake.weather.rain import count_rain_days, filter_station_dates

# Default station and dates to query.
STATION = "ASM00094998"
DATES = ("2022-07-30", "2022-07-31", "2022-08-01", "2022-08-02")


def run(
    spark: SparkSession,
    dataset: str,
    station: str = STATION,
    dates: Iterable[DateLike] = DATES,
) -> DataFrame:
    """Log a preview of matching rows and the rain-day count; return the count as a single row."""
    filtered_df = filter_station_dates(read_dataset(spark, dataset), station, dates)
    log_preview("Selected observations", filtered_df)
    count_row = count_rain_days(filtered_df).first()
    log_message(f"Rain days: {count_row.rain_days}")
    return create_dataframe(spark, [count_row], "rain_days bigint")


def _add_arguments(parameters: JobArgumentParser) -> None:
    parameters.add_argument(
        "--dataset", type=location, required=True, help="the observations"
    )
    parameters.add_argument(
        "--station", default=STATION, help="station id, matched exactly"
    )
    parameters.add_argument(
        "--dates", type=parse_date, nargs="+", default=DATES, help="yyyy-MM-dd"
    )


def _execute(spark: SparkSession, options: Namespace) -> int:
    return run(spark, options.dataset, options.station, options.dates).first().rain_days


JOB = Job("rain_days", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
