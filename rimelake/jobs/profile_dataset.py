"""Log a Parquet dataset's columns, row count, date range and an example row."""

from __future__ import annotations

import sys
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.operators.profile import describe_dataset
from rimelake.reporting import log_message
from rimelake.sources.datasets import read_dataset


def run(spark: SparkSession, dataset: str, date_column: str = "date") -> DataFrame:
    """Log and return the dataset profile, with one row per column."""
    profile = describe_dataset(read_dataset(spark, dataset), date_column)
    columns = profile.select(
        [col(name).cast("string") for name in profile.columns]
    ).collect()
    log_message(f"Columns: {len(columns)}")
    for column in columns:
        log_message(
            f"Column {column.column_name!r}: {column.data_type}, nullable {column.nullable}"
        )
    log_message(f"Rows: {columns[0].row_count}")
    log_message(f"Dates: {columns[0].min_date} to {columns[0].max_date}")
    log_message(
        f"Example: { {column.column_name: column.example_value for column in columns} }"
    )
    return profile


def _add_arguments(parameters: JobArgumentParser) -> None:
    parameters.add_argument(
        "--dataset", type=location, required=True, help="dataset to describe"
    )
    parameters.add_argument(
        "--date-column", default="date", help="column of the date range"
    )


def _execute(spark: SparkSession, options: Namespace) -> int:
    return (
        run(spark, options.dataset, options.date_column).select("row_count").first()[0]
    )


JOB = Job("profile", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
