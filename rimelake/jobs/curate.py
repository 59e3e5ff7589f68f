"""Publish the daily table from the archive, late reports, corrections and the register."""

from __future__ import annotations

import sys
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.reporting import log_preview
from rimelake.sources.lake import CORRECTIONS, LATE_REPORTS, STATIONS, WEATHER
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.curation import curate_daily
from rimelake.weather.landing import ValidationLimits


def run(
    spark: SparkSession,
    data_dir: str,
    daily: str,
    quarantine: str,
    limits: ValidationLimits = ValidationLimits(),
) -> DataFrame:
    """Overwrite both versioned tables, log quarantine counts by reason, and return daily rows."""
    inputs = [
        source.read(spark, data_dir)
        for source in (WEATHER, LATE_REPORTS, CORRECTIONS, STATIONS)
    ]
    daily_table = VersionedTable(spark, daily)
    quarantine_table = VersionedTable(spark, quarantine)
    snapshot = curate_daily(*inputs, daily_table, quarantine_table, limits)
    log_preview("Quarantined rows", quarantine_table.read().groupBy("reason").count())
    return daily_table.read(snapshot.snapshot_id)


def _add_arguments(parameters: JobArgumentParser) -> None:
    add = parameters.add_argument
    add("--data", type=location, required=True, help="folder of the lake's tables")
    add(
        "--daily",
        type=location,
        required=True,
        help="folder of the versioned daily table",
    )
    add(
        "--quarantine",
        type=location,
        required=True,
        help="folder of the versioned quarantine",
    )
    for name, default in asdict(ValidationLimits()).items():
        add(f"--{name.replace('_', '-')}", type=int, default=default, help="in tenths")


def _execute(spark: SparkSession, options: Namespace) -> int:
    limits = ValidationLimits(
        *(getattr(options, name) for name in asdict(ValidationLimits()))
    )
    return run(spark, options.data, options.daily, options.quarantine, limits).count()


JOB = Job("curate", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
