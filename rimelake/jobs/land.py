"""Land a Parquet dataset where the other jobs read it; a rerun replaces the copy."""

from __future__ import annotations

import sys
from argparse import Namespace

from pyspark.sql import SparkSession

from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.sources.datasets import land_dataset


def _add_arguments(parameters: JobArgumentParser) -> None:
    add = parameters.add_argument
    add("--source", type=location, required=True, help="dataset to copy")
    add("--destination", type=location, required=True, help="folder of the copy")


def _execute(spark: SparkSession, options: Namespace) -> int:
    return land_dataset(spark, options.source, options.destination).count()


JOB = Job("land", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
