"""Job registry and command-line dispatcher."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rimelake.jobs import (
    curate,
    enrich,
    extreme_cold,
    land,
    profile_dataset,
    query,
    rain_days,
    stream,
    table,
)
from rimelake.jobs.base import EXIT_USAGE, UsageError

MODULES = (
    land,
    profile_dataset,
    rain_days,
    extreme_cold,
    enrich,
    curate,
    table,
    stream,
    query,
)
JOBS = {module.JOB.name: module.JOB for module in MODULES}


def submit(
    name: str, arguments: Sequence[str], spark: SparkSession | None = None
) -> int:
    """Run a job by name and return its summary metric; exceptions propagate to the caller."""
    if name not in JOBS:
        raise UsageError(f"there is no job {name!r}; choose from {', '.join(JOBS)}")
    return JOBS[name].submit(arguments, spark)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job named by the first argument and return the exit code."""
    name, *job_args = (sys.argv[1:] if arguments is None else arguments) or [""]
    if name in JOBS:
        return JOBS[name].main(job_args)
    help_requested = name in ("-h", "--help")
    lines = ["usage: rimelake JOB [parameters]", "", "jobs:"]
    lines += [f"  {job.name:<14}{job.summary}" for job in JOBS.values()]
    print("\n".join(lines), file=sys.stdout if help_requested else sys.stderr)
    return 0 if help_requested else EXIT_USAGE
