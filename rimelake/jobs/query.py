"""Run a named query over the lake, log some of its rows and, if asked, write them all."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import Namespace, RawDescriptionHelpFormatter
from typing import Any

from pyspark.sql import SparkSession

from rimelake.jobs.base import Job, JobArgumentParser, UsageError, assignment, location
from rimelake.plans.catalog import discover_queries
from rimelake.reporting import log_preview
from rimelake.sources.datasets import write_dataset
from rimelake.sources.scratch import scratch_location


def keyword(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` argument, decoding the value as JSON or falling back to a string."""
    name, value = assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_arguments(parameters: JobArgumentParser) -> None:
    queries = discover_queries()
    parameters.formatter_class = RawDescriptionHelpFormatter
    parameters.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    add = parameters.add_argument
    add("name", choices=queries, metavar="NAME", help="one of the queries below")
    add("--data", type=location, required=True, help="folder of the lake's tables")
    add("--output", type=location, help="folder for the result")
    add(
        "--set",
        type=keyword,
        nargs="+",
        default=[],
        help="the query's parameters, name=value",
    )


def _execute(spark: SparkSession, options: Namespace) -> int:
    query = discover_queries()[options.name]
    try:
        bound_args = inspect.signature(query).bind(
            spark, options.data, **dict(options.set)
        )
    except TypeError as error:
        raise UsageError(f"{options.name} {error}") from None
    output_path = options.output or scratch_location(spark, "result")
    result = write_dataset(query(*bound_args.args, **bound_args.kwargs), output_path)
    log_preview(options.name, result)
    return result.count()


JOB = Job("query", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
