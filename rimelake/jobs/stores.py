"""Command-line arguments for selecting a job's key-value store."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from rimelake.jobs.base import JobArgumentParser, location
from rimelake.sources.hash_server import ServerHashStore, connect_through_monitors
from rimelake.sources.hash_store import HashStore, TableHashStore


def add_store_arguments(parser: JobArgumentParser) -> None:
    """Add the mutually exclusive ``--store`` and ``--store-server`` arguments."""
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--store", type=location, help="folder of a store that needs no server"
    )
    store_group.add_argument(
        "--store-server",
        choices=["primary", "replica"],
        help="use the server that the environment names, reading from this node",
    )


def open_store(spark: SparkSession, options: Namespace) -> HashStore:
    """Return the table-backed or server-backed store selected by the options."""
    if options.store:
        return TableHashStore(spark, options.store)
    connect_reader = partial(
        connect_through_monitors, replica=options.store_server == "replica"
    )
    return ServerHashStore(connect_through_monitors, connect_reader)
