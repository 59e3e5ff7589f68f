"""Load, change, roll back, maintain or export a versioned table of observations."""

from __future__ import annotations

import sys
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from rimelake.jobs.base import Job, JobArgumentParser, assignment, location, positive
from rimelake.reporting import log_preview, log_message
from rimelake.sources.datasets import read_dataset, write_dataset
from rimelake.sources.lake import (
    CORRECTIONS,
    LATE_REPORTS,
    STATIONS,
    WEATHER,
    LakeTable,
)
from rimelake.sources.upkeep import compact, expire_snapshots
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.corrections import apply_batches, withdraw_batch
from rimelake.weather.revisions import delete_unregistered, merge_reports


def _add_arguments(parameters: JobArgumentParser) -> None:
    parameters.add_argument(
        "location", type=location, help="folder of the versioned table"
    )
    subparsers = parameters.add_subparsers(dest="action", required=True)

    def add_parser_with_input(
        name: str, summary: str, input_help: str
    ) -> JobArgumentParser:
        parser = subparsers.add_parser(name, help=summary)
        parser.add_argument("input", type=location, help=input_help)
        return parser

    add_parser_with_input("load", "create or replace the table", "the observations")
    update = subparsers.add_parser(
        "update", help="set columns of the rows that meet a condition"
    )
    update.add_argument(
        "--set", type=assignment, nargs="+", required=True, help="column=SQL"
    )
    update.add_argument("--where", required=True, help="a condition in Spark SQL")
    add_parser_with_input(
        "correct", "apply the batches that the table lacks", "the corrections"
    )
    withdraw = add_parser_with_input(
        "withdraw", "take one batch back", "the corrections"
    )
    withdraw.add_argument("--batch", type=int, required=True)
    add_parser_with_input(
        "merge", "upsert late and revised observations", "the late reports"
    )
    add_parser_with_input(
        "prune", "delete the rows of unregistered stations", "the station register"
    )
    rollback = subparsers.add_parser(
        "rollback", help="make an earlier snapshot current"
    )
    rollback.add_argument("snapshot_id", type=int)
    maintain = subparsers.add_parser(
        "maintain", help="merge small files and expire old snapshots"
    )
    maintain.add_argument(
        "--keep", type=positive, required=True, help="snapshots to keep"
    )
    export = subparsers.add_parser(
        "export", help="write one snapshot as a plain dataset"
    )
    export.add_argument("output", type=location, help="folder of the dataset")
    export.add_argument("--snapshot-id", type=int, help="by default the current one")
    subparsers.add_parser("history", help="only log the newest snapshots")


def _execute(spark: SparkSession, options: Namespace) -> int:
    table = VersionedTable(spark, options.location)

    def read_input(lake_table: LakeTable) -> DataFrame:
        return read_dataset(spark, options.input, lake_table.schema)

    match options.action:
        case "load":
            table.replace(read_input(WEATHER))
        case "update":
            table.update(
                {name: expr(sql) for name, sql in options.set}, expr(options.where)
            )
        case "correct":
            apply_batches(table, read_input(CORRECTIONS))
        case "withdraw":
            withdraw_batch(table, read_input(CORRECTIONS), options.batch)
        case "merge":
            merge_reports(table, read_input(LATE_REPORTS))
        case "prune":
            delete_unregistered(table, read_input(STATIONS))
        case "rollback":
            table.rollback(options.snapshot_id)
        case "maintain":
            compact(table)
            log_message(
                f"Expired {expire_snapshots(table, options.keep).snapshots} snapshots"
            )
        case "export":
            return write_dataset(
                table.read(options.snapshot_id), options.output
            ).count()
    log_preview("Newest snapshots", table.history().orderBy(desc("version")))
    return table.read().count()


JOB = Job("table", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
