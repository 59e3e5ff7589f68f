"""Run a stream over the Parquet files that arrive in an inbox, resuming from its checkpoint."""

from __future__ import annotations

import sys
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rimelake.jobs.base import Job, JobArgumentParser, location, positive
from rimelake.jobs.stores import add_store_arguments, open_store
from rimelake.sources.versioned import VersionedTable
from rimelake.streaming import users, weather
from rimelake.streaming.feed import FileStreamSource
from rimelake.weather.cold import EXTREME_COLD_THRESHOLD


def _add_arguments(parameters: JobArgumentParser) -> None:
    subparsers = parameters.add_subparsers(dest="kind", required=True)

    def add_stream_parser(
        name: str, summary: str, *table_flags: str
    ) -> JobArgumentParser:
        parser = subparsers.add_parser(name, help=summary)
        for flag in ("--inbox", "--checkpoint", *table_flags):
            parser.add_argument(flag, type=location, required=True)
        parser.add_argument(
            "--interval", help="keep running and look this often, as in '1 minute'"
        )
        parser.add_argument(
            "--max-files",
            type=positive,
            default=FileStreamSource.max_files_per_delivery,
        )
        parser.add_argument(
            "--state-partitions", type=positive, help="fixed by the first start"
        )
        return parser

    cold_parser = add_stream_parser(
        "extreme_cold", "append cold observations to a table", "--table"
    )
    cold_parser.add_argument("--limit", type=int, default=EXTREME_COLD_THRESHOLD)
    add_stream_parser(
        "land_reports", "land or quarantine late reports", "--table", "--quarantine"
    )
    add_stream_parser(
        "rain_days", "keep monthly rain-day counts from late reports", "--table"
    )
    add_store_arguments(
        add_stream_parser(
            "enrich_events", "append events with their attributes", "--table"
        )
    )
    add_store_arguments(
        add_stream_parser(
            "segment_spend", "keep hourly totals of events per segment", "--table"
        )
    )
    add_store_arguments(
        add_stream_parser("hash_upserts", "apply field writes to the store")
    )


def _start_query(spark: SparkSession, options: Namespace) -> StreamingQuery:
    source = FileStreamSource(
        spark,
        options.inbox,
        options.checkpoint,
        options.interval,
        options.max_files,
        options.state_partitions,
    )
    if options.kind == "hash_upserts":
        return users.apply_writes(source, open_store(spark, options))
    table = VersionedTable(spark, options.table)
    match options.kind:
        case "extreme_cold":
            return weather.append_cold_rows(source, table, options.limit)
        case "land_reports":
            return weather.land_reports(
                source, table, VersionedTable(spark, options.quarantine)
            )
        case "rain_days":
            return weather.count_monthly_rain(source, table)
        case "enrich_events":
            return users.enrich_events(source, open_store(spark, options), table)
        case _:
            return users.aggregate_hourly_spend(
                source, open_store(spark, options), table
            )


def _execute(spark: SparkSession, options: Namespace) -> int:
    """Run the streaming query and return the checkpoint's micro-batch count across all runs."""
    query = _start_query(spark, options)
    query.awaitTermination()
    progress = query.lastProgress
    return (
        progress["batchId"] + ("addBatch" in progress["durationMs"]) if progress else 0
    )


JOB = Job("stream", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
