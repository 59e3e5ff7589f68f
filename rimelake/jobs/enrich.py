"""Upsert user hashes into the store, then attach each user's attributes to their events."""

from __future__ import annotations

import json
import sys
from argparse import Namespace
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from rimelake.functions.keys import USER_KEYS
from rimelake.jobs.base import Job, JobArgumentParser, location
from rimelake.jobs.stores import add_store_arguments, open_store
from rimelake.reporting import log_preview
from rimelake.sources.datasets import read_dataset, write_dataset
from rimelake.sources.hash_store import HashStore, hashes_to_entries
from rimelake.sources.lake import USER_HASHES
from rimelake.users.enrichment import ATTRIBUTES, enrich_from_store

EVENT_SCHEMA = "event_id bigint, user_id bigint, amount double"
# Default hashes to upsert.
UPSERTS = {
    "user:42": {"country": "RU", "segment": "premium"},
    "user:17": {"country": "KZ", "segment": "standard"},
}

Hashes = Mapping[str, Mapping[str, str]]


def run(
    spark: SparkSession,
    events: str,
    store: HashStore,
    dump: str | None = None,
    upserts: Hashes = UPSERTS,
    fields: Sequence[str] = ATTRIBUTES,
    prefix: str = USER_KEYS.prefix,
) -> DataFrame:
    """Load the dump, if any, and the upserts into the store; log and return the enriched events."""
    events_df = read_dataset(spark, events, EVENT_SCHEMA).select(
        "event_id", "user_id", "amount"
    )
    if dump:
        store.upsert(read_dataset(spark, dump, USER_HASHES.schema))
    if upserts:
        store.upsert(hashes_to_entries(spark, upserts))
    enriched_df = enrich_from_store(events_df, store, fields, prefix)
    log_preview("Enriched events", enriched_df)
    return enriched_df


def hashes(text: str) -> Hashes:
    """Parse a JSON argument of the form ``{key: {field: value}}``; values must be strings."""
    parsed = json.loads(text)
    if not isinstance(parsed, dict) or not all(
        isinstance(fields, dict)
        and all(isinstance(value, str) for value in fields.values())
        for fields in parsed.values()
    ):
        raise ValueError("hashes must be a JSON object of objects of strings")
    return parsed


def _add_arguments(parameters: JobArgumentParser) -> None:
    add = parameters.add_argument
    add("--events", type=location, required=True, help="the events to enrich")
    add_store_arguments(parameters)
    add(
        "--dump",
        type=location,
        help="keys, fields and values to load into the store first",
    )
    add(
        "--upserts",
        type=hashes,
        default=UPSERTS,
        help="hashes to set, as JSON; {} for none",
    )
    add(
        "--fields",
        nargs="+",
        default=ATTRIBUTES,
        help="fields to attach; the first is counted",
    )
    add(
        "--prefix",
        default=USER_KEYS.prefix,
        help="what precedes a user's id in their key",
    )
    add("--output", type=location, help="folder for the enriched events")


def _execute(spark: SparkSession, options: Namespace) -> int:
    store = open_store(spark, options)
    enriched_df = run(
        spark,
        options.events,
        store,
        options.dump,
        options.upserts,
        options.fields,
        options.prefix,
    )
    if options.output:
        enriched_df = write_dataset(enriched_df, options.output)
    return enriched_df.filter(isnotnull(options.fields[0])).count()


JOB = Job("enrich", __doc__, _add_arguments, _execute)

if __name__ == "__main__":
    sys.exit(JOB.main())
