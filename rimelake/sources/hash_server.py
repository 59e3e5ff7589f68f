"""A key-value store on a Redis-compatible server, accessed from the executors.

Each task opens one connection and sends one pipeline per Arrow batch, deduplicating lookup keys
within the batch. A hot key costs one command per batch, and rows are shuffled only on request.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from rimelake.functions.columns import unique_column_name
from rimelake.functions.keys import KeyScheme
from rimelake.operators.hashes import FIELD_LIST_TYPE
from rimelake.operators.joins import row_salt
from rimelake.operators.sizing import repartition_by_size
from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

MONITORS_ENV_VAR = "HASH_STORE_MONITORS"
GROUP_ENV_VAR = "HASH_STORE_GROUP"
PASSWORD_ENV_VAR = "HASH_STORE_PASSWORD"
DISCOVERY_TIMEOUT_S = 0.5
PIPELINE_TIMEOUT_S = 30.0
# Salt buckets for key-ordered lookups: a skewed key can be spread over up to this many tasks.
KEY_SLICES = 4096

ClientFactory = Callable[[], Any]


def connect_through_monitors(replica: bool = False) -> Any:
    """Connect to the current primary, or a replica, discovered through Redis Sentinel.

    The addresses and password are read from the connecting process's environment, so they never
    appear in a query plan, serialized task or log line. Requires the ``redis`` package.
    """
    try:
        from redis.sentinel import Sentinel
    except ImportError as error:
        raise ImportError(
            "a store on a server needs the redis package on the executors"
        ) from error

    addresses = (
        item.strip().rpartition(":") for item in os.environ[MONITORS_ENV_VAR].split(",")
    )
    sentinel = Sentinel(
        [(host, int(port)) for host, _, port in addresses],
        sentinel_kwargs={"socket_timeout": DISCOVERY_TIMEOUT_S},
        socket_timeout=PIPELINE_TIMEOUT_S,
        password=os.environ.get(PASSWORD_ENV_VAR),
        decode_responses=True,
    )
    get_client = sentinel.slave_for if replica else sentinel.master_for
    return get_client(os.environ[GROUP_ENV_VAR])


class ServerHashStore:
    """A ``HashStore`` whose clients are created inside each task by the ``connect`` factory.

    Reads use the same factory as writes unless ``connect_reader`` is given. Reading from a replica
    reduces load on the primary, but replication lag may hide the latest upserts.

    Set ``in_key_order`` for stores that read key ranges from disk. Rows are then sorted by key
    before the lookup, so each batch requests one narrow range instead of scattered keys.
    """

    def __init__(
        self,
        connect: ClientFactory = connect_through_monitors,
        connect_reader: ClientFactory | None = None,
        *,
        in_key_order: bool = False,
    ) -> None:
        self._connect = connect
        self._connect_reader = connect_reader or connect
        self._in_key_order = in_key_order

    def upsert(self, entries_df: DataFrame) -> None:
        """Upsert the entries from all tasks in parallel."""
        connect = self._connect

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    _execute_pipeline(client, "hset", zip(*batch.to_pydict().values()))
            yield from ()

        valid_df = entries_df.select("key", "field", "value").dropna()
        valid_df.mapInArrow(write_batches, "sent bigint").write.format("noop").mode(
            "append"
        ).save()

    def attach(
        self, df: DataFrame, scheme: KeyScheme, fields: Sequence[str]
    ) -> DataFrame:
        """Enrich ``df`` partition by partition, fetching only the requested hash fields."""
        connect = self._connect_reader
        field_names = list(fields)

        def enrich_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    keys = batch.column("_key").dictionary_encode()
                    requests = (
                        (key, field_names) for key in keys.dictionary.to_pylist()
                    )
                    replies = _execute_pipeline(client, "hmget", requests)
                    enriched = batch.drop_columns("_key")
                    for index, field in enumerate(field_names):
                        values = pa.array(
                            [reply[index] for reply in replies], pa.string()
                        )
                        enriched = enriched.append_column(
                            field, values.take(keys.indices)
                        )
                    yield enriched

        schema = StructType(
            [*df.schema, *(StructField(name, StringType()) for name in field_names)]
        )
        keyed_df = df.withColumn("_key", scheme.key())
        if self._in_key_order:
            salt_column = unique_column_name(keyed_df, "salt")
            salted_df = keyed_df.withColumn(salt_column, row_salt(df, lit(KEY_SLICES)))
            partitioned_df = repartition_by_size(
                salted_df, "_key", salt_column, ranges=True
            )
            keyed_df = partitioned_df.drop(salt_column).sortWithinPartitions("_key")
        return keyed_df.mapInArrow(enrich_batches, schema)

    def read_hashes(self, keys_df: DataFrame) -> DataFrame:
        """Fetch all hash fields for each key."""
        connect = self._connect_reader

        def fetch_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entry_type = pa.struct([("field", pa.string()), ("value", pa.string())])
            with closing(connect()) as client:
                for batch in batches:
                    keys = batch.column("key").dictionary_encode()
                    replies = _execute_pipeline(
                        client, "hgetall", zip(keys.dictionary.to_pylist())
                    )
                    hashes = pa.array(
                        [sorted(reply.items()) for reply in replies],
                        pa.list_(entry_type),
                    )
                    yield batch.append_column("fields", hashes.take(keys.indices))

        hashes_df = keys_df.mapInArrow(
            fetch_hashes, f"{keys_df.schema.toDDL()}, fields {FIELD_LIST_TYPE}"
        )
        return hashes_df.withColumn(
            "fields", coalesce("fields", array().cast(FIELD_LIST_TYPE))
        )


def _execute_pipeline(client: Any, command: str, requests: Iterator[tuple]) -> list:
    """Run ``command`` once per argument tuple in a single round trip to the server."""
    pipeline = client.pipeline(transaction=False)
    for args in requests:
        getattr(pipeline, command)(*args)
    return pipeline.execute()
