"""Table-backed and server-backed key-value stores behave the same."""

import json
import sys
import time
import uuid
from collections import defaultdict
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from rimelake.functions.keys import USER_KEYS
from rimelake.jobs.enrich import EVENT_SCHEMA, UPSERTS
from rimelake.session import settings
from rimelake.shipping import pickle_module_by_value
from rimelake.sources import hash_server
from rimelake.sources.datasets import create_dataframe
from rimelake.sources.hash_server import ServerHashStore
from rimelake.sources.hash_store import TableHashStore, hashes_to_entries
from rimelake.sources.lake import USER_EVENTS, USER_HASHES
from rimelake.users.enrichment import enrich_from_dump, enrich_from_store
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

pickle_module_by_value(__name__)


class FakeClient:
    """Fake Redis client that writes each executed pipeline to a file, so all tasks share state."""

    def __init__(self, folder):
        self.folder, self.commands = Path(folder), []

    def pipeline(self, transaction):
        return FakeClient(self.folder)

    def hset(self, key, field, value):
        self.commands.append(["hset", key, {field: value}])

    def hmget(self, key, fields):
        self.commands.append(["hmget", key, fields])

    def hgetall(self, key):
        self.commands.append(["hgetall", key, None])

    def exchanges(self):
        return [
            json.loads(file.read_text()) for file in sorted(self.folder.glob("*.json"))
        ]

    def execute(self):
        temp_file = self.folder / f"{time.time_ns()}-{uuid.uuid4()}"
        temp_file.write_text(json.dumps(self.commands))
        temp_file.rename(temp_file.with_suffix(".json"))
        hashes = defaultdict(dict)
        for batch in self.exchanges():
            for command, key, fields in batch:
                if command == "hset":
                    hashes[key].update(fields)
        return [
            (
                [hashes[key].get(field) for field in fields]
                if command == "hmget"
                else hashes[key]
            )
            for command, key, fields in self.commands
        ]

    def close(self):
        pass


@pytest.fixture(params=["table", "server"])
def store(request, spark, tmp_path):
    if request.param == "table":
        return TableHashStore(spark, str(tmp_path))
    return ServerHashStore(partial(FakeClient, tmp_path))


def test_lookups_return_upserted_values(spark, store):
    store.upsert(hashes_to_entries(spark, UPSERTS))
    events_df = create_dataframe(spark, [(1, 42, 100.0), (2, 17, 250.0)], EVENT_SCHEMA)
    assert_rows_equal(
        enrich_from_store(events_df, store),
        [(1, 42, 100.0, "RU", "premium"), (2, 17, 250.0, "KZ", "standard")],
    )


def test_upsert_updates_only_provided_fields(spark, store):
    store.upsert(hashes_to_entries(spark, {"k": {"b": "1", "é": "1", "B": "1"}}))
    store.upsert(hashes_to_entries(spark, {"k": {"b": "2", "B": None}}))
    store.upsert(hashes_to_entries(spark, {"k": {"b": ""}}))
    expected = [("B", "1"), ("b", ""), ("é", "1")]
    assert_rows_equal(
        store.read_hashes(create_dataframe(spark, [["k"], ["missing"]], "key string")),
        [
            ("k", [{"field": field, "value": value} for field, value in expected]),
            ("missing", []),
        ],
    )


@pytest.mark.parametrize("events", [[], [(1, None, None)], [(1, 5, 1.0)] * 2])
def test_output_schema_is_stable_when_no_keys_match(spark, store, events):
    enriched_df = enrich_from_store(
        create_dataframe(spark, events, EVENT_SCHEMA), store
    )
    assert enriched_df.dtypes[-2:] == [("country", "string"), ("segment", "string")]
    assert_rows_equal(enriched_df, [(*event, None, None) for event in events])


def test_lookups_match_join_with_dump(spark, store, awkward_lake):
    events_df = USER_EVENTS.read(spark, awkward_lake)
    dump_df = USER_HASHES.read(spark, awkward_lake)
    store.upsert(dump_df)
    assert_rows_equal(
        enrich_from_store(events_df, store),
        collect_sorted_rows(enrich_from_dump(events_df, dump_df)),
    )


def test_server_lookups_are_deduplicated_per_batch(spark, tmp_path):
    events_df = spark.range(5000, numPartitions=1).selectExpr("id % 2 AS user_id")
    enriched_df = ServerHashStore(partial(FakeClient, tmp_path)).attach(
        events_df, USER_KEYS, ["a"]
    )
    assert len(collect_sorted_rows(enriched_df)) == 5000
    expected_commands = [["hmget", "user:0", ["a"]], ["hmget", "user:1", ["a"]]]
    assert FakeClient(tmp_path).exchanges() == [expected_commands]


def test_small_input_prefilters_large_store_with_broadcast_semi_join(spark):
    entry_exprs = (
        "concat('user:', id) AS key",
        "'country' AS field",
        "md5(string(id)) AS value",
    )
    store = TableHashStore.from_dump(spark.range(5000).selectExpr(*entry_exprs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        events_df = create_dataframe(spark, [(1, 7, 1.0), (2, -7, 1.0)], EVENT_SCHEMA)
        enriched_df = enrich_from_store(events_df, store, ["country"])
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(enriched_df)
        assert_rows_equal(
            enriched_df.selectExpr("event_id", "country = md5('7')"),
            [(1, True), (2, None)],
        )


def test_accumulated_upserts_are_compacted(spark, tmp_path):
    store = TableHashStore(spark, str(tmp_path), max_unfolded=2)
    for value in "edcba":
        store.upsert(hashes_to_entries(spark, {"k": {"last": value, value: "seen"}}))
        assert len(store.table.snapshot().paths) <= 3
    assert_rows_equal(
        store.dump(), [("k", "last", "a"), *(("k", field, "seen") for field in "abcde")]
    )


def test_sentinel_connection_is_configured_from_environment(monkeypatch):
    # The hosts and password are dummy values; no connection is made.
    mock_sentinel = Mock()
    monkeypatch.setitem(
        sys.modules, "redis.sentinel", SimpleNamespace(Sentinel=mock_sentinel)
    )
    monkeypatch.setenv(hash_server.MONITORS_ENV_VAR, "one.invalid:1, two.invalid:2")
    monkeypatch.setenv(hash_server.GROUP_ENV_VAR, "users")
    monkeypatch.setenv(hash_server.PASSWORD_ENV_VAR, "made-up")
    hash_server.connect_through_monitors(replica=True)
    assert mock_sentinel.call_args.args == ([("one.invalid", 1), ("two.invalid", 2)],)
    assert mock_sentinel.call_args.kwargs["password"] == "made-up"
    mock_sentinel.return_value.slave_for.assert_called_once_with("users")
