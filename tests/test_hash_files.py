"""Lookups through a client that reads hashes from shared files."""

import json
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from rimelake.plans.users import kv_enrich_lookup
from rimelake.session import settings
from rimelake.shipping import pickle_module_by_value
from rimelake.sources.hash_files import FileClient, export_hashes
from rimelake.sources.hash_server import ServerHashStore
from rimelake.sources.hash_store import hashes_to_entries
from rimelake.users.enrichment import enrich_from_store
from tests.support import assert_rows_equal, measure_max_task_share, write_lake

pickle_module_by_value(__name__)


class RecordingClient(FileClient):
    """File client that logs the keys of each pipeline execution to a separate file."""

    def __init__(self, uri, log_dir):
        super().__init__(uri)
        self.notes = log_dir

    def execute(self):
        keys = [key for key, _ in self._requests]
        (self.notes / f"{uuid.uuid4()}.json").write_text(json.dumps(sorted(keys)))
        return super().execute()


def test_each_batch_fetches_distinct_keys_in_one_request(spark, tmp_path):
    hashes = {f"user:{n}": {"country": f"C{n}"} for n in range(50)}
    export_hashes(hashes_to_entries(spark, hashes), str(tmp_path / "store"))
    store = ServerHashStore(partial(RecordingClient, str(tmp_path / "store"), tmp_path))
    events_df = spark.range(0, 300, 1, 1).selectExpr("id DIV 50 AS user_id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        enriched_df = enrich_from_store(events_df, store, ["country"])
        assert_rows_equal(enriched_df, [(n // 50, f"C{n // 50}") for n in range(300)])
    requests = sorted(json.loads(file.read_text()) for file in tmp_path.glob("*.json"))
    assert requests == [[f"user:{n}", f"user:{n + 1}"] for n in (0, 2, 4)]


@pytest.fixture
def lake(spark, tmp_path):
    return write_lake(
        tmp_path,
        user_events=[(1, 5, 1.0, None), (2, None, 2.0, None)],
        user_hashes=[("shop 5", "tier", "gold"), ("user:5", "tier", "iron")],
    )


def test_prefix_and_fields_are_configurable(spark, lake):
    enriched_df = kv_enrich_lookup(spark, lake, prefix="shop ", fields=["tier"])
    assert_rows_equal(enriched_df, [(1, 5, 1.0, "gold"), (2, None, 2.0, None)])


def test_unreachable_store_fails_job(spark, lake, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        kv_enrich_lookup(
            spark, lake, connect=partial(FileClient, str(tmp_path / "missing"))
        )


def test_row_groups_are_pruned_by_key_and_read_individually(tmp_path, monkeypatch):
    # The last key is too long to be stored in the row group statistics.
    keys = [*(f"user:{n:03}" for n in range(100)), "üser:1", "ü" * 5000]
    entries = pa.table({"key": keys, "field": ["name"] * len(keys), "value": keys})
    pq.write_table(entries, tmp_path / "store.parquet", row_group_size=10)
    row_groups_read = []
    original_read = pq.ParquetFile.read_row_group

    def record_read(file, index, **options):
        row_groups_read.append(index)
        return original_read(file, index, **options)

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", record_read)
    client = FileClient(str(tmp_path))
    existing_keys = ["user:079", "user:010", *keys[-2:]]
    for key in [*existing_keys, "user:0105"]:
        client.hmget(key, ["name"])
    assert client.execute() == [*([key] for key in existing_keys), [None]]
    assert row_groups_read == [1, 7, 10]


def test_key_ordering_limits_duplicate_lookups_and_avoids_skew(
    spark, tmp_path, as_if_large
):
    hashes = {f"user:{n}": {"country": f"C{n}"} for n in range(100)}
    uri = str(tmp_path / "store")
    export_hashes(hashes_to_entries(spark, hashes), uri)
    store = ServerHashStore(partial(RecordingClient, uri, tmp_path), in_key_order=True)
    events_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id", "if(id < 2000, id % 100, 7) AS user_id"
    )
    user_ids = [n % 100 if n < 2000 else 7 for n in range(4000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        enriched_df = enrich_from_store(events_df, store, ["country"])
        assert_rows_equal(
            enriched_df, [(n, uid, f"C{uid}") for n, uid in enumerate(user_ids)]
        )
    assert (
        sum(len(json.loads(file.read_text())) for file in tmp_path.glob("*.json")) < 150
    )
    assert measure_max_task_share(enriched_df) < 0.3
