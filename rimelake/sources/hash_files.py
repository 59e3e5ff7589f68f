"""A read-only hash client backed by shared Parquet files, for lookups without a server."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rimelake.shipping import pickle_module_by_value
from rimelake.sources import storage
from rimelake.sources.hash_server import ClientFactory

pickle_module_by_value(__name__)

ROW_GROUP_BYTES = 1 << 20


def export_hashes(dump_df: DataFrame, location: str) -> ClientFactory:
    """Write a store dump to a new location readable by PyArrow and return a client factory.

    The files are sorted by key, so min/max statistics prune each lookup to one small row group.
    Keys requested in sorted order share row group reads.
    """
    sorted_df = dump_df.select("key", "field", "value").dropna().orderBy("key")
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
    return partial(FileClient, storage.qualify_uri(dump_df.sparkSession, location))


class FileClient:
    """Serves pipelined ``hmget`` commands, reading only row groups that may contain the keys.

    Keeps the Parquet footers and one row group at a time in memory, regardless of store size.
    """

    def __init__(self, uri: str) -> None:
        dataset = ds.dataset(uri, format="parquet")
        self._open = partial(pq.ParquetFile, filesystem=dataset.filesystem)
        self._footers = {
            fragment.path: fragment.metadata for fragment in dataset.get_fragments()
        }
        self._requests: list[tuple[str, Sequence[str]]] = []

    def pipeline(self, transaction: bool) -> FileClient:
        return self

    def hmget(self, key: str, fields: Sequence[str]) -> None:
        self._requests.append((key, fields))

    def execute(self) -> list[list[str | None]]:
        requests, self._requests = self._requests, []
        hashes = defaultdict(dict)
        for key, field, value in self._entries(
            sorted({key.encode() for key, _ in requests})
        ):
            hashes[key][field] = value
        return [
            [hashes[key].get(field) for field in fields] for key, fields in requests
        ]

    def close(self) -> None:
        self._requests.clear()

    def _entries(self, keys: list[bytes]) -> Iterator[tuple[str, str, str]]:
        for path, footer in self._footers.items():
            for index in range(footer.num_row_groups):
                if candidates := _keys_in_bounds(
                    keys, footer.row_group(index).column(0).statistics
                ):
                    with self._open(path, metadata=footer) as file:
                        group = file.read_row_group(index, use_threads=False)
                    matches = group.filter(
                        pc.is_in(group["key"], pa.array(candidates, pa.string()))
                    )
                    yield from zip(*matches.to_pydict().values())


def _keys_in_bounds(keys: list[bytes], stats: pq.Statistics | None) -> list[bytes]:
    """Filter sorted keys to a row group's min/max range.

    Row groups with very long keys have no min/max statistics, in which case all keys are returned.
    """
    if stats is None or not stats.has_min_max:
        return keys
    return keys[bisect_left(keys, stats.min_raw) : bisect_right(keys, stats.max_raw)]
