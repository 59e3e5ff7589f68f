"""The commit log of a versioned table: one small, immutable JSON file per snapshot."""

from __future__ import annotations

import bisect
import dataclasses
import json
import secrets
import time
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rimelake.sources import storage


class CommitConflict(RuntimeError):
    """A concurrent writer has committed since the change's base snapshot."""


class UnknownSnapshot(LookupError):
    """The requested snapshot does not exist or has expired."""


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version.

    ``paths`` are relative to the table's data folder. A write is tracked as a single folder path
    until any of its files is superseded. ``progress`` holds job progress metadata for the data in
    this snapshot, so data and progress are committed atomically.
    """

    version: int
    snapshot_id: int
    parent_id: int | None
    committed_at_us: int
    operation: str
    columns: Mapping[str, Any]
    paths: Sequence[str]
    progress: Mapping[str, Any]

    @property
    def schema(self) -> StructType:
        """The table schema as of this snapshot."""
        return StructType.fromJson(dict(self.columns))


class SnapshotLog:
    """A commit log with optimistic concurrency: the first writer to publish a version wins."""

    def __init__(self, spark: SparkSession, table_location: str) -> None:
        self._spark = spark
        self._commits = storage.join(table_location, "commits")
        self._horizons = storage.join(table_location, "kept-from")

    def newest(self) -> Snapshot | None:
        """Return the current snapshot, or None if there are no commits."""
        num_commits = self._length()
        return self._load(num_commits - 1) if num_commits else None

    def newest_first(self) -> Iterator[Snapshot]:
        """Lazily load the unexpired snapshots, newest first."""
        expiry_markers = storage.list_names(self._spark, self._horizons)
        min_version = max(
            (int(name) for name in expiry_markers if name.isdigit()), default=0
        )
        return map(self._load, reversed(range(min_version, self._length())))

    def add(
        self,
        parent: Snapshot | None,
        operation: str,
        schema: StructType,
        paths: Sequence[str],
        progress: Mapping[str, Any],
    ) -> Snapshot:
        """Commit the version after ``parent``, raising ``CommitConflict`` if it already exists."""
        now_us = time.time_ns() // 1000
        snapshot = Snapshot(
            version=parent.version + 1 if parent else 0,
            snapshot_id=secrets.randbits(63),
            parent_id=parent.snapshot_id if parent else None,
            committed_at_us=(
                max(now_us, parent.committed_at_us + 1) if parent else now_us
            ),
            operation=operation,
            columns=schema.jsonValue(),
            paths=list(paths),
            progress=dict(progress),
        )
        payload = json.dumps(dataclasses.asdict(snapshot))
        if not storage.write_text_if_absent(
            self._spark, self._commits, _snapshot_file_name(snapshot.version), payload
        ):
            raise CommitConflict(
                f"another writer committed version {snapshot.version} first"
            )
        return snapshot

    def expire_before(self, version: int) -> None:
        """Mark snapshots older than ``version`` as expired.

        Their commit files are retained so that a stale writer still gets a commit conflict.
        """
        storage.write_text_if_absent(self._spark, self._horizons, str(version), "")

    def _length(self) -> int:
        """Count commits by binary search, since listing a long-running stream's log is slow."""

        def is_missing(version: int) -> bool:
            return not storage.exists(
                self._spark, storage.join(self._commits, _snapshot_file_name(version))
            )

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, version: int) -> Snapshot:
        payload = storage.read_text(
            self._spark, storage.join(self._commits, _snapshot_file_name(version))
        )
        return Snapshot(**json.loads(payload))


def _snapshot_file_name(version: int) -> str:
    return f"{version:012d}.json"
