"""Data lake table definitions: names, schemas and locations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rimelake.sources import storage
from rimelake.sources.datasets import read_dataset


@dataclass(frozen=True)
class LakeTable:
    """A table stored as the Parquet file or folder ``<name>.parquet`` in a data folder."""

    name: str
    schema: str
    time_column: str | None = None

    def location(self, data_dir: str) -> str:
        """Return the table's location under ``data_dir``."""
        return storage.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, raising ``SchemaMismatch`` on a missing column or wrong type."""
        return read_dataset(spark, self.location(data_dir), self.schema)


# Temperatures are in tenths of a degree Celsius and precipitation in tenths of a millimetre.
WEATHER = LakeTable(
    "weather", "station_id binary, date date, tempAvg int, precipitation int", "date"
)
STATIONS = LakeTable(
    "stations",
    "station_id string, name string, country string,"
    " latitude double, longitude double, elevation double",
)
LATE_REPORTS = LakeTable(
    "late_reports",
    f"report_id bigint, received_at timestamp_ntz, {WEATHER.schema}",
    "date",
)
CORRECTIONS = LakeTable(
    "corrections",
    "correction_id bigint, batch_no int, station_id string, date date, delta int, reason string",
    "date",
)
RAIN_REQUESTS = LakeTable(
    "rain_requests", "request_id bigint, station_id string, dates array<string>"
)
USER_EVENTS = LakeTable(
    "user_events",
    "event_id bigint, user_id bigint, amount double, event_time timestamp_ntz",
    "event_time",
)
USER_HASHES = LakeTable("user_hashes", "key string, field string, value string")
HASH_WRITES = LakeTable(
    "hash_writes",
    f"write_id bigint, written_at timestamp_ntz, {USER_HASHES.schema}",
    "written_at",
)

TABLES = (
    WEATHER,
    STATIONS,
    LATE_REPORTS,
    CORRECTIONS,
    RAIN_REQUESTS,
    USER_EVENTS,
    USER_HASHES,
    HASH_WRITES,
)
