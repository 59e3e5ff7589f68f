"""Helpers for building small test inputs and comparing results with reference SQL."""

from __future__ import annotations

import datetime
import io
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from rimelake.operators.joins import union_all
from rimelake.sources.lake import TABLES

# Disable automatic broadcast joins and partition coalescing so small inputs use large-data plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(text: str, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(text) + datetime.timedelta(days=offset_days)


def at(text: str, offset_seconds: float = 0) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text) + datetime.timedelta(
        seconds=offset_seconds
    )


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)
    return str(path)


def make_partitioned_df(
    spark: SparkSession, directory: Path, partitions: Iterable[Iterable], schema: str
) -> DataFrame:
    """Build a DataFrame from one Parquet file per partition, so each is read by a separate task."""
    files = [
        write_parquet(directory / f"{n}.parquet", rows, schema)
        for n, rows in enumerate(partitions)
    ]
    return union_all(spark.read.parquet(file) for file in files)


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def write_lake(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all lake tables to a directory and return its path. Unspecified tables are empty."""
    for table in TABLES:
        write_parquet(
            Path(table.location(data_dir)),
            rows_by_table.get(table.name, []),
            table.schema,
        )
    return str(data_dir)


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table.location(data_dir)).create_view(table.name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the columns, types and rows match the output of the SQL statement."""
    expected = sql(data_dir, statement)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_rows_equal(result, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_row_metrics(
    spark: SparkSession, log_dir: Path, query: Callable[[], DataFrame]
) -> Counter:
    """Count the rows ``read`` and ``shuffled`` while building and running a query, using an event log.

    ``most held`` is the largest shuffle read or write, in rows, of any task that sorts or aggregates.
    """
    context = spark.sparkContext
    jvm = context._jvm
    scala_context = context._jsc.sc()
    conf = scala_context.conf().clone().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context._jsc.hadoopConfiguration(),
    )
    scala_context.listenerBus().waitUntilEmpty()
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        query().write.format("noop").mode("append").save()
        scala_context.listenerBus().waitUntilEmpty()
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()
    row_counts = Counter()
    for line in (log_dir / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
            shuffle_written = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["shuffled"] += shuffle_written
            if task_metrics["Peak Execution Memory"]:
                shuffle_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                row_counts["most held"] = max(
                    row_counts["most held"], shuffle_written, shuffle_read
                )
    return row_counts


def measure_max_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
