"""Read, validate, write and ingest plain Parquet datasets on any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimelake.sources import storage

# Entries that Spark leaves in a dataset folder after a completed or interrupted write.
DATASET_ENTRY_PATTERN = re.compile(
    r"part-.+\.parquet|\w+=.*|_SUCCESS|_temporary|_(common_)?metadata|\.spark-staging-.+|__magic.*"
)


class SchemaMismatch(ValueError):
    """A required column is missing or has the wrong type."""


def read_dataset(
    spark: SparkSession, location: str, required_schema: str | None = None
) -> DataFrame:
    """Read a dataset with its stored schema, validating it against ``required_schema`` if given."""
    df = spark.read.parquet(str(location))
    return require_columns(df, required_schema) if required_schema else df


def require_columns(df: DataFrame, required_schema: str) -> DataFrame:
    """Validate that every column in the DDL schema exists with its exact type; return ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(required_schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema.

    Converting through Arrow produces a local relation, which has known size statistics and needs
    no Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_dataset(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df``, overwriting any existing dataset, and return a DataFrame over the output."""
    check_replaceable(df, location)
    if partition_by:
        # Rebalancing avoids small files while still splitting partitions too large for one task.
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(str(location))
    return df.sparkSession.read.schema(df.schema).parquet(str(location))


def land_dataset(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy a dataset for downstream jobs, preserving its schema, and return the copy.

    The source is fully scanned before an existing copy is overwritten, so a corrupt source fails
    without damaging the destination.
    """
    df = read_dataset(spark, source)
    if storage.exists(spark, destination):
        df.write.format("noop").mode("append").save()
    return write_dataset(df, destination)


def check_replaceable(df: DataFrame, location: str) -> None:
    """Raise if the output location contains input files of ``df`` or any non-dataset entries."""
    spark = df.sparkSession
    entries = storage.list_names(spark, location)
    if unexpected := [
        name for name in entries if not DATASET_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{location} is not a dataset folder: it holds {unexpected[0]}"
        )
    if entries:
        folder_uri = storage.qualify_uri(spark, location)
        if any(is_within_folder(file, folder_uri) for file in df.inputFiles()):
            raise FileExistsError(
                f"{location} holds the input of the rows to be written there"
            )


def is_within_folder(uri: str, folder_uri: str) -> bool:
    """Return whether a fully qualified URI is the folder itself or a path under it."""
    child = urlsplit(uri)
    parent = urlsplit(folder_uri)
    same_filesystem = (child.scheme, child.netloc) == (parent.scheme, parent.netloc)
    return same_filesystem and f"{child.path}/".startswith(
        f"{parent.path.rstrip('/')}/"
    )
