"""Operators for key-value store hashes, represented as rows of ``key``, ``field`` and ``value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from rimelake.functions.keys import KeyScheme

FIELD_LIST_TYPE = "array<struct<field:string,value:string>>"


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest ``value`` and ``write_id`` per key and field from a write log or stream.

    Writes are ordered by ``written_at``, with ties broken by the highest ``write_id``. The store
    rejects null values, so those writes are ignored.
    """
    return (
        writes.filter(isnotnull("value"))
        .groupBy("key", "field")
        .agg(F.max(struct("written_at", "write_id", "value")).alias("winner"))
        .select("key", "field", "winner.value", "winner.write_id")
    )


def value_of(field: str) -> Column:
    """Return ``value`` aliased to the field name, or null for entries of other fields."""
    return when(col("field") == field, col("value")).alias(field)


def select_fields_by_scheme(
    entries: DataFrame, scheme: KeyScheme, fields: Sequence[str]
) -> DataFrame:
    """Filter entries by field and key scheme, adding the entity id parsed from each key."""
    is_match = col("field").isin(*fields) & col("key").startswith(scheme.prefix)
    matched_df = entries.filter(is_match).withColumn(
        scheme.id_column, scheme.owner(col("key"))
    )
    return matched_df.filter(isnotnull(scheme.id_column))


def build_field_lookups(
    dump: DataFrame, scheme: KeyScheme, fields: Sequence[str]
) -> list[DataFrame]:
    """Build an id-to-value lookup table for each field.

    Each (key, field) pair is unique in a dump, so filtering is enough: no pivot or shuffle needed.
    """
    return [
        select_fields_by_scheme(dump, scheme, [field]).select(
            scheme.id_column, col("value").alias(field)
        )
        for field in fields
    ]


def summarize_hashes(dump: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per key, with the values of the given fields and its ``field_count``."""
    values = (F.max(value_of(field)).alias(field) for field in fields)
    return dump.groupBy("key").agg(*values, count("*").cast("int").alias("field_count"))
