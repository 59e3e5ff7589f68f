"""Schema-agnostic dataset profiling: structure, size, value ranges and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from rimelake.functions.columns import named
from rimelake.operators.joins import union_all
from rimelake.sources.datasets import SchemaMismatch, create_dataframe


def describe_dataset(df: DataFrame, date_column: str) -> DataFrame:
    """Return each column's definition and example value, with the dataset's size and date range.

    The row count and date range share one scan of the date column. All examples come from one row.
    """
    if date_column not in df.columns:
        raise SchemaMismatch(f"{date_column} is missing")
    unix_day = unix_date(named(date_column).cast("date"))
    row_count, min_day, max_day = df.agg(
        count("*"), F.min(unix_day), F.max(unix_day)
    ).first()
    strings_df = df.select([named(name).cast("string") for name in df.columns])
    example = strings_df.first() or [None] * len(df.columns)

    schema_df = create_dataframe(
        df.sparkSession,
        (
            (
                index,
                field.name,
                field.dataType.simpleString(),
                field.nullable,
                example[index],
            )
            for index, field in enumerate(df.schema)
        ),
        "ordinal int, column_name string, data_type string, nullable boolean, example_value string",
    )
    return schema_df.select(
        "ordinal",
        "column_name",
        "data_type",
        "nullable",
        lit(len(df.columns)).alias("column_count"),
        lit(row_count).cast("bigint").alias("row_count"),
        _date_from_unix_day(min_day).alias("min_date"),
        _date_from_unix_day(max_day).alias("max_date"),
        "example_value",
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and min and max as strings.

    Each column is scanned and grouped by value separately, so only distinct values are shuffled.
    """
    value, frequency = col("value"), col("count")
    return union_all(
        df.groupBy(named(name).alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            coalesce(F.sum(when(value.isNull(), frequency)), lit(0)).alias(
                "null_count"
            ),
            count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )
        for name in df.columns
    )


def dataset_overview(name: str, df: DataFrame, time_column: str | None) -> DataFrame:
    """Return one row with the column count, row count, distinct row count and date range."""
    day = (named(time_column) if time_column else lit(None)).cast("date")
    distinct_df = df.groupBy([named(c) for c in df.columns]).agg(
        count("*").alias("_copies")
    )
    return distinct_df.agg(
        lit(name).alias("dataset"),
        lit(len(df.columns)).alias("column_count"),
        coalesce(F.sum("_copies"), lit(0)).alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )


def _date_from_unix_day(unix_day: int | None) -> Column:
    """Convert days since the Unix epoch to a date column.

    Dates are collected as integers because Spark supports years after 9999 and Python does not.
    """
    return date_from_unix_date(lit(unix_day).cast("int"))
