"""Aggregate raw observations to one value per station and day.

The archive has no unique key: a station may report a day any number of times, so nearly every
analysis starts here. Partial aggregation before the shuffle prevents skew from stations with many
reports. Afterwards, each station has at most one row per calendar day, which makes per-station
windows and joins safe.

Daily values are packed into *month arrays*: one row per station and ``month_start``, with each
reading stored as an array indexed by day (``slot``). This cuts the rows in shuffles and joins by a
factor of about 30, and ``explode_days`` restores the daily rows downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    date_add,
    date_sub,
    day,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    trunc,
    year,
)

from rimelake.functions.slots import aggregate_by_slot
from rimelake.operators.sizing import (
    materialize_if_large,
    limit_task_size,
    repartition_by_size,
)
from rimelake.sources.versioned import KeyBitmap

STATION_DAY = ["station_id", "date"]
STATION_MONTH = ["station_id", "month_start"]
DAY_SLOTS = 31
MIN_DAYS_PER_MONTH = 20
# Month arrays store up to roughly this many times more days per byte than the raw archive.
MONTH_ARRAY_DENSITY = 4


def is_station(station_id: str) -> Column:
    """Match a station id as binary; unlike a cast to string, this allows predicate pushdown."""
    return col("station_id") == lit(station_id.encode())


def is_rain() -> Column:
    """Return a predicate for precipitation above zero."""
    return col("precipitation") > 0


def station_day_bitmap() -> KeyBitmap:
    """Encode station-days as one bitmap per station-month, for both binary and string ids."""
    station = col("station_id").cast("binary")
    month = trunc("date", "month")
    group_key = struct(station.alias("station"), month.alias("month"))
    return KeyBitmap(group_key, expr("shiftleft(1L, day(date))"))


def with_text_ids(rows: DataFrame) -> DataFrame:
    """Cast binary station ids to strings, preserving bytewise comparison and sort order."""
    return rows.withColumn("station_id", col("station_id").cast("string"))


def aggregate_by_station_day(
    observations: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate by station and date, ignoring rows where either is null."""
    valid_rows = with_text_ids(observations.dropna(subset=STATION_DAY))
    columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return valid_rows.groupBy(STATION_DAY).agg(*columns)


def station_days(observations: DataFrame) -> DataFrame:
    """Return each station-day's row count, mean temperature, max precipitation and conflict flag."""

    def has_conflict(reading_col: str) -> Column:
        return ~F.min(reading_col).eqNullSafe(F.max(reading_col))

    return aggregate_by_station_day(
        observations,
        n_rows=count("*"),
        temp_mean=avg("tempAvg"),
        precipitation=F.max("precipitation"),
        conflicting=has_conflict("tempAvg") | has_conflict("precipitation"),
    )


def with_day_slots(days: DataFrame) -> DataFrame:
    """Add the ``month_start`` and zero-based month array index (``slot``) of each ``date``."""
    indexed = days.withColumn("slot", day("date") - 1)
    return indexed.withColumn("month_start", date_sub("date", "slot"))


def build_month_arrays(
    observations: DataFrame, *monthly_aggs: Column, **daily_aggs: str
) -> DataFrame:
    """Build month arrays from the rows with a non-null station and date.

    Each SQL aggregate in ``daily_aggs`` produces an array column; ``monthly_aggs`` are added as is.
    For a large archive, the result is materialized eagerly in fixed-size tasks.
    """
    valid_rows = with_text_ids(observations.dropna(subset=STATION_DAY))
    arrays = (
        aggregate_by_slot(sql, "slot", DAY_SLOTS).alias(name)
        for name, sql in daily_aggs.items()
    )
    month_arrays = (
        with_day_slots(valid_rows).groupBy(STATION_MONTH).agg(*arrays, *monthly_aggs)
    )
    return materialize_if_large(month_arrays, "sheets")


def build_temperature_arrays(
    observations: DataFrame, *monthly_aggs: Column
) -> DataFrame:
    """Build month arrays of daily mean temperature (``temp``)."""
    measured = observations.filter(isnotnull("tempAvg"))
    return build_month_arrays(measured, *monthly_aggs, temp="avg(tempAvg)")


def build_min_temperature_arrays(observations: DataFrame) -> DataFrame:
    """Build month arrays of each day's lowest reported temperature (``min_temp``)."""
    return build_month_arrays(
        observations.filter(isnotnull("tempAvg")), min_temp="min(tempAvg)"
    )


def build_precipitation_arrays(observations: DataFrame) -> DataFrame:
    """Build month arrays of daily maximum ``precipitation``, treating negative values as missing."""
    measured = observations.filter(col("precipitation") >= 0)
    return build_month_arrays(measured, precipitation="max(precipitation)")


def explode_days(
    month_arrays: DataFrame, reading_col: str, keep: Column | None = None
) -> DataFrame:
    """Explode month arrays into daily rows with ``date`` and ``slot`` columns.

    Rows are filtered by ``keep``, which defaults to the reading being non-null.
    """
    other_cols = [name for name in month_arrays.columns if name != reading_col]
    exploded = month_arrays.select(
        *other_cols, posexplode(reading_col).alias("slot", reading_col)
    )
    days = exploded.filter(isnotnull(reading_col) if keep is None else keep)
    return days.withColumn("date", date_add("month_start", "slot"))


def partition_by_station(month_arrays: DataFrame) -> DataFrame:
    """Repartition by station and sort by month, so per-station windows need no further shuffle."""
    partitioned = repartition_by_size(
        month_arrays, "station_id", density=MONTH_ARRAY_DENSITY
    )
    return partitioned.sortWithinPartitions(STATION_MONTH)


def aggregate_monthly_temperature(
    observations: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Return ``mean_temp`` and ``n_days`` per station-month with at least ``min_days`` of data."""
    # The month arrays stay lazy inside this block, so only the monthly means are materialized.
    with limit_task_size(observations):
        month_arrays = build_temperature_arrays(observations).withColumn(
            "temp", array_compact("temp")
        )
    total = F.aggregate("temp", lit(0.0), lambda acc, temp: acc + temp)
    metrics = size("temp").alias("n_days"), (total / size("temp")).alias("mean_temp")
    months = materialize_if_large(
        month_arrays.select("station_id", *year_and_month(), *metrics), "months"
    )
    return months.filter(col("n_days") >= min_days)


def year_and_month() -> list[Column]:
    """Return ``year`` and ``month`` columns derived from ``month_start``."""
    return [year("month_start").alias("year"), F.month("month_start").alias("month")]
