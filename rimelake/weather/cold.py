"""Extreme cold analysis: threshold filtering, cold spells, rankings and record lows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    isnull,
    lag,
    min_by,
    month,
    struct,
)

from rimelake.functions.dates import consecutive_days_group_id
from rimelake.operators.ranking import top_k_per_group
from rimelake.sources.snapshots import Snapshot
from rimelake.sources.versioned import VersionedTable
from rimelake.weather.daily import (
    explode_days,
    build_min_temperature_arrays,
    aggregate_by_station_day,
    with_text_ids,
)

# -82 degrees Celsius.
EXTREME_COLD_THRESHOLD = -820
COLD_COLUMNS = ("station_id", "date", "tempAvg")


def filter_cold_rows(
    observations: DataFrame,
    threshold: int = EXTREME_COLD_THRESHOLD,
    columns: tuple[str, ...] = COLD_COLUMNS,
) -> DataFrame:
    """Return observations at or below the threshold, including duplicates and null ids or dates."""
    return observations.filter(col("tempAvg") <= threshold).select(*columns)


def save_cold_table(table: VersionedTable, df: DataFrame) -> Snapshot:
    """Create or replace a table of cold rows.

    Each input file contributes only a few rows. Rebalancing by station produces well-sized
    files, so correcting one station rewrites only a few of them.
    """
    return table.replace(df.hint("rebalance", "station_id"))


def find_cold_spells(
    observations: DataFrame, threshold: int = EXTREME_COLD_THRESHOLD
) -> DataFrame:
    """Find each station's runs of consecutive days with a temperature at or below the threshold."""
    return (
        aggregate_by_station_day(
            filter_cold_rows(observations, threshold), min_temp=F.min("tempAvg")
        )
        .withColumn("spell", consecutive_days_group_id(["station_id"]))
        .groupBy("station_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.min("min_temp").alias("min_temp"),
            min_by("date", struct("min_temp", "date")).alias("coldest_date"),
        )
        .drop("spell")
    )


def find_coldest_days(
    observations: DataFrame, stations: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` coldest station-days of each year with the station's name and country.

    The first scan finds each station's annual minimum. The k-th lowest of these is an upper bound
    for the year's results, so the second scan filters out nearly every row before the shuffle.
    """
    year = F.year("date")
    readings = observations.dropna(subset=list(COLD_COLUMNS)).withColumn("year", year)
    lows = (
        with_text_ids(readings)
        .groupBy("year", "station_id")
        .agg(F.min("tempAvg").alias("low"))
    )
    bounds = top_k_per_group(lows, ["year"], ["low"], k).filter(col("position") == k)
    # Safe to broadcast: there is at most one row per year.
    joined = readings.join(broadcast(bounds.select("year", "low")), "year", "left")
    candidates = joined.filter(isnull("low") | (col("tempAvg") <= col("low")))
    daily_lows = aggregate_by_station_day(
        candidates, min_temp=F.min("tempAvg")
    ).withColumn("year", year)
    coldest = top_k_per_group(
        daily_lows, ["year"], ["min_temp", "date", "station_id"], k
    )
    return coldest.join(stations, "station_id", "left").select(
        "year", "position", "station_id", "date", "min_temp", "name", "country"
    )


def find_record_lows(observations: DataFrame) -> DataFrame:
    """Find days colder than every earlier day for the same station and calendar month.

    The first year of data for a station and month only establishes the baseline.
    """
    month_window = Window.partitionBy("station_id", "month")
    candidates = build_min_temperature_arrays(observations).withColumn(
        "month", month("month_start")
    )
    # Only a record month can contain a record day, so filter months before exploding them.
    monthly_low = array_min("min_temp")
    candidates = _filter_new_lows(
        candidates, monthly_low, month_window.orderBy("month_start")
    )
    by_date = month_window.orderBy("date")
    candidates = _filter_new_lows(
        explode_days(candidates, "min_temp"), col("min_temp"), by_date
    )
    record_lows = candidates.withColumns(
        {
            "previous_date": lag("date").over(by_date),
            "first_date": F.min("date").over(by_date),
        }
    )
    return record_lows.filter(F.year("date") > F.year("first_date")).select(
        "station_id", "date", "min_temp", "previous_low", "previous_date"
    )


def _filter_new_lows(df: DataFrame, low: Column, window: WindowSpec) -> DataFrame:
    """Keep each partition's first row and the rows below its running minimum, ``previous_low``."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous_low = df.withColumn("previous_low", F.min(low).over(preceding_window))
    return with_previous_low.filter(
        isnull("previous_low") | (low < col("previous_low"))
    )
