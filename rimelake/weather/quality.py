"""Data quality checks for the completeness and plausibility of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    count,
    datediff,
    greatest,
    lag,
    length,
    lit,
    month,
    nullif,
    regexp_replace,
    split,
    upper,
    when,
    year,
)

from rimelake.functions.dates import day_bit, day_block
from rimelake.functions.sketches import distinct_sketch, estimate_union
from rimelake.operators.clipping import sigma_clip
from rimelake.operators.joins import lookup_join
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import STATION_DAY, with_text_ids


def compute_station_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the date range, missing days and longest gap of every registered or observed station.

    Reported dates are encoded as bitmaps, so only one row per station and block of days is shuffled.
    """
    blocks = (
        with_text_ids(observations.dropna(subset=STATION_DAY))
        .groupBy("station_id", day_block("date"))
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            bit_or(day_bit("date")).alias("reported"),
        )
    )
    previous_date = lag("last_date").over(
        Window.partitionBy("station_id").orderBy("first_date")
    )
    gap_before = datediff("first_date", previous_date).cast("bigint") - 1
    gap_inside = length(array_max(split(btrim(F.bin("reported"), lit("0")), "1+")))
    n_dates = F.sum(bit_count("reported"))
    span_days = datediff(F.max("last_date"), F.min("first_date")) + 1
    coverage = (
        blocks.withColumn("gap", greatest(gap_before, gap_inside))
        .groupBy("station_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_dates.alias("n_dates"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (span_days - n_dates).alias("missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )
    registered_ids = stations.select("station_id", lit(True).alias("registered"))
    return registered_ids.join(coverage, "station_id", "full").fillna(False).fillna(0)


def find_unregistered_ids(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ids missing from ``stations``, with their row counts and a suggested ``likely_id``.

    The suggestion is the unique registered id that matches when case and non-alphanumeric
    characters are ignored.
    """
    normalized_id = nullif(
        upper(regexp_replace("station_id", "[^A-Za-z0-9]", "")), lit("")
    )
    unique_match = when(count("*") == 1, F.min("station_id")).alias("likely_id")
    id_lookup = stations.groupBy(normalized_id.alias("spelling")).agg(unique_match)
    grouped = with_text_ids(observations.dropna(subset=["station_id"])).groupBy(
        "station_id"
    )
    unregistered = grouped.agg(count("*").alias("n_rows")).join(
        stations, "station_id", "anti"
    )
    unregistered = materialize(
        unregistered.withColumn("spelling", normalized_id), "unregistered"
    )
    return lookup_join(unregistered, id_lookup, ["spelling"]).drop("spelling")


def estimate_cardinality(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and station-days, per year and overall (null year).

    Only two sketches per year and task are shuffled; the overall estimates come from merging them.
    """
    yearly_sketches = (
        observations.dropna(subset=STATION_DAY)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch("station_id").alias("stations"),
            distinct_sketch(*STATION_DAY).alias("station_days"),
        )
    )
    return yearly_sketches.rollup("year").agg(
        F.sum("n_rows").alias("n_rows"),
        estimate_union("stations").alias("n_stations"),
        estimate_union("station_days").alias("n_station_days"),
    )


def compute_clipped_temperature_ranges(
    observations: DataFrame, sigmas: int = 3
) -> DataFrame:
    """Return each station's temperature range per calendar month after sigma-clipping outliers."""
    readings = with_text_ids(observations).withColumn("month", month("date"))
    return sigma_clip(
        readings, ["station_id", "month"], "tempAvg", sigmas
    ).withColumnsRenamed(
        {
            "passes": "rounds",
            "least": "min_temp",
            "greatest": "max_temp",
            "mean": "mean_temp",
        }
    )
