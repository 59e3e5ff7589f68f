"""Rain-day analysis: single and batch queries, station and country summaries, spells and periods."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    dayofyear,
    explode_outer,
    forall,
    grouping_id,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    transform,
    unix_date,
    when,
    year,
)

from rimelake.functions.dates import (
    DateLike,
    day_bit,
    day_block,
    parse_date,
    strict_date,
)
from rimelake.operators.joins import lookup_join, prefilter
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import (
    STATION_DAY,
    STATION_MONTH,
    partition_by_station,
    explode_days,
    is_rain,
    is_station,
    aggregate_by_station_day,
    build_precipitation_arrays,
    with_text_ids,
    year_and_month,
)

# Multipliers that pack a metric and a date tiebreaker into one numeric ordering key.
# Ordering by a struct would force a sort-based aggregation.
DATE_RANGE = 2**32
DAYS_OF_YEAR = 366


def filter_station_dates(
    observations: DataFrame, station_id: str, dates: Iterable[DateLike]
) -> DataFrame:
    """Return one station's rows on the given dates; a malformed date raises an error."""
    parsed_dates = sorted({parse_date(date) for date in dates})
    selected = observations.filter(
        is_station(station_id) & col("date").isin(parsed_dates)
    )
    return with_text_ids(selected).select(
        "date", "station_id", "tempAvg", "precipitation"
    )


def count_rain_days(observations: DataFrame) -> DataFrame:
    """Return one row with ``rain_days``. This counts rows, so a day reported twice counts twice."""
    return observations.filter(is_rain()).agg(count("*").alias("rain_days"))


def summarize_rain_by_station(observations: DataFrame) -> DataFrame:
    """Count rows, rainy rows and distinct rainy dates per station; null ids form one group.

    Rainy dates are encoded as bitmaps, so only one row per station and block of days is shuffled.
    """
    blocks = (
        with_text_ids(observations)
        .groupBy("station_id", day_block("date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_rain()).alias("rain_days"),
            bit_or(when(is_rain(), day_bit("date"))).alias("rainy"),
        )
    )
    return blocks.groupBy("station_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("rain_days").alias("rain_days"),
        F.sum(coalesce(bit_count("rainy"), lit(0))).alias("rain_dates"),
    )


def count_rain_for_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Count matched and rainy rows for each request (a station and a list of dates) in one pass.

    A request with a null station, a null list or an invalid date is ``rejected`` and has null
    counts. The archive is aggregated per station-day before the join, which avoids fan-out when
    many requests match a day with many reports.
    """
    days = col("days")
    is_valid = isnotnull("station_id") & days.isNotNull() & forall(days, isnotnull)
    parsed = requests.withColumn("days", transform("dates", strict_date)).withColumn(
        "ok", is_valid
    )
    requested_days = parsed.select(
        "request_id",
        "ok",
        "station_id",
        explode_outer(when(col("ok"), array_distinct(days))).alias("date"),
    )
    requested_days = materialize(requested_days, "asked")
    filtered = prefilter(
        observations, requested_days.select(STATION_DAY), requested_days.count()
    )
    counts = aggregate_by_station_day(
        filtered, matched_rows=count("*"), rain_days=count_if(is_rain())
    )
    totals = [
        when(col("ok"), coalesce(F.sum(name), lit(0))).alias(name)
        for name in ("matched_rows", "rain_days")
    ]
    status = when(col("ok"), "ok").otherwise("rejected").alias("status")
    joined = lookup_join(requested_days, counts, STATION_DAY)
    return joined.groupBy("request_id", "ok").agg(status, *totals).drop("ok")


def summarize_rain_by_country(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Roll up measured days, rain days and precipitation by country, year and month.

    ``level`` distinguishes a subtotal's nulls from the null country of unregistered stations.
    """
    sum_cols = ["measured_days", "rain_days", "precipitation_sum"]
    monthly_totals = (
        explode_days(build_precipitation_arrays(observations), "precipitation")
        .groupBy(STATION_MONTH)
        .agg(
            count("*").alias("measured_days"),
            count_if(is_rain()).alias("rain_days"),
            F.sum("precipitation").alias("precipitation_sum"),
        )
        .select("station_id", *year_and_month(), *sum_cols)
    )
    level = lit(["month", "year", "country", "total"])[bit_count(grouping_id())]
    return (
        monthly_totals.join(
            stations.select("station_id", "country"), "station_id", "left"
        )
        .rollup("country", "year", "month")
        .agg(
            level.alias("level"),
            count_distinct("station_id").alias("n_stations"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("level", "country", "year", "month", "n_stations", *sum_cols)
    )


def find_longest_spells(observations: DataFrame) -> DataFrame:
    """Count each station's wet and dry spells and find the longest of each (earliest on a tie)."""
    station_window = Window.partitionBy("station_id").orderBy("date")
    spell_continues = (datediff(lead("date").over(station_window), "date") == 1) & (
        lead("wet").over(station_window) == col("wet")
    )
    spell_ends = (
        _get_daily_precipitation(observations)
        .withColumn("wet", is_rain())
        .withColumns(
            {
                "days_so_far": row_number().over(station_window),
                "goes_on": spell_continues,
            }
        )
        .filter(~col("goes_on").eqNullSafe(True))
    )
    spell_length = col("days_so_far") - lag("days_so_far", 1, 0).over(station_window)
    max_length = F.max("length")
    end_date = max_by(
        "date", col("length").cast("bigint") * DATE_RANGE - unix_date("date")
    )
    return (
        spell_ends.withColumn("length", spell_length)
        .groupBy("station_id", when(col("wet"), "wet").otherwise("dry").alias("kind"))
        .agg(
            count("*").alias("spells"),
            max_length.alias("longest_days"),
            date_sub(end_date, max_length - 1).alias("start_date"),
            end_date.alias("end_date"),
        )
    )


def find_wettest_periods(observations: DataFrame, n_days: int) -> DataFrame:
    """Find the wettest period of ``n_days`` consecutive measured days per station and year.

    Ties go to the earliest period. A period belongs to the year of its last day.
    """
    if n_days < 1:
        raise ValueError("a period has at least one day")
    station_window = Window.partitionBy("station_id").orderBy("date")
    rolling_window = station_window.rowsBetween(1 - n_days, Window.currentRow)
    periods = _get_daily_precipitation(observations).select(
        "station_id",
        col("date").alias("end_date"),
        F.sum("precipitation").over(rolling_window).alias("precipitation_sum"),
        count_if(is_rain()).over(rolling_window).cast("int").alias("rain_days"),
        (
            datediff("date", lag("date", n_days - 1).over(station_window)) == n_days - 1
        ).alias("unbroken"),
    )
    ordering_key = col("precipitation_sum") * DAYS_OF_YEAR - dayofyear("end_date")
    output_cols = ["end_date", "precipitation_sum", "rain_days"]
    return (
        periods.filter("unbroken")
        .withColumn("wetness", ordering_key)
        .groupBy("station_id", year("end_date").alias("year"))
        .agg(*(max_by(name, "wetness").alias(name) for name in output_cols))
    )


def _get_daily_precipitation(observations: DataFrame) -> DataFrame:
    return explode_days(
        partition_by_station(build_precipitation_arrays(observations)), "precipitation"
    )
