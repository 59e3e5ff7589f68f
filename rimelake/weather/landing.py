"""Land the archive partitioned by year, with optional validation and per-year reloads."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from rimelake.sources import storage
from rimelake.sources.datasets import (
    check_replaceable,
    is_within_folder,
    require_columns,
    write_dataset,
)
from rimelake.sources.lake import WEATHER

# Exactly 11 uppercase letters or digits.
STATION_ID_PATTERN = r"\A[A-Z0-9]{11}\z"


@dataclass(frozen=True)
class ValidationLimits:
    """Inclusive bounds for valid readings, in tenths of a degree or millimetre."""

    min_temperature: int = -950
    max_temperature: int = 600
    min_precipitation: int = 0
    max_precipitation: int = 20_000

    def breach(self) -> Column:
        """Return the first failed range check (temperature, then precipitation), or null."""
        valid_temp = col("tempAvg").between(self.min_temperature, self.max_temperature)
        valid_precip = col("precipitation").between(
            self.min_precipitation, self.max_precipitation
        )
        return when(~valid_temp, "bad_temperature").when(
            ~valid_precip, "bad_precipitation"
        )


class LandingResult(NamedTuple):
    """The clean and quarantined outputs of a validated landing, as read back from storage."""

    clean: DataFrame
    quarantined: DataFrame


def verdict(limits: ValidationLimits) -> Column:
    """Return the first validation rule an observation fails, or ``ok``; null readings are valid."""
    is_valid_id = col("station_id").cast("string").rlike(STATION_ID_PATTERN)
    return (
        when(isnull("station_id") | ~is_valid_id, "bad_station")
        .when(isnull("date"), "no_date")
        .otherwise(coalesce(limits.breach(), lit("ok")))
    )


def land_by_year(observations: DataFrame, location: str) -> DataFrame:
    """Write the archive partitioned by ``year`` and read it back.

    Rows with a null date go to a separate partition.
    """
    return write_dataset(
        observations.withColumn("year", F.year("date")), location, ["year"]
    )


def land_validated(
    observations: DataFrame,
    clean_path: str,
    quarantine_path: str,
    limits: ValidationLimits = ValidationLimits(),
) -> LandingResult:
    """Write valid rows partitioned by year and quarantine invalid rows with their ``verdict``."""
    require_columns(observations, WEATHER.schema)
    uris = [
        storage.qualify_uri(observations.sparkSession, path)
        for path in (clean_path, quarantine_path)
    ]
    if is_within_folder(*uris) or is_within_folder(*reversed(uris)):
        raise ValueError("the clean dataset and the quarantine need separate locations")
    check_replaceable(observations, quarantine_path)

    validated = observations.withColumn("verdict", verdict(limits))
    is_valid = col("verdict") == "ok"
    return LandingResult(
        land_by_year(validated.filter(is_valid).drop("verdict"), clean_path),
        write_dataset(validated.filter(~is_valid).hint("rebalance"), quarantine_path),
    )


def reload_years(batch: DataFrame, location: str, years: Iterable[int]) -> DataFrame:
    """Overwrite the given year partitions and read the whole archive back.

    Dynamic partition overwrite stages the new files and replaces only those partitions, so other
    years are untouched and an interrupted reload can be completed by rerunning it. A batch with no
    rows for a requested year that exists in the archive is rejected as incomplete before any write.
    """
    spark = require_columns(batch, WEATHER.schema).sparkSession
    target_years = sorted(set(years))
    if not target_years:
        raise ValueError("choose at least one year")
    in_range = col("date").between(
        datetime.date(target_years[0], 1, 1), datetime.date(target_years[-1], 12, 31)
    )
    rows = batch.withColumn("year", F.year("date")).filter(
        in_range & col("year").isin(target_years)
    )
    check_replaceable(rows, location)
    for year in target_years:
        partition_exists = storage.exists(spark, storage.join(location, f"year={year}"))
        if partition_exists and rows.filter(col("year") == year).isEmpty():
            raise ValueError(f"the delivery has no rows to replace those of {year}")

    writer = rows.hint("rebalance", "year").write.partitionBy("year")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        str(location)
    )
    return spark.read.schema(rows.schema).parquet(str(location))
