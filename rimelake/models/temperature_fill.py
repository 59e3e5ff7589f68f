"""Impute missing daily temperatures.

Each estimate is the station's monthly normal plus a predicted anomaly. Linear regressions predict
the anomaly from the station's nearest earlier and later observations and, where available, from
same-day observations at other stations in its area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    datediff,
    expr,
    get,
    getbit,
    isnull,
    lit,
    month,
    rint,
    size,
    transform,
    try_divide,
    when,
)

from rimelake.functions.numbers import clamp
from rimelake.functions.slots import aggregate_elementwise
from rimelake.models.least_squares import LeastSquares
from rimelake.operators.joins import lookup_join
from rimelake.operators.proximity import SpatialGrid, explode_areas
from rimelake.operators.sizing import limit_task_size
from rimelake.sources.scratch import materialize
from rimelake.weather.daily import (
    DAY_SLOTS,
    STATION_DAY,
    partition_by_station,
    explode_days,
    build_month_arrays,
)
from rimelake.weather.neighbours import AREA_MONTH, NEIGHBOUR_RADIUS_M

MIN_TRAINING_DAYS = 30
# Air temperatures never reach +/-100 degrees; clamping stops faulty readings skewing the normals.
MAX_TEMPERATURE = 1000.0
# Anomalies beyond 15 degrees are more often faulty readings than real weather.
MAX_ANOMALY = 150.0
# Lag-1 autocorrelation: the fraction of an anomaly that typically persists to the next day.
ANOMALY_AUTOCORRELATION = 0.7
# In priority order: each day uses the first regression whose features are all available.
REGRESSIONS = (
    LeastSquares("anomaly", ("bridged", "area_anomaly")),
    LeastSquares("anomaly", ("bridged",)),
)


def estimate_temperatures(
    observations: DataFrame,
    stations: DataFrame,
    held_out_day: int,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    max_temperature: float = MAX_TEMPERATURE,
    max_anomaly: float = MAX_ANOMALY,
) -> DataFrame:
    """Return an ``estimate`` for each reported day whose temperature is missing or held out.

    Temperatures on each month's ``held_out_day`` are hidden from the model at all stations and
    returned as ``observed`` for evaluation. Real gaps are easier, as neighbours may have that day.
    Model inputs are clamped to ``max_temperature`` and ``max_anomaly`` rather than dropped.
    """
    reported_mask = expr("bit_or(shiftleft(1, slot)) AS reported")
    station_areas = SpatialGrid(stations, "station_id", radius_m).points
    with limit_task_size(observations):
        monthly_df = build_month_arrays(
            observations, reported_mask, temp="avg(tempAvg)"
        )
        monthly_df = _with_anomalies(
            monthly_df, held_out_day, max_temperature, max_anomaly
        ).join(
            station_areas.select("station_id", "home", "areas"), "station_id", "left"
        )
        daily_df = _build_daily_features(
            materialize(monthly_df, "sheets"), held_out_day
        )
        daily_df = materialize(_aggregate_training_days(daily_df), "days")

    sums = (
        daily_df.agg(*(F.sum(name).alias(name) for name in _regression_products()))
        .first()
        .asDict()
    )
    estimate = col("normal") + coalesce(
        *(model.prediction(sums) for model in REGRESSIONS)
    )
    return daily_df.dropna(subset=["date"]).select(
        *STATION_DAY, "observed", estimate.alias("estimate")
    )


def _with_anomalies(
    monthly_df: DataFrame, held_out_day: int, max_temperature: float, max_anomaly: float
) -> DataFrame:
    """Add ``normal`` and training-day ``anomaly``; drop stations with too few training days."""
    training_temps = transform(
        "temp",
        lambda temp, slot: when(slot != held_out_day - 1, clamp(temp, max_temperature)),
    )
    total = aggregate(array_compact("known"), lit(0.0), lambda acc, temp: acc + temp)
    station_window = Window.partitionBy("station_id")
    month_window = Window.partitionBy("station_id", month("month_start"))
    means = [
        try_divide(F.sum("total").over(w), F.sum("days").over(w))
        for w in (month_window, station_window)
    ]
    # Rounding to tenths of a degree matches the readings' precision and compresses far better.
    anomaly = transform(
        "known", lambda temp: rint(clamp(temp - col("normal"), max_anomaly))
    )
    return (
        partition_by_station(monthly_df)
        .withColumn("known", training_temps)
        .withColumns({"total": total, "days": size(array_compact("known"))})
        .withColumns(
            {
                "normal": coalesce(*means),
                "training_days": F.sum("days").over(station_window),
            }
        )
        .filter(col("training_days") >= MIN_TRAINING_DAYS)
        .withColumns({"anomaly": anomaly, "held_out": get("temp", held_out_day - 1)})
        .select(
            "station_id", "month_start", "reported", "held_out", "normal", "anomaly"
        )
    )


def _build_daily_features(monthly_df: DataFrame, held_out_day: int) -> DataFrame:
    """Build features for each reported day, excluding its own reading to avoid target leakage."""

    def leave_one_out_mean(station_anomaly: Column, slot: Column) -> Column:
        neighbour_count = col("area_count")[slot] - station_anomaly.isNotNull().cast(
            "int"
        )
        mean = try_divide(
            col("area_total")[slot] - coalesce(station_anomaly, lit(0.0)),
            neighbour_count,
        )
        return rint(mean)

    total = aggregate_elementwise("sum", "anomaly", DAY_SLOTS).alias("area_total")
    count = aggregate_elementwise("count", "anomaly", DAY_SLOTS).alias("area_count")
    area_stats = explode_areas(monthly_df).groupBy(AREA_MONTH).agg(total, count)
    enriched_df = lookup_join(
        monthly_df, area_stats, AREA_MONTH, may_broadcast=False
    ).withColumn("area_anomaly", transform("anomaly", leave_one_out_mean))
    daily_df = explode_days(
        partition_by_station(enriched_df),
        "anomaly",
        keep=getbit("reported", "slot") == 1,
    ).select(
        *STATION_DAY,
        when(col("slot") == held_out_day - 1, col("held_out")).alias("observed"),
        "normal",
        "anomaly",
        col("area_anomaly")[col("slot")].alias("area_anomaly"),
    )
    return _interpolate_anomalies(daily_df)


def _interpolate_anomalies(daily_df: DataFrame) -> DataFrame:
    """Add ``bridged``, the anomaly interpolated from the previous and next training days.

    This is the conditional mean of an AR(1) process, in which anomalies decay at a fixed daily rate.
    """
    date_window = Window.partitionBy("station_id").orderBy("date")

    def get_nearest_anomaly(offset_function: str) -> tuple[Column, Column]:
        date = expr(f"{offset_function}(nvl2(anomaly, date, NULL)) IGNORE NULLS").over(
            date_window
        )
        anomaly = expr(f"{offset_function}(anomaly) IGNORE NULLS").over(date_window)
        decay_factor = ANOMALY_AUTOCORRELATION ** F.abs(datediff("date", date))
        return coalesce(anomaly, lit(0.0)), coalesce(decay_factor, lit(0.0))

    helper_columns = ["before", "share_before", "after", "share_after"]
    lag_lead_df = daily_df.withColumns(
        dict(
            zip(
                helper_columns,
                [*get_nearest_anomaly("lag"), *get_nearest_anomaly("lead")],
            )
        )
    )
    before, a, after, b = map(col, helper_columns)
    interpolated = (a * (1 - b * b) * before + b * (1 - a * a) * after) / (
        1 - a * a * b * b
    )
    return lag_lead_df.withColumn("bridged", interpolated).drop(*helper_columns)


def _aggregate_training_days(daily_df: DataFrame) -> DataFrame:
    """Reduce each station's training days to one null-date row of sums; keep the days to impute."""
    value_columns = [
        name for name in daily_df.columns if name not in ("station_id", "anomaly")
    ]
    group_columns = [
        when(isnull("anomaly"), col(name)).alias(name) for name in value_columns
    ]
    sums = (
        F.sum(product).alias(name) for name, product in _regression_products().items()
    )
    return daily_df.groupBy("station_id", *group_columns).agg(*sums)


def _regression_products() -> dict[str, Column]:
    return {
        name: value for model in REGRESSIONS for name, value in model.products().items()
    }
