"""Edge cases and boundary values for column expressions."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rimelake.functions import geo
from rimelake.functions.dates import hour_start, parse_date, strict_date
from rimelake.functions.keys import USER_KEYS
from rimelake.functions.numbers import INT_MAX, checked_add, finite_or_null, money_sum
from rimelake.session import settings
from rimelake.sources.datasets import create_dataframe
from tests.awkward import MALFORMED_KEYS
from tests.support import assert_rows_equal, at, day, collect_sorted_rows

MALFORMED_DATES = [
    "",
    "2022-7-30",
    " 2022-07-30",
    "2022-07-30\n",
    "2023-02-29",
    "0000-01-01",
]
MALFORMED_DATES += ["20220730", "2022-07-30T00:00", "２０２２-07-30", "2022-W30-6"]


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_parse_date_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="not a date"):
        parse_date(text)


def test_strict_date_returns_null_for_malformed_dates(spark):
    df = create_dataframe(
        spark, zip([*MALFORMED_DATES, None, "2024-02-29"]), "text string"
    )
    assert_rows_equal(
        df.select(strict_date(df.text).alias("day")).dropna(), [[day("2024-02-29")]]
    )


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    df = create_dataframe(
        spark, [[at("2023-03-12 02:59:59.999999")]], "time timestamp_ntz"
    )
    assert_rows_equal(df.select(hour_start(df.time)), [[at("2023-03-12 02:00")]])


def test_parses_user_id_only_from_canonical_keys(spark):
    user_ids = [0, -3, 42, 2**63 - 1, -(2**63)]
    keys = [
        *MALFORMED_KEYS,
        f"user:{2**63}",
        "user:5\n",
        *(f"user:{uid}" for uid in user_ids),
    ]
    parsed_df = create_dataframe(spark, zip(keys), "key string").select(
        "key", USER_KEYS.owner(col("key")).alias("user_id")
    )
    round_trip_df = parsed_df.dropna().select("user_id", USER_KEYS.key() == col("key"))
    assert_rows_equal(round_trip_df, [(uid, True) for uid in user_ids])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_add_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    df = create_dataframe(spark, [[INT_MAX - 1], [None]], "value int")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(df.select(checked_add("value", lit(1))), [[INT_MAX], [None]])
        with pytest.raises(SparkRuntimeException, match="value would overflow"):
            df.select(checked_add("value", lit(2))).collect()


def test_money_sum_has_no_rounding_error(spark):
    df = create_dataframe(
        spark, zip([0.1] * 1000 + [math.nan, math.inf, None]), "amount double"
    )
    assert collect_sorted_rows(df.agg(money_sum(finite_or_null(df.amount)))) == [
        (100.0,)
    ]


@pytest.mark.parametrize(
    ("here", "there", "degrees"),
    [((0, 179.5), (0, -179.5), 1), ((89, 0), (89, 180), 2), ((0, 0), (0, 180), 180)],
)
def test_distance_across_antimeridian_and_pole(spark, here, there, degrees):
    points = (geo.place(*map(lit, coordinates)) for coordinates in (here, there))
    expected_metres = round(math.radians(degrees) * geo.EARTH_RADIUS_M)
    assert_rows_equal(
        spark.range(1).select(geo.distance_m(*points)), [[expected_metres]]
    )


def test_distance_bounds_cover_bounding_box_and_are_exact_for_single_point(spark):
    rng = random.Random(0)
    rows = [
        (size, size + rng.random(), 179 + rng.random())
        for size in range(1, 20)
        for _ in range(size)
    ]
    point = geo.place(col("latitude"), col("longitude"))
    origin = geo.place(lit(5.5), lit(-179.9))
    distance = geo.distance_m(origin, point)
    groups_df = (
        create_dataframe(spark, rows, "size int, latitude double, longitude double")
        .groupBy("size")
        .agg(F.min(distance), F.max(distance), geo.bounding_box(point).alias("box"))
        .withColumn("origin", origin)
    )
    bounds = geo.distance_bounds(
        geo.box(groups_df.origin, groups_df.origin), groups_df.box
    )
    for size, nearest, farthest, _, _, lower, upper in collect_sorted_rows(
        groups_df.select("*", *bounds)
    ):
        assert lower <= nearest <= farthest <= upper
        assert (lower == upper) == (size == 1)
