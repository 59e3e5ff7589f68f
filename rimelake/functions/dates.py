"""Strict date parsing and time-zone-independent date and time arithmetic."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    call_function,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    row_number,
    shiftright,
    unix_date,
    when,
    year,
)

# yyyy-MM-dd in ASCII digits, excluding year 0000.
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

DateLike = str | datetime.date


def parse_date(value: DateLike) -> datetime.date:
    """Parse a date argument, raising ``ValueError`` unless it is a valid yyyy-MM-dd date."""
    text = str(value)
    if not re.fullmatch(ISO_DATE, text):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    try:
        return datetime.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a date: {error}") from None


def strict_date(text: Column) -> Column:
    """Parse a string column with the rules of ``parse_date``, returning null for invalid input.

    Spark's built-in cast is more lenient: it accepts padding, one-digit months and trailing times.
    """
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text).try_cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    Avoids ``date_trunc``, which uses the session time zone and shifts hours that fall in a DST gap.
    """
    parts = year(timestamp), month(timestamp), day(timestamp), hour(timestamp)
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def day_block(date_col: str) -> Column:
    """Return the index of the 64-day block that contains the date."""
    return shiftright(unix_date(date_col), 6)


def day_bit(date_col: str) -> Column:
    """Return a single-bit ``bigint`` mask for the date's offset within its 64-day block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), unix_date(date_col).bitwiseAND(63)
    )


def consecutive_days_group_id(keys: Sequence[str], date_col: str = "date") -> Column:
    """Return an id for each run of consecutive days within a key (gaps and islands).

    Each key must have at most one row per date, so the date range bounds the window partition size.
    """
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
