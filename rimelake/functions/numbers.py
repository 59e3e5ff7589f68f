"""Numeric helpers that handle overflow, floating-point error and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, rint, when

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ZERO_TOLERANCE = 1e-9
# A double retains cent precision up to this magnitude.
MAX_EXACT_AMOUNT = 1e13


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts, returning null if there are none.

    Whole cents are summed separately from any remainder. Their sum is exact, so the total doesn't
    depend on row order, and extreme amounts can't overflow as they would with a decimal type.
    """
    cents = when(F.abs(amount) < MAX_EXACT_AMOUNT, rint(amount * 100)).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def snap_to_zero(value: Column) -> Column:
    """Set near-zero values to zero to remove floating-point error from subtracting equal means."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def checked_add(column: str, addend: Column) -> Column:
    """Add to an int column, failing the job on overflow whether or not ANSI mode is on."""
    total = col(column).cast("bigint") + addend
    overflow = raise_error(
        concat(lit(f"{column} would overflow: "), total.cast("string"))
    )
    return when(~total.between(INT_MIN, INT_MAX), overflow).otherwise(total.cast("int"))


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
