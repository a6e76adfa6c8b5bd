"""Numeric Column helpers: rounding rules, null-safe division, finiteness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round ``col`` to ``digits`` places, ties to even, on the scaled double.

    Scales first (``x * 10^d`` as a double) and then rounds that double to an
    integer with banker's rounding, which is what table displays expect
    (0.125 -> 0.12, 2.675 -> 2.67 because 267.49999... is below the tie).
    """
    scale = float(10**digits)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale)


def finite_or_null(col: Column) -> Column:
    """NULL for NaN and +/-infinity, the value otherwise."""
    return F.when(
        F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None).cast("double")
    ).otherwise(col)


def nan_to_null(col: Column) -> Column:
    """Turn NaN into NULL; Spark orders NaN above every number and ``NaN > 0`` is true."""
    return F.nanvl(col, F.lit(None).cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator (ANSI-safe)."""
    return F.try_divide(num, den)
