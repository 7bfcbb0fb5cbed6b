"""Numeric column expressions. None of them raises on invalid data, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstar.functions.columns import ColumnOrName, as_column


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity."""
    value = as_column(number)
    return F.when(F.abs(value) < math.inf, value)


def positive(number: ColumnOrName) -> Column:
    """Replace non-positive values with null. Cleaned data uses 0 for "unranked"."""
    value = as_column(number)
    return F.when(value > 0, value)


def to_int(number: ColumnOrName) -> Column:
    """Truncate a double toward zero, returning null for NaN or int overflow."""
    return as_column(number).try_cast("int")


def to_code(number: ColumnOrName) -> Column:
    """Format an integer-valued double as a string: ``1`` rather than ``1.0``."""
    return to_int(number).cast("string")
