"""Column expressions for parsing dates and extracting date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstar.functions.columns import ColumnOrName, as_column


def compact_date(number: ColumnOrName) -> Column:
    """Convert an eight-digit yyyyMMdd number to a date, or null if the date is invalid.

    Extracting the parts arithmetically is several times cheaper than parsing it as a string.
    """
    digits = as_column(number)
    year = F.floor(digits / 10_000)
    month = F.floor(digits / 100) % 100
    day = digits % 100
    zero = F.lit(0)
    timestamp = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(digits.between(1000_01_01, 9999_12_31), timestamp.cast("date"))


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes: day, month, quarter and year."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": F.year(date),
    }
