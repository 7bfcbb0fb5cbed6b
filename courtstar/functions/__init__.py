"""Shared column expressions that keep jobs consistent. All of them run inside the JVM."""

from courtstar.functions.aggregates import paired_sums, summed
from courtstar.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    count_true,
    first_label,
    label_at,
    named,
    stacked,
    total,
)
from courtstar.functions.dates import compact_date, date_parts
from courtstar.functions.numbers import finite, nan_to_null, positive, to_code, to_int
from courtstar.functions.text import conform, fold, matches_whole

__all__ = [
    "ColumnOrName",
    "all_of",
    "any_of",
    "compact_date",
    "conform",
    "count_true",
    "date_parts",
    "finite",
    "first_label",
    "fold",
    "label_at",
    "matches_whole",
    "named",
    "nan_to_null",
    "paired_sums",
    "positive",
    "stacked",
    "summed",
    "to_code",
    "to_int",
    "total",
]
