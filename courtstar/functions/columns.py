"""Helpers for aliasing, combining and stacking columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias columns by keyword for ``select`` or ``agg``: ``named(aces=F.sum("ace"))``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return total(condition.cast("int") for condition in conditions)


def first_label(cases: Mapping[str | int, Column]) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true.

    If no condition matches, the result is null unless the caller adds ``otherwise``.
    """
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def label_at(index: ColumnOrName, labels: Sequence[str | int]) -> Column:
    """Look up a label by zero-based index, so that only the index needs to be shuffled."""
    return F.get(F.lit(list(labels)), index)


def stacked(names: Sequence[str], rows: Sequence[Sequence[ColumnOrName]]) -> Column:
    """Build a ``select`` expression that unpivots each row into ``rows`` with columns ``names``."""
    return F.stack(F.lit(len(rows)), *(value for row in rows for value in row)).alias(
        *names
    )
