"""Helpers for two-stage aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def summed(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to combine partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def paired_sums(numerator: str, denominator: str) -> tuple[Column, Column]:
    """Sum a rate's numerator and denominator over the rows where both are non-null."""
    has_both = F.isnotnull(numerator) & F.isnotnull(denominator)
    return F.sum(F.when(has_both, F.col(numerator))), F.sum(
        F.when(has_both, F.col(denominator))
    )
