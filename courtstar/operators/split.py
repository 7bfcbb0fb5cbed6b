"""A seeded random split with exact sizes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.operators.numbering import add_row_numbers

_HASH_BITS = 64
_BITS_PER_PASS = 12


def flag_exact_sample(
    df: DataFrame,
    key_columns: Sequence[str],
    fraction: float,
    seed: int,
    flag: str = "picked",
) -> DataFrame:
    """Add the boolean column ``flag``, true for exactly ``round(fraction * n)`` of the n rows.

    Selects the rows with the lowest seeded hashes of ``key_columns``, so the sample does not
    depend on row order or partitioning. The hash threshold is found from row counts per hash
    bucket, with each pass narrowing the range by a factor of 4,096. This avoids sorting or
    shuffling the full input.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *key_columns)

    shift = _HASH_BITS - _BITS_PER_PASS
    buckets = _count_hash_buckets(df, F.shiftright(key_hash, shift))
    remaining = round(Fraction(str(fraction)) * sum(count for _, count in buckets))
    while True:
        boundary, remaining = _find_boundary_bucket(buckets, remaining)
        if boundary is None:
            return df.withColumn(flag, F.lit(True))
        if remaining == 0:
            return df.withColumn(flag, F.shiftright(key_hash, shift) < boundary)
        if shift == 0:
            return _break_boundary_tie(df, key_hash, boundary, remaining, flag)
        boundary_rows = df.filter(F.shiftright(key_hash, shift) == boundary)
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = _count_hash_buckets(boundary_rows, F.shiftright(key_hash, shift))


def _count_hash_buckets(df: DataFrame, hash_prefix: Column) -> list[tuple[int, int]]:
    """Collect row counts per hash prefix, sorted by prefix (at most 4,096 buckets)."""
    return sorted(df.groupBy(hash_prefix).count().collect())


def _find_boundary_bucket(
    buckets: Sequence[tuple[int, int]], remaining: int
) -> tuple[int | None, int]:
    """Return the first bucket that is not fully sampled and the number of rows to take from it."""
    for hash_prefix, count in buckets:
        if count > remaining:
            return hash_prefix, remaining
        remaining -= count
    return None, 0


def _break_boundary_tie(
    df: DataFrame, key_hash: Column, boundary: int, remaining: int, flag: str
) -> DataFrame:
    """Flag the sample, ordering by all columns where duplicate keys tie at the boundary hash."""
    untied = df.filter(key_hash != boundary).withColumn(flag, key_hash < boundary)
    tied = add_row_numbers(df.filter(key_hash == boundary), "_turn", df.columns)
    return untied.unionByName(
        tied.withColumn(flag, F.col("_turn") <= remaining).drop("_turn")
    )
