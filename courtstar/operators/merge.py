"""MERGE (upsert) for tables with a surrogate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import all_of
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.numbering import get_max_key, add_row_numbers
from courtstar.sources.scratch import stage


def merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    on: Sequence[str],
    compare: Sequence[str],
    insert_order: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target``, adding an ``action``: inserted, updated or unchanged.

    ``source`` has one row per natural key ``on`` and every target column except the surrogate
    ``key``. A matched row that differs in any ``compare`` column takes all source values and
    keeps its surrogate key. Unmatched source rows get sequential keys after the current maximum,
    in ``insert_order``. Rows are never deleted, and null keys never match.
    """
    source = stage(source).rows
    value_cols = [name for name in target.columns if name not in (key, *on)]

    updates = source.select(*on, F.struct(*value_cols).alias("_new"))
    values_match = all_of(F.equal_null(f"_new.{name}", name) for name in compare)
    is_changed = F.isnotnull("_new") & ~values_match
    existing = join_lookups(target, Lookup(updates, on), spread_by=[key]).select(
        key,
        *on,
        *(
            F.when(is_changed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            for c in value_cols
        ),
        F.when(is_changed, "updated").otherwise("unchanged").alias("action"),
    )

    unmatched = source.join(target.select(*on).distinct(), list(on), "left_anti")
    inserted = add_row_numbers(
        unmatched,
        key,
        insert_order,
        after=get_max_key(target, key),
        keep=[*on, *value_cols],
    )
    merged = existing.unionByName(inserted.withColumn("action", F.lit("inserted")))
    return merged.select(*target.columns, "action")
