"""Apply keep/drop decisions computed on fingerprints to the original documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.texts import text_or_empty
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import stage

# The text hash distinguishes rows with null or duplicate ids.
ROW_KEY = ["doc_id", "text_hash"]


def build_row_key(id_column: str, text_column: str) -> list[Column]:
    """Build a document's ``ROW_KEY`` columns for use in ``select``."""
    return named(
        doc_id=F.col(id_column).cast("long"),
        text_hash=F.xxhash64(text_or_empty(text_column)),
    )


def filter_retained_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the retained rows of ``docs``, deduplicated by id and text.

    ``decisions`` must contain ``ROW_KEY`` and ``kept`` for every row. Only keys with rows to drop
    are joined, so the texts are not shuffled as long as those keys are small enough to broadcast.
    """
    per_key = decisions.groupBy(*ROW_KEY).agg(
        *named(stays=F.bool_or("kept"), rows=F.count("*"))
    )
    affected_keys = stage(
        per_key.filter("NOT stays OR rows > 1").drop("rows"),
        repeats=F.count_if("stays"),
    )
    keyed = docs.select(
        *build_row_key(id_column, text_column), F.struct("*").alias("row")
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        # Duplicate rows are identical in every column, so only the partition id distinguishes them.
        rows = keyed.withColumn("task", F.spark_partition_id())
        lookup = Lookup(keys.select(*ROW_KEY), ROW_KEY, how, null_safe=True)
        return join_lookups(rows, lookup, spread_by=["task"], like=decisions)

    retained = filter_by_keys(affected_keys.rows, "left_anti").select("row")
    if affected_keys.figures["repeats"]:
        duplicates = filter_by_keys(
            affected_keys.rows.filter("stays"), "left_semi"
        ).groupBy(*ROW_KEY)
        retained = retained.union(
            duplicates.agg(F.min_by("row", F.to_json("row"))).drop(*ROW_KEY)
        )
    return retained.select("row.*")
