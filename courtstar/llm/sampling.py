"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Duplicates count towards a label's size but are sampled only once, so oversample to compensate.
_OVERSAMPLING_FACTOR = 2


def sample_per_label(
    examples: DataFrame, bytes_per_label: int, max_labels: int
) -> pa.Table:
    """Sample distinct (``label``, ``text``) rows, up to ``bytes_per_label`` of text per label.

    Only the ``max_labels`` labels with the most text are included. Rows are sampled by text hash,
    so the result is independent of ids and partitioning. Null labels, empty texts and texts larger
    than a quarter of the per-label budget are excluded.
    """
    size = F.octet_length("text")
    eligible = examples.filter(size.between(1, bytes_per_label // 4))
    sampled = _sample_by_hash(
        eligible, "text", size, bytes_per_label, max_labels
    ).toArrow()
    sort_keys = [("label", "ascending"), ("so_far", "ascending")]
    return sampled.sort_by(sort_keys).select(["label", "text"])


def with_sampled_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_label: int = 5_000,
) -> DataFrame:
    """Join documents to ``label_column``, sampling up to ``rows_per_label`` ids per class (0, 1).

    The ids are sampled before the join, so they can be broadcast and no text is shuffled.
    """
    valid_labels = labels.select("doc_id", F.col(label_column).alias("label")).filter(
        "label IN (0, 1)"
    )
    sampled = _sample_by_hash(
        valid_labels, "doc_id", F.lit(1), rows_per_label, max_labels=2
    )
    broadcast_labels = F.broadcast(
        sampled.select("doc_id", F.col("label").alias(label_column))
    )
    return docs.drop(label_column).join(broadcast_labels, "doc_id")


def _sample_by_hash(
    df: DataFrame, column: str, size: Column, budget: int, max_labels: int
) -> DataFrame:
    """Select distinct values per ``label`` in hash order, up to a cumulative size of ``budget``."""
    label_sizes = (
        df.filter("label IS NOT NULL").groupBy("label").agg(F.sum(size).alias("total"))
    )
    top_labels = F.broadcast(
        label_sizes.orderBy(F.desc("total"), "label").limit(max_labels)
    )
    hash_fraction = F.xxhash64(column) / 2.0**64 + 0.5
    return (
        df.join(top_labels, "label")
        .filter(hash_fraction * F.col("total") <= _OVERSAMPLING_FACTOR * budget)
        .select("label", column)
        .distinct()
        .withColumn(
            "so_far",
            F.sum(size).over(
                Window.partitionBy("label").orderBy(hash_fraction, column)
            ),
        )
        .filter(F.col("so_far") <= budget)
    )
