"""Helpers for reading corpus tables, selecting the held-out fold and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
