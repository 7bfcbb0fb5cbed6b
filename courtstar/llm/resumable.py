"""Run corpus stages with checkpoints in a directory, so an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.llm.corpus import read_documents
from courtstar.operators.constraints import fingerprint
from courtstar.sources.files import Journal
from courtstar.sources.scratch import scratch_scope
from courtstar.sources.stores import Warehouse

log = logging.getLogger(__name__)

# A stage takes the Spark session, the previous stage's output and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write each stage's result under its name in ``output_dir`` and return the final result.

    Stages completed by an earlier run are skipped, and an interrupted stage is rerun. Raises
    ``ValueError`` if ``output_dir`` belongs to a run with different documents or stage names;
    this check requires one full scan of the documents.
    """
    docs = read_documents(spark, data_dir)
    store = Warehouse(spark, output_dir)
    # Serialise to JSON so that columns of any type can be hashed.
    docs_fingerprint = fingerprint(docs.select(F.to_json(F.struct("*")).alias("row")))
    inputs = {"stages": [name for name, _ in stages], "documents": docs_fingerprint}
    progress = Journal(spark, f"{output_dir}/_progress")
    if progress.get("inputs") not in ({}, inputs):
        raise ValueError(f"{output_dir} belongs to a run of other documents or stages")
    progress.record("inputs", **inputs)

    for name, stage in stages:
        if name not in store.tables():
            with scratch_scope():
                log.info(
                    "%s: %d rows", name, store.write(name, stage(spark, docs, data_dir))
                )
        docs = store.read(name)
    return docs
