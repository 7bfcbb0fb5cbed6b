"""SparkSession setup and helpers."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only. The jobs do not depend on these settings for correctness.
RECOMMENDED_SETTINGS = {
    # Prefer a shuffled hash join to a sort-merge join when the build side fits in task memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and fifty columns easily exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates far more than the default 100 classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical generated code share one compiled class, regardless of its codegen stage.
    "spark.sql.codegen.useIdInClassName": "false",
    # With isolation enabled, every class lookup by the compiler goes through the session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording call sites triples the time it takes to build a plan over fifty columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "courtstar", log_level: str = "WARN") -> SparkSession:
    """Get or create the CLI's session. Master, memory and sizing come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of ``rows``. Sources of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in the given order.

    This lets small jobs use the cores left idle during a large job's final tasks. Jobs inherit
    the caller's job group and context. The first failure is raised after all jobs have finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
