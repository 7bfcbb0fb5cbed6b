"""Scratch tables for steps whose shuffles are about as large as the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from courtstar.sources.scratch import WriteResult, stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_with_shuffle_cleanup(df: DataFrame, **metrics: Column) -> WriteResult:
    """Call ``stage`` and have Spark delete the shuffle files as soon as the table is written.

    Otherwise, shuffle files accumulate until a later garbage collection. If the cleanup setting is
    off, it is enabled only for this write; it never affects results.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return stage(df, **metrics)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")
