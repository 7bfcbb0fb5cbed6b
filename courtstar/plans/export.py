"""Incremental export of the dashboard extract, using only the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.findings import report
from courtstar.models import FACT_TABLE, STAR_MODEL
from courtstar.operators.constraints import (
    IntegrityError,
    audit_foreign_keys,
    summarise_tables,
)
from courtstar.session import run_concurrently
from courtstar.sources.batches import BATCH_NO, BatchTable
from courtstar.sources.stores import Tables
from courtstar.star.designs import FACT_KEY
from courtstar.star.extract import extract
from courtstar.star.marts import read_star


def export_new_facts(store: Tables, output_dir: str) -> DataFrame:
    """Append facts above the last exported key and return the full extract.

    Each run writes one subdirectory, sorted by ``record_id`` and identified by ``export_no``.
    Incomplete batches are ignored, so a failed run is safe to retry. Fails if a table is missing,
    a key is duplicated or previously exported facts are no longer in the star schema. Orphaned
    foreign keys are reported and produce null dimension attributes.
    """
    star = read_star(store)
    spark = star[FACT_TABLE].sparkSession
    exports = BatchTable(spark, output_dir)
    last_batch = max(exports.batches(), default=0)
    watermark = exports.notes(last_batch).get("last_key", 0)
    increment = {
        **star,
        FACT_TABLE: star[FACT_TABLE].filter(F.col(FACT_KEY) > watermark),
    }

    summary_columns = "table_name", "row_count", "distinct_keys", "max_key"
    key_summary = summarise_tables(star, STAR_MODEL).select(*summary_columns)
    orphans = audit_foreign_keys(increment, STAR_MODEL).filter("orphan_rows > 0")
    table_stats, exported_count, _ = run_concurrently(
        spark,
        lambda: {row.table_name: row for row in key_summary.collect()},
        star[FACT_TABLE].filter(F.col(FACT_KEY) <= watermark).count,
        lambda: report(
            orphans, "keys_without_dimension_row", f"{output_dir}/_findings"
        ),
    )
    if invalid_tables := [
        name for name, row in table_stats.items() if row.row_count > row.distinct_keys
    ]:
        raise IntegrityError(f"surrogate keys repeat in {', '.join(invalid_tables)}")
    if exported_count != exports.row_count():
        raise IntegrityError(
            f"{exports.row_count()} facts were exported, but {exported_count} are left"
        )

    new_watermark = table_stats[FACT_TABLE].max_key or 0
    exports.append(last_batch + 1, extract(increment), last_key=new_watermark)
    return exports.read().withColumnRenamed(BATCH_NO, "export_no")
