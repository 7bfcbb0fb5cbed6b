"""Compare two stored star schemas by content, ignoring surrogate keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.models import FACT_TABLE, STAR_MODEL
from courtstar.operators.packing import BitPacking
from courtstar.operators.reshape import union_all
from courtstar.schemas import BIGINT, STRING, struct
from courtstar.session import run_concurrently
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import write_parquet
from courtstar.sources.stores import Tables
from courtstar.star.appearances import MATCH_INFO, MEASURES
from courtstar.star.designs import Star
from courtstar.star.extract import flatten
from courtstar.star.marts import read_star

# Columns used to compare fact rows. is_winner is excluded because the strict design omits it.
_DIMENSION_COLUMNS = (
    "date",
    "player_id",
    "opponent_player_id",
    "tournament_id",
    "country_name",
    *MATCH_INFO,
)
_FACT_COLUMNS = ("match_num", *MEASURES)

_COUNT_COLUMNS = ("old_rows", "new_rows", "kept_rows", "removed_rows", "added_rows")
_SUMMARY_SCHEMA = struct(table_name=STRING, **dict.fromkeys(_COUNT_COLUMNS, BIGINT))


def compare_stars(old: Tables, new: Tables, diff_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows per table between ``old`` and ``new``.

    Comparison is null-safe and exact for strings. Each distinct row whose count changed is written
    with its ``removed_rows`` and ``added_rows`` to a new subdirectory of ``diff_dir``.
    """
    stars = read_star(old), read_star(new)
    # Use the same bit packing for both fact tables so packed values can be compared directly.
    packing = BitPacking.of(
        union_all(star[FACT_TABLE].select(*_FACT_COLUMNS) for star in stars),
        _FACT_COLUMNS,
    )

    def compare_table(name: str) -> tuple:
        before, after = (_get_comparable_rows(star, name, packing) for star in stars)
        signed = union_all(
            [
                before.withColumn("change", F.lit(-1)),
                after.withColumn("change", F.lit(1)),
            ]
        )
        net_change, zero = F.sum("change"), F.lit(0)
        diff_counts = named(
            removed_rows=F.greatest(-net_change, zero),
            added_rows=F.greatest(net_change, zero),
        )
        changed = (
            signed.groupBy(*before.columns)
            .agg(*diff_counts)
            .filter("removed_rows != added_rows")
        )
        if name == FACT_TABLE:
            changed = packing.unpack(changed).select(
                *_DIMENSION_COLUMNS, *_FACT_COLUMNS, "removed_rows", "added_rows"
            )
        totals = {
            metric: F.zeroifnull(F.sum(metric))
            for metric in ("removed_rows", "added_rows")
        }
        write_result = write_parquet(changed, f"{diff_dir}/{name}", **totals)

        removed, added = (write_result.figures[metric] or 0 for metric in totals)
        old_count, new_count = (star[name].count() for star in stars)
        return name, old_count, new_count, old_count - removed, removed, added

    spark = stars[0][FACT_TABLE].sparkSession
    summary = run_concurrently(
        spark, *(partial(compare_table, name) for name in STAR_MODEL)
    )
    return create_literal_df(spark, summary, _SUMMARY_SCHEMA)


def _get_comparable_rows(star: Star, name: str, packing: BitPacking) -> DataFrame:
    if name != FACT_TABLE:
        return star[name].drop(STAR_MODEL[name].key)
    return flatten(
        {**star, FACT_TABLE: packing.pack(star[FACT_TABLE])},
        [*_DIMENSION_COLUMNS, *packing.columns],
    )
