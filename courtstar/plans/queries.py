"""Pipeline jobs over a data directory. Output goes to ``target``, or scratch space by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstar.cleaning.lookups import Lookups
from courtstar.plans.end_to_end import build_warehouse, player_totals
from courtstar.plans.preprocess import assign_split
from courtstar.sources.inputs import read_input
from courtstar.sources.scratch import resolve_output_path
from courtstar.star.designs import STRICT
from courtstar.star.extract import preview
from courtstar.star.marts import read_star
from courtstar.star.sources import Sources


def split_exact_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign raw lines to an exact 80/20 split that is deterministic across clusters."""
    return assign_split(read_input(spark, data_dir, "raw_matches").select("line_no"))


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline and return per-player totals from the star schema."""
    star = build_warehouse(
        read_input(spark, data_dir, "raw_matches"),
        Lookups.from_folder(spark, data_dir),
        read_input(spark, data_dir, "country_replies"),
        resolve_output_path(spark, target, "warehouse"),
    )
    return player_totals(star)
