"""End-to-end pipeline from raw matches to the dashboard extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.cleaning.lookups import Lookups
from courtstar.functions import named
from courtstar.models import FACT_TABLE
from courtstar.operators.constraints import IntegrityError
from courtstar.plans.preprocess import SPLIT_SEED, preprocess, read_cleaned_file
from courtstar.plans.relational_load import load_relational
from courtstar.plans.star_load import load_star
from courtstar.sources.scratch import scratch_scope, write_parquet
from courtstar.sources.stores import Warehouse
from courtstar.star.appearances import is_win
from courtstar.star.designs import Star
from courtstar.star.extract import extract
from courtstar.star.marts import read_star


def build_warehouse(
    raw: DataFrame,
    lookups: Lookups,
    replies: DataFrame,
    target: str,
    seed: int = SPLIT_SEED,
) -> Star:
    """Refresh ``cleaned``, ``relational``, ``star`` and ``extract`` in the ``target`` directory.

    80% of the cleaned matches are loaded into the relational model and 20% remain in CSV. The star
    schema combines both sources and must contain exactly two fact rows per cleaned match.
    """
    spark = raw.sparkSession
    relational = Warehouse(spark, f"{target}/relational")
    warehouse = Warehouse(spark, f"{target}/star")

    splits = preprocess(raw, lookups, f"{target}/cleaned", seed)
    with scratch_scope():
        relational_split = read_cleaned_file(spark, splits.share_80)
        load_relational(relational_split, replies, relational, f"{target}/findings")
    load_summary = load_star(spark, relational, splits.share_20, warehouse)

    fact_count = dict(load_summary.select("table_name", "row_count").collect())[
        FACT_TABLE
    ]
    if fact_count != 2 * splits.clean_rows:
        raise IntegrityError(
            f"{splits.clean_rows} cleaned matches gave {fact_count} facts"
        )

    star = read_star(warehouse)
    write_parquet(extract(star), f"{target}/extract", mode="overwrite")
    return star


def player_totals(star: Star) -> DataFrame:
    """Return per-player totals, which reconcile with the cleaned matches for any split."""
    totals = {
        "appearances": F.count("*"),
        "wins": F.count_if(is_win()),
        "opponents": F.count_distinct("opponent_player_tk"),
        "tournaments": F.count_distinct("tournament_tk"),
        "aces": F.zeroifnull(F.sum("ace")),
        "minutes": F.zeroifnull(F.sum("minutes")),
    }
    per_player = star[FACT_TABLE].groupBy("player_tk").agg(*named(**totals))
    return per_player.join(star["dim_player"], "player_tk").select("player_id", *totals)
