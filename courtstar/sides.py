"""Unpivot wide match records into one row per player per match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtstar.operators.reshape import unpivot_pairs
from courtstar.schemas import SERVE_COUNTS

_SIDE_ATTRIBUTES = ("name", "hand", "ioc", "seed", "entry", "rank", "rank_points")

# Maps each warehouse column name to its (winner, loser) source columns.
_SIDE_COLUMNS = {
    "player_id": ("winner_id", "loser_id"),
    "opponent_player_id": ("loser_id", "winner_id"),
    "country_name": ("winner_country", "loser_country"),
    "height": ("winner_ht", "loser_ht"),
    **{name: (f"winner_{name}", f"loser_{name}") for name in _SIDE_ATTRIBUTES},
    **{name: (f"w_{suffix}", f"l_{suffix}") for suffix, name in SERVE_COUNTS.items()},
}


def unpivot_sides(matches_df: DataFrame) -> DataFrame:
    """Unpivot each raw or cleaned match into a winner row (``is_winner`` 1) and a loser row (0).

    Each row keeps the match columns and adds that player's columns under their warehouse names.
    """
    columns = set(matches_df.columns)
    column_pairs = {
        name: pair for name, pair in _SIDE_COLUMNS.items() if columns.issuperset(pair)
    }
    return unpivot_pairs(matches_df, "is_winner", column_pairs)
