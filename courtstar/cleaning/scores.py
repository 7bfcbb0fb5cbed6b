"""Parse free-text match scores such as ``6-4 6-7(5) 3-1 RET``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SET_PATTERN = r"[0-9]{1,2}-[0-9]{1,2}(?:\([0-9]{1,2}\))?"
# A retirement or a default ends the match before it is decided.
_STOPPAGE_PATTERN = "RET|DEF"


def _build_token_pattern(pattern: str) -> Column:
    """Build a regex that matches ``pattern`` only as a whole space-delimited token."""
    return F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])")


def parse_sets(matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each ``score`` into one row per set, retaining ``passthrough_cols``.

    The match winner's games come first. Remarks and other non-set tokens are ignored, so a
    walkover produces no rows.
    """
    games = F.substring_index("token", "(", 1)
    tiebreak = F.rtrim(F.substring_index("token", "(", -1), F.lit(")"))
    max_games, min_games = (
        func("winner_games", "loser_games") for func in (F.greatest, F.least)
    )
    set_cols = {
        "set_no": F.col("position") + 1,
        "winner_games": F.substring_index(games, "-", 1).cast("int"),
        "loser_games": F.substring_index(games, "-", -1).cast("int"),
        "tiebreak_points": F.when(F.col("token").endswith(")"), tiebreak).cast("int"),
    }
    is_finished = ((max_games >= 6) & (max_games - min_games >= 2)) | (
        (max_games == 7) & (min_games == 6)
    )
    return (
        matches.withColumn(
            "stopped_early",
            F.regexp_like("score", _build_token_pattern(_STOPPAGE_PATTERN)),
        )
        .select(
            "*",
            F.posexplode(
                F.regexp_extract_all("score", _build_token_pattern(_SET_PATTERN), 0)
            ),
        )
        .withColumnsRenamed({"pos": "position", "col": "token"})
        .withColumns(set_cols)
        .select(
            *passthrough_cols, *set_cols, is_finished.alias("finished"), "stopped_early"
        )
    )
