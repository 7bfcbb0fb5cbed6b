"""Key and column constraints for the relational model and the star schema."""

from __future__ import annotations

from courtstar.operators.constraints import Model, TableRules
from courtstar.schemas import SIDES

# Maximum string length for each kind of column, in code points.
NAME_LENGTH = 100
SCORE_LENGTH = 100
CITY_LENGTH = 50
COUNTRY_LENGTH = 45
SURFACE_LENGTH = 20
ROUND_LENGTH = 20
CODE_LENGTH = 10
HAND_LENGTH = 5

_COUNTRY_MAX_LENGTHS = {"name": COUNTRY_LENGTH, "region": COUNTRY_LENGTH}
_ORIGIN_MAX_LENGTHS = {"country_name": COUNTRY_LENGTH, "region": COUNTRY_LENGTH}
_PLAYER_MAX_LENGTHS = {"name": NAME_LENGTH, "hand": HAND_LENGTH}
_MATCH_MAX_LENGTHS = {"score": SCORE_LENGTH, "round": ROUND_LENGTH}
_ENTRY_MAX_LENGTHS = {"seed": CODE_LENGTH, "entry": CODE_LENGTH}
_TOURNAMENT_MAX_LENGTHS = {
    "name": NAME_LENGTH,
    "surface": SURFACE_LENGTH,
    "level": CODE_LENGTH,
    "city": CITY_LENGTH,
}

RELATIONAL_MODEL: Model = {
    "country": TableRules(
        "id",
        required=("id", "name", "population", "region"),
        unique=("name",),
        max_length=_COUNTRY_MAX_LENGTHS,
    ),
    "tournament": TableRules(
        "id",
        {"country_fk": "country"},
        required=("id", "name"),
        max_length=_TOURNAMENT_MAX_LENGTHS,
    ),
    "player": TableRules(
        "id",
        {"country_fk": "country"},
        required=("id", "name"),
        max_length=_PLAYER_MAX_LENGTHS,
    ),
    "match": TableRules(
        "id",
        {"tournament_fk": "tournament", "winner_fk": "player", "loser_fk": "player"},
        required=("id",),
        max_length=_MATCH_MAX_LENGTHS,
    ),
    "player_match_stats": TableRules(
        "id",
        {"match_fk": "match", "player_fk": "player"},
        required=("id", "is_winner"),
        max_length=_ENTRY_MAX_LENGTHS,
    ),
}

FACT_TABLE = "fact_player_match"

STAR_MODEL: Model = {
    "dim_player": TableRules(
        "player_tk",
        required=("player_tk",),
        max_length=_PLAYER_MAX_LENGTHS | _ORIGIN_MAX_LENGTHS,
    ),
    "dim_tournament": TableRules(
        "tournament_tk",
        required=("tournament_tk",),
        max_length=_TOURNAMENT_MAX_LENGTHS | _ORIGIN_MAX_LENGTHS,
    ),
    "dim_country": TableRules(
        "country_tk", required=("country_tk",), max_length=_COUNTRY_MAX_LENGTHS
    ),
    "dim_date": TableRules(
        "date_tk", required=("date_tk", "date", "day", "month", "quarter", "year")
    ),
    "dim_match_info": TableRules(
        "match_info_tk",
        required=("match_info_tk",),
        max_length=_MATCH_MAX_LENGTHS | _ENTRY_MAX_LENGTHS,
    ),
    FACT_TABLE: TableRules(
        "fact_player_match_tk",
        {
            "date_tk": "dim_date",
            "player_tk": "dim_player",
            "opponent_player_tk": "dim_player",
            "tournament_tk": "dim_tournament",
            "country_tk": "dim_country",
            "match_info_tk": "dim_match_info",
        },
        required=("fact_player_match_tk",),
    ),
}

# The relational constraints mapped to the raw file's columns, to catch violations before loading.
RAW_FILE_RULES = TableRules(
    "line_no",
    required=(
        "tourney_id",
        "tourney_name",
        "winner_id",
        "loser_id",
        "winner_name",
        "loser_name",
    ),
    max_length={
        "tourney_name": NAME_LENGTH,
        "surface": SURFACE_LENGTH,
        "tourney_level": CODE_LENGTH,
        **_MATCH_MAX_LENGTHS,
        **{f"{side}_name": NAME_LENGTH for side in SIDES},
        **{f"{side}_hand": HAND_LENGTH for side in SIDES},
        **{f"{side}_entry": CODE_LENGTH for side in SIDES},
    },
)
