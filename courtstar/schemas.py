"""Schemas of the files and tables that the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

SIDES = ("winner", "loser")
# Natural key of a match in the raw and cleaned files.
FILE_MATCH_KEY = ("tourney_id", "match_num")

# Maps each serve count's suffix in the wide files (after w_ or l_) to its warehouse column name.
SERVE_COUNTS = {
    "ace": "ace",
    "df": "double_fault",
    "svpt": "service_points",
    "1stin": "first_in",
    "1stwon": "first_won",
    "2ndwon": "second_won",
    "svgms": "service_games",
    "bpsaved": "break_points_saved",
    "bpfaced": "break_points_faced",
}
SERVE_MEASURES = tuple(SERVE_COUNTS.values())
WIDE_SERVE_COLUMNS = tuple(
    f"{side[0]}_{suffix}" for side in SIDES for suffix in SERVE_COUNTS
)


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _for_both_sides(**types: DataType) -> dict[str, DataType]:
    return {
        f"{side}_{name}": data_type
        for side in SIDES
        for name, data_type in types.items()
    }


_TOURNAMENT_FIELDS = dict(
    tourney_name=STRING, surface=STRING, draw_size=INT, tourney_level=STRING
)
_RESULT_FIELDS = dict(score=STRING, best_of=INT, round=STRING, minutes=INT)
_SERVE_FIELDS = dict.fromkeys(WIDE_SERVE_COLUMNS, DOUBLE)

# A match record as delivered by the source, before line_no is added.
SOURCE_MATCH = struct(
    tourney_id=STRING,
    **_TOURNAMENT_FIELDS,
    tourney_date=INT,
    match_num=INT,
    **_for_both_sides(
        id=BIGINT,
        seed=DOUBLE,
        entry=STRING,
        name=STRING,
        hand=STRING,
        ht=DOUBLE,
        ioc=STRING,
        age=DOUBLE,
        rank=DOUBLE,
        rank_points=DOUBLE,
    ),
    **_RESULT_FIELDS,
    **_SERVE_FIELDS,
)
RAW_MATCHES = StructType([StructField("line_no", BIGINT), *SOURCE_MATCH])
RAW_MATCH_LINES = struct(
    line_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, line_text=STRING
)

CLEANED_MATCHES = struct(
    line_no=BIGINT,
    tourney_id=BIGINT,
    tourney_country=STRING,
    tourney_city=STRING,
    **_TOURNAMENT_FIELDS,
    tourney_date=DATE,
    match_num=INT,
    **_for_both_sides(
        id=BIGINT,
        country=STRING,
        seed=DOUBLE,
        entry=STRING,
        name=STRING,
        hand=STRING,
        ht=DOUBLE,
        rank=DOUBLE,
        rank_points=DOUBLE,
    ),
    **_RESULT_FIELDS,
    **_SERVE_FIELDS,
)

TOURNEY_PLACES = struct(
    tourney_name=STRING, tourney_city=STRING, tourney_country=STRING
)
IOC_COUNTRIES = struct(line_no=BIGINT, ioc=STRING, country=STRING)
COUNTRY_REPLIES = struct(name=STRING, body=STRING)

COUNTRY = struct(id=BIGINT, name=STRING, population=INT, region=STRING)
TOURNAMENT = struct(
    id=BIGINT,
    name=STRING,
    surface=STRING,
    draw_size=INT,
    level=STRING,
    start_date=DATE,
    city=STRING,
    country_fk=BIGINT,
)
PLAYER = struct(id=BIGINT, name=STRING, hand=STRING, height=INT, country_fk=BIGINT)
MATCH = struct(
    id=BIGINT,
    tournament_fk=BIGINT,
    match_num=INT,
    **_RESULT_FIELDS,
    winner_fk=BIGINT,
    loser_fk=BIGINT,
)
PLAYER_MATCH_STATS = struct(
    id=BIGINT,
    match_fk=BIGINT,
    player_fk=BIGINT,
    is_winner=INT,
    seed=STRING,
    entry=STRING,
    rank=INT,
    rank_points=INT,
    **dict.fromkeys(SERVE_MEASURES, INT),
)
