"""Relational tables derived from cleaned wide-format matches. Text values are left unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar import schemas
from courtstar.functions import named, to_code, to_int
from courtstar.functions.json_replies import extract_first_object, extract_json_field
from courtstar.operators.constraints import repeated_keys
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.numbering import add_row_numbers
from courtstar.operators.survivors import first_per_key
from courtstar.sides import unpivot_sides

# Default values for countries that the country API has no data for.
UNKNOWN_COUNTRY = {"population": 0, "region": "Unknown"}

# Mappings from tournament and match attributes to their source columns in the cleaned file.
TOURNAMENT_COLUMNS = {
    "name": "tourney_name",
    "surface": "surface",
    "draw_size": "draw_size",
    "level": "tourney_level",
    "start_date": "tourney_date",
    "city": "tourney_city",
    "country_name": "tourney_country",
}
MATCH_COLUMNS = {
    "tournament_fk": "tourney_id",
    "match_num": "match_num",
    "score": "score",
    "best_of": "best_of",
    "round": "round",
    "minutes": "minutes",
    "winner_fk": "winner_id",
    "loser_fk": "loser_id",
}
PLAYER_COLUMNS = ("name", "hand", "height", "country_name")
# Columns of the cleaned file that hold only tournament and player attributes.
DESCRIPTIVE_COLUMNS = (
    *TOURNAMENT_COLUMNS.values(),
    *(
        f"{side}_{name}"
        for side in schemas.SIDES
        for name in ("name", "hand", "ht", "country")
    ),
)

# Stored as doubles in the file and as integers in the tables.
_INTEGER_COLUMNS = ("height", "rank", "rank_points", *schemas.SERVE_MEASURES)


def unpivot_and_cast_sides(cleaned: DataFrame) -> DataFrame:
    """Unpivot each match into winner and loser rows, cast to the relational model's types."""
    sides = unpivot_sides(cleaned)
    int_casts = {
        name: to_int(name) for name in sides.columns if name in _INTEGER_COLUMNS
    }
    return sides.withColumns({"seed": to_code("seed"), **int_casts})


def extract_country_names(cleaned: DataFrame) -> DataFrame:
    """Return each country ``name`` and its ``first_use``, preferring host, winner, then loser."""
    roles = ["tourney_country", "winner_country", "loser_country"]
    first_lines = (
        F.min(F.when(F.col("role") == i, F.col("line_no"))) for i in range(len(roles))
    )
    return (
        cleaned.select("line_no", F.posexplode(F.array(*roles)).alias("role", "name"))
        .groupBy("name")
        .agg(F.struct(F.min("role"), F.coalesce(*first_lines)).alias("first_use"))
    )


def _join_country_replies(names: DataFrame, responses: DataFrame) -> DataFrame:
    attributes = {
        "population": extract_json_field("hit", "population", "int"),
        "region": extract_json_field("hit", "region", "string"),
    }
    parsed = responses.withColumn("hit", extract_first_object("body")).select(
        "name", *named(**attributes)
    )
    return names.join(parsed, "name", "left")


def build_country_table(cleaned: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the country table with ids in first-use order and API population and region data."""
    return enrich_countries(extract_country_names(cleaned), responses)


def enrich_countries(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the country table from the output of ``extract_country_names``."""
    enriched = _join_country_replies(names, responses).fillna(UNKNOWN_COUNTRY)
    return add_row_numbers(
        enriched, "id", ["first_use"], keep=schemas.COUNTRY.names[1:]
    )


def find_incomplete_countries(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return countries whose API response lacks population or region, with any available values."""
    enriched = _join_country_replies(names.select("name"), responses)
    return enriched.filter("population IS NULL OR region IS NULL")


def extract_tournament_records(cleaned: DataFrame) -> DataFrame:
    """Extract the tournament attributes from each match."""
    return cleaned.select("line_no", *named(id="tourney_id", **TOURNAMENT_COLUMNS))


def extract_player_records(cleaned: DataFrame) -> DataFrame:
    """Extract both players' attributes from each match; ``lost`` flags the loser's row."""
    key_columns = named(id="player_id", lost=F.col("is_winner") == 0)
    return unpivot_and_cast_sides(cleaned).select(
        "line_no", "is_winner", *key_columns, *PLAYER_COLUMNS
    )


def _with_country_fk(df: DataFrame, country: DataFrame) -> DataFrame:
    country_ids = country.select(*named(country_name="name", country_fk="id"))
    return join_lookups(df, Lookup(country_ids, "country_name"), spread_by=["id"])


def tournaments(cleaned: DataFrame, country: DataFrame) -> DataFrame:
    """Build the tournament table, taking attributes from each edition's first match."""
    deduplicated = first_per_key(
        extract_tournament_records(cleaned), ["id"], ["line_no"]
    )
    return _with_country_fk(deduplicated, country).select(*schemas.TOURNAMENT.names)


def find_tournament_conflicts(cleaned: DataFrame) -> DataFrame:
    """Find tournament ids with conflicting attributes and count their distinct versions."""
    return repeated_keys(
        extract_tournament_records(cleaned).drop("line_no").distinct(), ["id"]
    )


def players(cleaned: DataFrame, country: DataFrame) -> DataFrame:
    """Build the player table from each player's first win, falling back to their first loss."""
    deduplicated = first_per_key(
        extract_player_records(cleaned), ["id"], ["lost", "line_no"]
    )
    return _with_country_fk(deduplicated, country).select(*schemas.PLAYER.names)


def select_match_columns(cleaned: DataFrame) -> DataFrame:
    """Select the match table's columns, with ``line_no`` in place of an id."""
    return cleaned.select("line_no", *named(**MATCH_COLUMNS))


def matches(cleaned: DataFrame) -> DataFrame:
    """Build the match table, with consecutive ids in file order."""
    return add_row_numbers(
        select_match_columns(cleaned), "id", ["line_no"], keep=list(MATCH_COLUMNS)
    )


def assign_match_ids(cleaned: DataFrame) -> DataFrame:
    """Add ``match_fk`` to each cleaned match, equal to the id that ``matches`` assigns."""
    return add_row_numbers(cleaned, "match_fk", ["line_no"])


def build_player_stats(matches_with_ids: DataFrame) -> DataFrame:
    """Build statistics from ``assign_match_ids``: match m gets ids 2m - 1 (winner), 2m (loser)."""
    return (
        unpivot_and_cast_sides(matches_with_ids)
        .withColumn("id", 2 * F.col("match_fk") - F.col("is_winner"))
        .withColumnRenamed("player_id", "player_fk")
        .select(*schemas.PLAYER_MATCH_STATS.names)
    )


def build_dependent_table(
    name: str, matches_with_ids: DataFrame, country: DataFrame
) -> DataFrame:
    """Build any table except the prerequisite ``country`` from ``assign_match_ids`` output."""
    if name == "match":
        return matches_with_ids.select(*named(id="match_fk", **MATCH_COLUMNS))
    if name == "player_match_stats":
        return build_player_stats(matches_with_ids)
    return {"tournament": tournaments, "player": players}[name](
        matches_with_ids, country
    )
