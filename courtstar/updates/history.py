"""SCD Type 2 history of attributes for which the player dimension stores a single value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstar.functions import compact_date, named
from courtstar.sides import unpivot_sides


def build_country_history(raw_matches: DataFrame) -> DataFrame:
    """Return one row per period in which a player represented a country (``valid_to`` exclusive).

    Matches are first deduplicated to the last line per player and date, so each window partition
    has at most one row per calendar day, even for a heavily used placeholder id.
    """
    latest_ioc = F.max_by("ioc", F.struct("line_no", "is_winner"))
    player_window = Window.partitionBy("player_id").orderBy("date")
    return (
        unpivot_sides(raw_matches.withColumn("date", compact_date("tourney_date")))
        .dropna(subset=["player_id", "date", "ioc"])
        .groupBy("player_id", "date")
        .agg(F.upper(F.trim(latest_ioc)).alias("ioc"))
        .withColumn("previous", F.lag("ioc").over(player_window))
        .filter(~F.equal_null("ioc", "previous"))
        .select(
            "player_id",
            *named(
                version_no=F.row_number().over(player_window),
                ioc="ioc",
                valid_from="date",
                valid_to=F.lead("date").over(player_window),
            ),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
