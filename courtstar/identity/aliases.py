"""Entity resolution for players across the raw file, the cleaned file and the relational source.

Records belong to the same person if they share an id, which handles name and country changes, or
if they share a name and a country, which links different ids. Name matching ignores case,
accents, whitespace and punctuation, and rare misspellings are corrected first.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.cleaning.lookups import get_latest_countries
from courtstar.functions import named, summed
from courtstar.identity.groups import assign_person_ids
from courtstar.operators.lookup import Lookup, join_lookups, materialize_for_join
from courtstar.operators.reshape import union_all
from courtstar.schemas import FILE_MATCH_KEY
from courtstar.sides import unpivot_sides
from courtstar.sources.scratch import stage
from courtstar.star.sources import Sources

# Frequency ratio a similar name must reach for a spelling to be treated as its typo. It starts at
# _FIRST_RATIO for one occurrence, grows linearly with occurrences and is capped at _LAST_RATIO,
# so that recurring typos are still detected.
_FIRST_RATIO, _LAST_RATIO = 2, 20
# Short names are prone to false matches, so the ratio doubles for each letter below this length.
_MIN_FUZZY_MATCH_LETTERS = 8

_RECORD_COLUMNS = ("source", "player_id", "name", "country_name")
_MATCH_KEY_COLUMNS = ("name_key", "country_key")

# Maps accented letters in the Latin-1 and Latin Extended blocks to their base letters.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def comparison_key(text: str) -> Column:
    """Normalize a text column: lowercase it, strip accents and keep only letters and digits."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def build_player_records(
    raw_df: DataFrame, country_codes_df: DataFrame, sources: Sources
) -> DataFrame:
    """Return the distinct player records per ``source``, with ``mentions`` and ``matches`` counts.

    Duplicate deliveries of a match increase ``mentions`` but not ``matches``.
    """

    def count_occurrences(
        df: DataFrame, country_column: str, match_key: Sequence[str] = FILE_MATCH_KEY
    ) -> DataFrame:
        record_key = ["player_id", "name", country_column]
        per_match_df = df.groupBy(*record_key, *match_key).agg(
            F.count("*").alias("mentions")
        )
        return per_match_df.groupBy(*record_key).agg(
            *summed("mentions"), *named(matches=F.count("*"))
        )

    country_lookup = Lookup(
        get_latest_countries(country_codes_df).toDF("ioc", "country_name"), "ioc"
    )
    raw_counts_df = count_occurrences(unpivot_sides(raw_df), "ioc").withColumn(
        "ioc", F.upper(F.trim("ioc"))
    )
    # Fall back to the IOC code if it is missing from the lookup, as it still distinguishes countries.
    with_country_df = join_lookups(
        raw_counts_df, country_lookup, spread_by=["player_id"]
    ).withColumn("country_name", F.coalesce("country_name", "ioc"))
    relational_df = sources.with_country("player").withColumnRenamed("id", "player_id")
    records_by_source = {
        "raw": with_country_df.groupBy(*_RECORD_COLUMNS[1:]).agg(
            *summed("mentions", "matches")
        ),
        "cleaned": count_occurrences(unpivot_sides(sources.cleaned), "country_name"),
        "relational": count_occurrences(relational_df, "country_name", match_key=()),
    }
    return union_all(
        df.withColumn("source", F.lit(source))
        for source, df in records_by_source.items()
    )


def resolve_aliases(records_df: DataFrame, weight: str = "mentions") -> DataFrame:
    """Add ``person_id`` (the person's lowest id) and ``person_name`` (their most frequent name).

    ``weight`` names the column that holds the frequency of each record's name. A record without an
    id is assigned to the person with the same name and country, if there is one.
    """
    key_exprs = dict(
        zip(
            _MATCH_KEY_COLUMNS,
            map(comparison_key, ["name", "country_name"]),
            strict=True,
        )
    )
    keyed_df = stage(records_df.withColumns({**key_exprs, "uses": F.col(weight)})).rows
    corrected_df = stage(_correct_typos(keyed_df)).rows
    with_id_df = corrected_df.filter("player_id IS NOT NULL")
    person_ids_df = materialize_for_join(
        assign_person_ids(with_id_df.select("player_id", *_MATCH_KEY_COLUMNS))
    )

    known_ids_df = with_id_df.groupBy(*_MATCH_KEY_COLUMNS).agg(
        F.min("player_id").alias("known_id")
    )
    missing_id_df = join_lookups(
        corrected_df.filter("player_id IS NULL"),
        Lookup(
            known_ids_df.filter("name_key != '' AND country_key != ''"),
            _MATCH_KEY_COLUMNS,
        ),
        spread_by=_RECORD_COLUMNS,
    )
    combined_df = with_id_df.withColumn("known_id", F.col("player_id")).unionByName(
        missing_id_df
    )
    person_lookup = Lookup(
        person_ids_df.withColumnRenamed("player_id", "known_id"), "known_id"
    )
    resolved_df = stage(
        join_lookups(combined_df, person_lookup, spread_by=_RECORD_COLUMNS)
    ).rows

    with_names_df = join_lookups(
        resolved_df,
        Lookup(_get_canonical_names(resolved_df), "person_id"),
        spread_by=_RECORD_COLUMNS,
    )
    return with_names_df.select(
        *_RECORD_COLUMNS, "mentions", "person_id", "person_name"
    )


def _correct_typos(records_df: DataFrame) -> DataFrame:
    """Replace each ``name_key`` with a similar, far more frequent one from the same country, if any.

    Two names are similar if deleting at most one character from each makes them equal, which
    covers a deletion, insertion, substitution or transposition. Each deletion variant maps to its
    most frequent name as the candidate correction, which avoids pairwise comparison.
    """
    name_key = F.col("name_key")

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(
            "country_key", F.overlay(name_key, F.lit(""), position, F.lit(1))
        )

    variants_df = (
        records_df.filter(F.isnotnull("country_key") & (name_key != ""))
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(*summed("uses"))
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(name_key) + 1)))
        .withColumn("form", hash_deletion_variant(F.col("position")))
    )
    most_frequent = F.max(F.struct("uses", name_key)).alias("best")
    candidates_df = stage(
        variants_df.filter("uses > 1").groupBy("form").agg(most_frequent)
    ).rows
    required_ratio = F.least(_FIRST_RATIO * F.col("uses"), F.lit(_LAST_RATIO))
    short_name_penalty = F.pow(
        2.0, F.greatest(_MIN_FUZZY_MATCH_LETTERS - F.length(name_key), F.lit(0))
    )
    corrections_df = (
        join_lookups(
            variants_df,
            Lookup(candidates_df, "form", "inner"),
            spread_by=_MATCH_KEY_COLUMNS,
        )
        .filter(
            F.col("best.uses") >= F.col("uses") * required_ratio * short_name_penalty
        )
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.max("best")["name_key"].alias("corrected"))
    )
    joined_df = join_lookups(
        records_df,
        Lookup(corrections_df, _MATCH_KEY_COLUMNS),
        spread_by=_RECORD_COLUMNS,
    )
    return joined_df.withColumn("name_key", F.coalesce("corrected", name_key)).drop(
        "corrected"
    )


def _get_canonical_names(resolved_df: DataFrame) -> DataFrame:
    """Return each person's most frequent ``name``, breaking ties by ascending name."""
    return (
        resolved_df.filter("name IS NOT NULL")
        .groupBy("person_id", "name")
        .agg(*summed("uses"))
        .groupBy("person_id")
        .agg(F.min_by("name", F.struct(-F.col("uses"), "name")).alias("person_name"))
    )
