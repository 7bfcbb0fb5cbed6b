"""Fuzzy matching by edit distance, without a cross join.

If a reference string is split into k + 1 segments, k edits leave at least one segment intact and
shift it by a bounded offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). An equi-join on segments
therefore generates candidates without missing any pair within the distance threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.operators.lookup import Lookup, join_lookups


def find_closest_spelling(
    texts: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Return the closest ``suggestion`` and its ``distance`` for each ``text`` with a match.

    ``reference`` maps each known ``text`` to a ``suggestion``. Matches have a Levenshtein distance,
    in code points, of at most ``max_edits``. Ties are broken by the lowest suggestion.
    """
    segment_indices = F.explode(F.lit(list(range(max_edits + 1))))
    offsets = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))
    length_diff = F.col("growth")
    shift = F.col("shift")

    def get_segment_start(segment_index: Column) -> Column:
        return (F.col("known_length") * segment_index / (max_edits + 1)).cast("int")

    start = get_segment_start(F.col("piece_no"))
    size = get_segment_start(F.col("piece_no") + 1) - start

    inverted_index = reference.select(
        "suggestion",
        *named(
            known_text="text", known_length=F.length("text"), piece_no=segment_indices
        ),
    ).withColumn("piece", F.substr("known_text", start + 1, size))
    probes = (
        texts.select("text", offsets.alias("growth"))
        .withColumn("shift", offsets)
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
        .withColumns(
            {
                "known_length": F.length("text") - length_diff,
                "piece_no": segment_indices,
            }
        )
        .filter(start + shift >= 0)
        .withColumn("piece", F.substr("text", start + shift + 1, size))
    )
    segment_lookup = Lookup(
        inverted_index, ["known_length", "piece_no", "piece"], "inner"
    )
    return (
        join_lookups(probes, segment_lookup, spread_by=["text"])
        .withColumn("distance", F.levenshtein("text", "known_text", max_edits))
        .filter("distance >= 0")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
        .select("text", "best.suggestion", "best.distance")
    )
