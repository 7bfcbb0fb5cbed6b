"""Corpus-wide removal of exact and near-duplicate lines.

Identical lines are first deduplicated to their first occurrence, with map-side aggregation before
the shuffle, so boilerplate shared by a third of all documents costs no more than any other line.
The distinct lines then go through the exact similarity join in ``set_join``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.scratch import stage_with_shuffle_cleanup
from courtstar.llm.set_join import POSITION_COLUMNS, find_earlier_matches
from courtstar.llm.texts import let, unwrap_struct, sanitize_text
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_parquet,
)

_LINE_NO_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class LineDedupResult:
    """The deduplicated ``documents``, plus one matching line for each removed near-duplicate."""

    documents: DataFrame
    near_copies: DataFrame


def dedup_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    bucket_entries: int = 200_000,
    counter_bits: int = 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineDedupResult:
    """Remove lines whose token Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by id, then line number. Tokens are the distinct
    words after splitting on ASCII whitespace and lowercasing A-Z. The earlier line may be in the
    same document and may itself be removed. ``documents`` contains every row with its cleaned
    text, ``n_lines`` and ``n_removed``, replacing any columns with those names.
    ``bucket_entries`` controls the join size per task and ``counter_bits`` the size of the token
    count table. Neither affects the result; more bits speed up the join on a larger corpus.

    Blank lines are always kept, null texts stay null with zero lines, and long lines are not
    truncated. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text are treated as one document and get the same result. Empty input returns no
    rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    text = sanitize_text(text_column)
    fallback_id = F.shiftrightunsigned(F.xxhash64(text), 2) + (1 << 62)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        *named(doc=F.coalesce(F.col(id_column).cast("long"), fallback_id), text=text),
        F.shiftleft(F.hash(text).cast("long"), 32).alias("variant"),
    )

    # Only the two small tables written to this folder are retained after the join.
    output_dir = create_scratch_folder(docs.sparkSession, "lines")
    with scratch_scope():
        distinct_lines = stage_with_shuffle_cleanup(
            _get_first_occurrences(keyed_docs), bytes=F.sum(F.octet_length("line"))
        )
        threshold_fraction = Fraction(threshold).limit_denominator(10_000)
        pairs = find_earlier_matches(
            distinct_lines, threshold_fraction, bucket_entries, counter_bits
        )
        earliest_match = F.min(F.struct("other_doc", "other_place", "jaccard")).alias(
            "match"
        )
        matches = write_parquet(
            pairs.groupBy(*POSITION_COLUMNS).agg(earliest_match),
            f"{output_dir}/matched",
        ).rows
        retained_lines = write_parquet(
            _get_retained_lines(distinct_lines.rows, matches), f"{output_dir}/kept"
        ).rows

    near_duplicates = matches.select(
        *named(
            doc_id="doc",
            line_no=_extract_line_no("place"),
            like_doc_id="match.other_doc",
        ),
        *named(
            like_line_no=_extract_line_no("match.other_place"), jaccard="match.jaccard"
        ),
    )
    return LineDedupResult(
        _rebuild_documents(keyed_docs, retained_lines, text_column), near_duplicates
    )


def _has_token(line: Column) -> Column:
    """Check whether the line contains anything other than ASCII whitespace.

    The first-character check usually short-circuits, which avoids copying the line for the regex.
    """
    return (F.ascii(line) > 0x20) | line.rlike(r"[^\x20\x09-\x0D]")


def _extract_line_no(position_column: str) -> Column:
    return F.col(position_column).bitwiseAND(_LINE_NO_MASK).cast("int")


def _get_first_occurrences(keyed_docs: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    position = F.struct("doc", (F.col("variant") + F.col("line_no")).alias("place"))
    return (
        keyed_docs.select("doc", "variant", exploded_lines)
        .filter(_has_token(F.col("line")))
        .groupBy("line")
        .agg(F.min(position).alias("first"))
        .select("first.*", "line")
    )


def _get_retained_lines(lines: DataFrame, matches: DataFrame) -> DataFrame:
    return (
        lines.join(matches, POSITION_COLUMNS, "left_anti")
        .groupBy("doc", F.col("place").bitwiseAND(~_LINE_NO_MASK).alias("variant"))
        .agg(F.collect_list(_extract_line_no("place")).alias("kept"))
    )


def _rebuild_documents(
    keyed_docs: DataFrame, retained_lines: DataFrame, text_column: str
) -> DataFrame:
    def filter_lines(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~_has_token(line), i))
        )
        retained_indices = F.sort_array(
            F.concat(blank_indices, F.coalesce("kept", F.array()))
        )
        return F.struct(
            *named(
                n=F.size(lines), left=F.transform(retained_indices, lambda i: lines[i])
            )
        )

    salted_docs = keyed_docs.withColumn("task", F.spark_partition_id()).drop("text")
    joined = join_lookups(
        salted_docs, Lookup(retained_lines, ["doc", "variant"]), spread_by=["task"]
    )
    lines = F.coalesce(F.split(f"row.{text_column}", "\n"), F.array())
    cleaned_text = F.when(F.col("lines.n") > 0, F.concat_ws("\n", "lines.left"))
    return unwrap_struct(
        joined.withColumn("lines", let(lines, filter_lines)),
        "row",
        **{text_column: cleaned_text},
        n_lines=F.col("lines.n").cast("long"),
        n_removed=(F.col("lines.n") - F.size("lines.left")).cast("long"),
    )
