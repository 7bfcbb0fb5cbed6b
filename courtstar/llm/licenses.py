"""License notice detection using n-gram matching and diagonal voting.

Each n-gram of ``gram_words`` words is joined by hash to its positions in the templates. Each hit
votes for a diagonal: its text position minus its template position. A verbatim notice puts all its
votes on one diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are therefore merged into a band, whose hits are then verified word by word
and in order.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtstar.functions import named
from courtstar.llm.license_templates import TEMPLATES, Template
from courtstar.llm.texts import repartition_small_input, text_or_empty
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import stage

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A single hit on a diagonal is treated as a chance match, unless it covers the whole template.
_MIN_VOTES = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 2,
    max_drift: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``spans`` (verified notices in text order) for each row.

    A span has ``first_word`` and ``last_word`` (zero-based), ``template`` (its index), ``label``
    and ``score``: the matched word count divided by the template or span length, whichever is
    greater. Diagonals up to ``max_drift`` apart are merged, except for exact-match templates,
    where every occurrence is reported, including overlapping ones. Matching ignores ASCII case
    and ASCII punctuation.

    Null and empty texts have no words or spans, and long texts are not truncated. Rows with null
    or duplicate ids each get their own result. Empty input returns no rows, and other columns
    are ignored. Only the hits are shuffled, never the texts.
    """
    template_index = _build_template_index(docs.sparkSession, templates, gram_words)
    tokenized = repartition_small_input(docs).select(
        *named(doc_id=id_column, words=_tokenize(text_or_empty(text_column)))
    )
    ngrams = tokenized.withColumn("row_no", F.monotonically_increasing_id()).select(
        "row_no",
        "doc_id",
        *named(n_words=F.size("words").cast("long"), grams=_build_ngrams(gram_words)),
    )
    exploded = ngrams.select(
        "row_no",
        "doc_id",
        "n_words",
        F.posexplode_outer("grams").alias("place", "gram"),
    )
    # Keep the first n-gram even if unmatched, so the same pass also lists every document.
    is_first = F.coalesce("place", F.lit(0)) == 0
    hits = stage(
        exploded.join(
            F.broadcast(template_index),
            F.xxhash64("gram") == F.col("gram_hash"),
            "left",
        )
        .filter(is_first | F.isnotnull("gram_hash"))
        .drop("gram_hash")
    ).rows

    bands = _merge_diagonals(_filter_diagonals_by_votes(hits, gram_words), max_drift)
    span = F.struct("first_word", "last_word", "template", "label", "score")
    spans_by_row = (
        _build_verified_spans(bands, gram_words)
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    all_docs = hits.filter(is_first).select("row_no", "doc_id", "n_words")
    return all_docs.join(spans_by_row, "row_no", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_ngrams(gram_words: int) -> Column:
    """Return the n-grams of ``words`` as an array of structs with ``gram_words`` fields."""
    num_ngrams = F.greatest(F.size("words") - (gram_words - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice("words", offset + 1, num_ngrams) for offset in range(gram_words))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Build an inverted index from ``gram_hash`` to its template occurrences (``uses``).

    The index size depends only on ``templates``.
    """
    schema = StructType.fromDDL("no int, label string, text string, min_score double")
    templates_df = create_literal_df(
        spark, [(i, *entry) for i, entry in enumerate(templates)], schema
    )
    templates_df = templates_df.withColumn("words", _tokenize(F.col("text")))
    if short_template := templates_df.filter(F.size("words") < gram_words).first():
        raise ValueError(
            f"the template {short_template.text!r} has fewer than {gram_words} words"
        )

    template = F.struct("no", "label", "min_score", F.size("words").alias("length"))
    ngrams = F.posexplode(_build_ngrams(gram_words)).alias(
        "template_place", "template_gram"
    )
    return (
        templates_df.select(template.alias("template"), ngrams)
        .coalesce(1)
        .groupBy(F.xxhash64("template_gram").alias("gram_hash"))
        .agg(
            F.collect_list(
                F.struct("template", "template_place", "template_gram")
            ).alias("uses")
        )
    )


def _filter_diagonals_by_votes(hits: DataFrame, gram_words: int) -> DataFrame:
    """Group ``hits`` by diagonal and keep the diagonals with enough votes.

    Each diagonal has at most one hit per template word.
    """
    words_match = F.col("gram") == F.col("template_gram")
    hit = F.struct("place", "template_place", words_match.alias("same_words"))
    diagonal = F.col("place") - F.col("template_place")
    required_votes = F.least(
        F.lit(_MIN_VOTES), F.col("template.length") - (gram_words - 1)
    )
    return (
        hits.select("row_no", "place", "gram", F.inline("uses"))
        .select("row_no", "template", *named(diagonal=diagonal, hit=hit))
        .repartition("row_no")
        .groupBy("row_no", "template", "diagonal")
        .agg(F.collect_list("hit").alias("hits"))
        .filter(F.size("hits") >= required_votes)
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    window_spec = Window.partitionBy("row_no", "template.no").orderBy("diagonal")
    allowed_drift = F.when(F.col("template.min_score") < 1, max_drift).otherwise(0)
    is_band_start = (
        F.col("diagonal") - F.lag("diagonal").over(window_spec) > allowed_drift
    )
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", F.count_if("opens_band").over(window_spec))
        .groupBy("row_no", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _build_verified_spans(bands: DataFrame, gram_words: int) -> DataFrame:
    """Build spans by chaining hits that match exactly and advance in both text and template."""

    def build_chain(
        first_pos: Column, last_pos: Column, template_pos: Column, num_matched: Column
    ) -> Column:
        return F.struct(
            *named(first=first_pos, last=last_pos, at=template_pos, matched=num_matched)
        )

    def extend_chain(chain: Column, hit: Column) -> Column:
        text_pos = hit["place"]
        template_pos = hit["template_place"]
        num_new_words = F.least(
            text_pos - chain["last"], template_pos - chain["at"], F.lit(gram_words)
        )
        first_pos = F.coalesce(chain["first"], text_pos)
        extended = build_chain(
            first_pos, text_pos, template_pos, chain["matched"] + num_new_words
        )
        return F.when(hit["same_words"] & (num_new_words > 0), extended).otherwise(
            chain
        )

    null_pos = F.lit(None).cast("int")
    chain = F.aggregate(
        "hits", build_chain(null_pos, null_pos, null_pos, F.lit(0)), extend_chain
    )
    first_pos = F.col("chain.first")
    last_pos = F.col("chain.last") + (gram_words - 1)
    score = F.col("chain.matched") / F.greatest(
        "template.length", last_pos - first_pos + 1
    )
    return (
        bands.withColumn("chain", chain)
        .filter(score >= F.col("template.min_score"))
        .select(
            "row_no",
            *named(first_word=first_pos.cast("long"), last_word=last_pos.cast("long")),
            *named(template="template.no", label="template.label", score=score),
        )
    )
