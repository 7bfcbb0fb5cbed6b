"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

Each text is measured and held against the rules. The failures are counted per host, and each
host's rate is shrunk towards that of a typical host by a beta prior that is fitted to all hosts.
A host whose documents mostly fail then loses the rest of them too, while a small host is not
condemned for one or two bad pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.texts import (
    let,
    repartition_small_input,
    text_or_empty,
    unwrap_struct,
)
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}{2,}"
REPEAT_WINDOW = 5

# The prior counts as at least and at most this many documents of a host.
_PRIOR_STRENGTH_BOUNDS = (4.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits of a good document. Percentages are of its words, or of its lines for lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 25
    max_capitals_percent: int = 50
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    # A host is rejected if its documents pass less than this share as often as a typical host's.
    min_host_pass_ratio: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a measured document breaks it."""
        words = F.col("n_words")
        chars = F.col("word_chars")
        shortest, longest = self.mean_word_length
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * words,
            "capitals": 100 * F.col("n_capital_runs")
            > self.max_capitals_percent * words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~chars.between(shortest * words, longest * words),
        }


@dataclass(frozen=True)
class BetaPrior:
    """The failure rate of a typical host, and how many documents that knowledge is worth."""

    mean: float
    strength: float

    def shrink(self, failed: Column, documents: Column) -> Column:
        return (failed + self.mean * self.strength) / (documents + self.strength)


@dataclass(frozen=True)
class QualityResult:
    """The judged ``documents``, the judged ``hosts`` and the prior that was fitted to them."""

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    carry: Sequence[str | Column] = ("*",),
    host_column: str = "source",
    text_column: str = "text",
) -> QualityResult:
    """Judge every document and every host.

    ``documents`` has the columns ``carry``, the measures, ``failed_rules``, ``host``,
    ``host_failure_rate`` (shrunk), ``host_rejected`` and ``kept``: no rule is broken and the host
    is not rejected. These replace carried columns of the same name. ``hosts`` also counts the
    failures of each rule. ``host_column`` holds a URL or a host, whatever its case or ``www.``.

    A null text is an empty one, and too short. Long texts are measured whole. A row without a
    host is judged by its text alone. Repeated rows each count, a value exactly at a limit passes,
    and an empty table gives empty results.
    """
    inputs = named(
        row=F.struct(*carry),
        host=_extract_host(host_column),
        text=text_or_empty(text_column),
    )
    split = (
        repartition_small_input(docs)
        .select(*inputs)
        .withColumns(_split_words_and_lines(F.col("text")))
    )
    measures = _build_quality_metrics()
    failures = rules.failures()
    broken = F.array_compact(
        F.array(*(F.when(test, rule) for rule, test in failures.items()))
    )
    measured = stage(
        split.select("row", "host", *named(**measures)).withColumn(
            "failed_rules", broken
        )
    ).rows

    tallies = stage(
        measured.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *named(
                documents=F.count("*"), failed=F.count_if(F.size("failed_rules") > 0)
            ),
            *(
                F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
                for rule in failures
            ),
        )
    ).rows
    prior = fit_beta_prior(tallies)
    rate = prior.shrink(F.col("failed"), F.col("documents"))
    rejected = 1 - rate < rules.min_host_pass_ratio * (1 - prior.mean)
    hosts = tallies.withColumns({"host_failure_rate": rate, "host_rejected": rejected})

    by_host = Lookup(hosts.select("host", "host_failure_rate", "host_rejected"), "host")
    placed = measured.select(
        "*", *named(file="_metadata.file_path", row_no="_metadata.row_index")
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    documents = unwrap_struct(
        join_lookups(placed, by_host, spread_by=["file", "row_no"]),
        "row",
        **{
            name: name
            for name in (*measures, "failed_rules", "host", "host_failure_rate")
        },
        host_rejected=host_rejected,
        kept=(F.size("failed_rules") == 0) & ~host_rejected,
    )
    return QualityResult(documents, hosts, prior)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), **columns: str
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with their own columns unchanged."""
    verdicts = evaluate_quality(
        docs, rules, carry=[F.struct("*").alias("doc")], **columns
    )
    return verdicts.documents.filter("kept").select("doc.*")


def fit_beta_prior(tallies: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to the ``failed`` of each host's ``documents``, by its moments.

    Every host counts once, so a giant one does not set the norm. The less the rates vary beyond
    what sampling explains, the stronger is the prior.
    """
    rate = F.col("failed") / F.col("documents")
    moments = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    mean, variance, sampling = (
        value or 0.0 for value in tallies.select(*moments).first()
    )
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    between_hosts = variance - mean * (1 - mean) * sampling
    if between_hosts <= 0:
        return BetaPrior(mean, strongest)
    strength = mean * (1 - mean) * (1 - sampling) / between_hosts - 1
    return BetaPrior(mean, min(max(strength, weakest), strongest))


def _extract_host(column: str) -> Column:
    given = F.trim(F.col(column).cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(given, F.lit("HOST")), given))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def _split_words_and_lines(text: Column) -> dict[str, Column]:
    return {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }


def _build_quality_metrics() -> dict[str, Column]:
    without_symbols = F.regexp_replace("text", SYMBOL_PATTERN, "")
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.octet_length("text") - F.octet_length(without_symbols),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            let(F.col("words"), _build_sliding_windows),
            _count_words_in_repeated_windows,
        ),
        "n_lines": F.size("lines"),
        "n_capital_runs": F.regexp_count("text", F.lit(UPPERCASE_PATTERN)),
    }
    return {name: measure.cast("long") for name, measure in measures.items()}


def _build_sliding_windows(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + shift] for shift in range(REPEAT_WINDOW))
        )

    last = F.size(words) - REPEAT_WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window_at))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together, so a long text costs n log n steps."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["words"] for step in (-1, 1))
            return (entry["words"] == before) | (entry["words"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered_words(starts: Column) -> Column:
        def added(start: Column, place: Column) -> Column:
            return F.least(start - F.get(starts, place - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, added), F.lit(0), lambda total, more: total + more
        )

    placed = F.transform(
        windows, lambda words, start: F.struct(*named(words=words, start=start))
    )
    count = let(let(F.sort_array(placed), repeated_starts), covered_words)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )
