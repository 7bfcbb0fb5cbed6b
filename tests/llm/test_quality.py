"""Test quality metrics against a Python reference and host-level filtering on synthetic hosts."""

import random
import re
from collections import Counter

import pytest

from courtstar.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words_of
from tests.tables import create_df

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_measures(text):
    words = words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    lines = list(filter(words_of, (text or "").split("\n")))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    fragments = ["a ", "A ", "b\n", "é#\t", "\n"]
    random_rows = [
        (i, "".join(rng.choices(fragments, k=i - 300))) for i in range(300, 420)
    ]
    rows = make_edge_case_rows() + random_rows + [(500, "again " * 50_000)]
    metrics_df = evaluate_quality(documents(spark, rows)).documents.select(
        "doc_id", *MEASURES
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_measures(text)) for doc_id, text, *_ in rows]
    )


def test_reports_failed_rules_by_name(spark):
    words = [f"word{i}" for i in range(50)]
    cases = {
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["too_short"],
        " ".join(words[:45] + words[:5]): [],
        " ".join(words[:44] + words[:5]): ["repetitive"],
        " | ".join(words): ["symbols"],
        " ".join(words).upper(): ["capitals"],
        " ".join(words) + "\nmenu" * 4: ["dup_lines"],
        " ".join(word * 4 for word in words): ["word_length"],
    }
    results = evaluate_quality(
        documents(spark, list(enumerate(cases)))
    ).documents.collect()
    assert {row.text: row.failed_rules for row in results} == cases
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_host_filter_drops_low_quality_hosts_but_not_small_hosts(either_spark):
    rng = random.Random(6)
    hosts = {f"site{i}.example": (60, 3 + i % 8) for i in range(30)}
    hosts |= {"giant.example": (1_000, 100), "tiny.example": (3, 2), None: (30, 27)}
    hosts |= {"https://WWW.Spam.example/a?b": (30, 27), "spam.example": (30, 27)}
    sources = [
        (host, i < n_bad)
        for host, (n_pages, n_bad) in hosts.items()
        for i in range(n_pages)
    ]
    rows = [
        (i, generate_text(rng, 3 if is_bad else 20), "aa", host)
        for i, (host, is_bad) in enumerate(sources)
    ]
    docs = documents(either_spark, rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = {
        host: n_pages - n_bad
        for host, (n_pages, n_bad) in hosts.items()
        if "pam" not in str(host)
    }
    assert dict(filtered_df.groupBy("source").count().collect()) == expected


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(7)
    hosts = [(rng.randrange(1, 200), rng.betavariate(4, 16)) for _ in range(4_000)]
    host_counts = [
        (n_pages, sum(rng.random() < rate for _ in range(n_pages)))
        for n_pages, rate in hosts
    ]
    prior = fit_beta_prior(
        create_df(spark, "documents long, failed long", *host_counts)
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.2)
