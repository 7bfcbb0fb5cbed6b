"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from courtstar.llm import set_join
from courtstar.llm.line_dedup import dedup_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    words_of,
)


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def reference_dedup(rows, threshold=Fraction(4, 5)):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = frozenset(words_of(ascii_lower(line)))
            if not tokens or all(jaccard(tokens, other) < threshold for other in seen):
                retained_lines.append(line)
            seen.add(tokens)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_near_duplicate_documents(rng, line_lengths):
    """Build documents from variants of a few base lines, many near the similarity threshold."""
    lines = []
    for n_words in line_lengths:
        vocabulary = [f"w{i}" for i in range(3 * n_words + 5)]
        base_words = rng.sample(vocabulary, n_words)
        for _ in range(12):
            shared_words = rng.sample(
                base_words, n_words - rng.randint(0, n_words // 5)
            )
            line = " ".join(
                shared_words + rng.sample(vocabulary, rng.randint(0, n_words // 4 + 1))
            )
            lines += [rng.choice([line, line.upper(), f" {line}\r"])] * rng.randint(
                1, 2
            )
    rng.shuffle(lines)
    return [(i - 20, "\n".join(lines[i::60])) for i in range(60)]


def cleaned(result):
    return result.documents.select("doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize("threshold", [0.8, 0.55, 1.0])
def test_dedup_matches_reference_across_line_lengths(spark, threshold):
    line_lengths = [
        1,
        2,
        4,
        5,
        5,
        9,
        10,
        20,
        55,
        64,
        70,
        120,
        135,
        260,
        500,
        1_050,
        2_300,
    ]
    rows = make_near_duplicate_documents(random.Random(14), line_lengths) + list(
        enumerate(EDGE_CASE_TEXTS, start=100)
    )
    result = dedup_lines(documents(spark, rows), threshold=threshold, counter_bits=10)
    assert_same_rows(cleaned(result), reference_dedup(rows, Fraction(str(threshold))))

    def get_tokens(doc_id, line_no):
        return set(words_of(ascii_lower(dict(rows)[doc_id].split("\n")[line_no])))

    pairs = result.near_copies.collect()
    assert pairs and all(pair[2:4] < pair[:2] for pair in pairs)
    assert all(
        float(jaccard(get_tokens(*pair[:2]), get_tokens(*pair[2:4]))) == pair[4]
        for pair in pairs
    )


def test_bucket_splitting_and_extra_rounds_preserve_all_matches(
    spark_as_if_large, monkeypatch
):
    rng = random.Random(15)
    search_calls = []
    original_search = set_join._search

    def search_spy(entries, threshold, reach):
        search_calls.append((reach, entries.selectExpr("max(chunks)").first()[0]))
        return original_search(entries, threshold, reach)

    monkeypatch.setattr(set_join, "_search", search_spy)
    lines = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(5, 9))) for _ in range(900)
    ]
    rows = [(i, "\n".join(lines[i::90])) for i in range(90)]
    result = dedup_lines(
        documents(spark_as_if_large, rows), bucket_entries=10, counter_bits=10
    )
    assert_same_rows(cleaned(result), reference_dedup(rows))
    assert len(search_calls) > 2 and search_calls[0][1] > 16


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_verify = set_join._verify

    def verify_spy(candidates_df, *args):
        pair_counts.append(candidates_df.selectExpr("sum(size(candidates))").first()[0])
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(set_join, "_verify", verify_spy)
    template = generate_text(random.Random(16), 20)
    rows = [(i, f"{template} visitor{i}") for i in range(10_000)]
    result = dedup_lines(documents(spark, rows), counter_bits=16)
    assert_same_rows(result.documents.filter("n_removed = 0").select("doc_id"), [(0,)])
    assert sum(pair_counts) < 30 * len(rows)


def test_handles_null_and_duplicate_ids_and_preserves_other_columns(spark):
    rows = [(None, "shared\nalone"), (7, "shared\n\nseven"), (7, "shared\n\nseven")]
    rows += [(8, "first\nshared"), (8, "shared\nsecond"), (None, None)]
    docs = documents(spark, rows)
    deduped_df = dedup_lines(docs, counter_bits=10).documents
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_removed"]
    expected = [(None, "alone"), *rows[1:3], (8, "first"), (8, "second"), (None, None)]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "line"),
        [(*row, "line") for row in expected],
    )
