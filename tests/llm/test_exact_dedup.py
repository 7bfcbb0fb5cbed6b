"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstar.llm import exact_dedup
from courtstar.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows


def expected_groups(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        keep_id = pick(
            (candidate for candidate in doc_ids if candidate is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(doc_ids):
            yield doc_id, keep_id, len(doc_ids), i == doc_ids.index(keep_id), digest


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_finds_duplicates_in_edge_case_rows(spark, keep, pick):
    actual = find_exact_duplicates(
        documents(spark, make_edge_case_rows()), keep=keep
    ).drop("text_hash")
    assert_same_rows(actual, expected_groups(make_edge_case_rows(), pick))


@pytest.mark.parametrize("fan_in", [2, 5])
def test_finds_duplicates_across_rounds_of_unbalanced_merge_tree(
    spark_as_if_large, fan_in
):
    rng = random.Random(2)
    rows = [
        (i - 900, "hot" if i % 3 == 0 else str(rng.randrange(900)))
        for i in range(3_000)
    ]
    docs = documents(spark_as_if_large, rows).repartition(11)
    actual = find_exact_duplicates(docs, keep="largest", fan_in=fan_in).drop(
        "text_hash"
    )
    assert_same_rows(actual, expected_groups(rows, max))


def test_deep_merge_tree_continues_from_materialized_runs(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_ENTRIES_PER_VALUE", 7)
    rng = random.Random(3)
    rows = [(i, str(rng.randrange(1_500))) for i in range(3_000)]
    actual = find_exact_duplicates(documents(spark, rows).repartition(37)).drop(
        "text_hash"
    )
    assert_same_rows(actual, expected_groups(rows, min))


def test_merge_runs_distinguishes_texts_with_colliding_hashes():
    digest_a, digest_b = b"a" * 32, b"b" * 32
    runs = [
        (7, digest_a, 3, 0, 5, 0, 2),
        (7, digest_b, 3, 0, 1, 1, 1),
        (7, digest_a, 3, 0, 4, 2, 3),
    ]
    merged = merge_runs(np.array([*runs, (7, digest_a, 4, 0, 2, 3, 1)], ENTRY_DTYPE))
    assert merged[["rank", "copies"]].tolist() == [(4, 5), (2, 1), (1, 1)]


def test_raises_when_distinct_texts_collide_on_all_digests(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("ab" * 32))
    with pytest.raises(exact_dedup.DigestCollisionError):
        find_exact_duplicates(documents(spark, [(1, "this"), (2, "that")]))


def test_keeps_one_complete_row_per_text(either_spark):
    docs = documents(either_spark, make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated.dtypes == docs.dtypes
    rows = deduplicated.collect()
    assert all(row in docs.collect() for row in rows[:3])
    assert Counter(row.text or "" for row in rows) == Counter(
        {r[1] or "" for r in make_edge_case_rows()}
    )
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_groups(make_edge_case_rows(), max)
        if is_kept
    ]
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
