"""Test GRU gradients against finite differences and language ID on synthetic languages."""

import random

import numpy as np
import pytest

from courtstar.llm.gru import PADDING, BiGru
from courtstar.llm.language import (
    drop_unidentified,
    identify_languages,
    detect_language_spans,
    train_language_model,
)
from courtstar.llm.sampling import sample_per_label, with_sampled_labels
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.tables import create_df


def make_labelled_documents(seed, docs_per_lang, n_words):
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, n_words, lang), lang)
        for i in range(docs_per_lang)
        for lang in SYLLABLES
    ]


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_documents(19, 40, 50) + make_edge_case_rows()),
        steps=60,
    )


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(20)
    network = BiGru(*(3 * weights.astype(float) for weights in BiGru.random(3, 4, rng)))
    windows = rng.integers(3, size=(7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, :2] = PADDING

    def compute_loss(candidate):
        label_probs = candidate.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-5
        )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BiGru.random(2, 8, np.random.default_rng(21))
    baseline, *perturbed = network.probabilities(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[1, 0]
    assert baseline not in perturbed
    padded = network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)
    assert padded[1, 0, 0] == pytest.approx(baseline)


def test_identifies_short_held_out_texts(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_documents(22, 100, 3)), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97


def test_score_and_spans_cover_entire_mixed_language_text(spark, model):
    rng = random.Random(23)
    prefix = generate_text(rng, 1_000, "bb")
    body = generate_text(rng, 4_000, "aa")
    docs = documents(spark, [(1, f"{prefix} {body}"), (2, None)])
    mixed, empty = sorted(
        detect_language_spans(identify_languages(docs, model), model).collect()
    )
    n_bytes = len(mixed.text.encode())
    assert (mixed.lang_pred, mixed.score) == (
        "aa",
        pytest.approx(len(body) / n_bytes, abs=0.05),
    )
    assert sum(span.length for span in mixed.spans) == n_bytes and empty.spans == []
    is_correct = [
        (span.lang == "bb") == (span.start < n_bytes - len(body) - 9)
        for span in mixed.spans
    ]
    assert np.average(is_correct, weights=[span.length for span in mixed.spans]) > 0.95


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, make_edge_case_rows())
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        assert (
            (row.lang_pred in SYLLABLES) == has_letter(row.text) == (0 < row.score <= 1)
        )
        assert has_letter(row.text) or (row.lang_pred, row.score) == ("und", 0)
    filtered_df = drop_unidentified(docs, model, min_score=0.9)
    assert filtered_df.dtypes == docs.dtypes
    expected = [(row.doc_id, "score") for row in predictions if row.score >= 0.9]
    assert_same_rows(filtered_df.select("doc_id", "score"), expected)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "some words"), (2, "12")])
    model = train_language_model(docs)
    assert_same_rows(
        identify_languages(docs, model).select("lang_pred"), [("und",)] * 2
    )
    assert_same_rows(drop_unidentified(docs, model).select("doc_id"), [(1,)])


def test_sample_is_capped_per_label_and_deterministic(spark):
    rows = [("big", f"{i:010}") for i in range(5_000)] + [("big", "one copy")] * 2_000
    rows += [
        ("small", "kept whole"),
        ("least", "x"),
        (None, "no label"),
        ("small", None),
    ]
    examples_df = create_df(spark, "label string, text string", *rows)
    sample = sample_per_label(examples_df, bytes_per_label=1_000, max_labels=2)
    assert sample["label"].to_pylist() == ["big"] * 100 + ["small"]
    assert sample == sample_per_label(examples_df.repartition(5), 1_000, 2)


def test_labels_are_sampled_before_joining_documents(spark_as_if_large):
    docs = spark_as_if_large.range(3_000).selectExpr("id AS doc_id", "'old' AS toxic")
    labels_df = docs.selectExpr(
        "doc_id", "if(doc_id < 5, 1, if(doc_id > 9, 0, NULL)) AS toxic"
    )
    sampled_df = with_sampled_labels(docs, labels_df, "toxic", rows_per_label=50)
    assert_same_rows(sampled_df.groupBy("toxic").count(), [(0, 50), (1, 5)])
    assert "SortMergeJoin" not in get_physical_plan(sampled_df)
