"""Test unigram scores against a Python reference, model normalization and word-order learning."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from courtstar.llm.lm_scoring import score_texts, train_text_model
from courtstar.llm.maxent import FEATURES, Classes, MaxEnt
from tests.compare import assert_same_rows
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows, words_of


def reference_base_scores(training_texts, rows):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


@pytest.mark.parametrize("vocabulary_size", [0, 50, 100_000])
def test_base_scores_are_independent_of_broadcast_vocabulary_size(
    spark_as_if_large, vocabulary_size
):
    rows = make_edge_case_rows() + [(300, "x" * 100), (301, "x" * 100)]
    train_df = documents(spark_as_if_large, rows[1::2])
    model = train_text_model(
        train_df, vocabulary_size=vocabulary_size, hash_bits=8, rounds=1
    )
    assert len(model.vocabulary.words) <= vocabulary_size
    scores = score_texts(documents(spark_as_if_large, rows), model).collect()
    expected = reference_base_scores([text for _, text, *_ in rows[1::2]], rows)
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(17)
    smoothed_counts = rng.zipf(1.3, 700).clip(max=10**9) + 0.5
    model = MaxEnt.untrained(Classes.by_frequency(smoothed_counts), FEATURES, bits=6)
    token_ids = np.array([[3, 9, 27, next_token] for next_token in range(700)]).ravel()

    def get_next_token_probs():
        return np.exp(
            model.log_probabilities(token_ids, np.arange(len(token_ids)) % 4)[3::4]
        )

    assert get_next_token_probs() == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-4
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    assert get_next_token_probs().sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("distance", [1, 3], ids=["bigram", "skip"])
def test_learned_word_order_generalizes_to_held_out_text(spark, distance):
    rng = random.Random(18)

    def make_text(shuffled=False):
        word_ids = rng.choices(range(40), k=distance)
        while len(word_ids) < 60:
            word_ids.append((7 * word_ids[-distance] + rng.randrange(2)) % 40)
        return " ".join(
            f"w{n}" for n in (rng.sample(word_ids, 60) if shuffled else word_ids)
        )

    train_df = documents(spark, [(i, make_text()) for i in range(1_500)]).repartition(3)
    model = train_text_model(train_df, hash_bits=12)
    held_out_df = documents(spark, [(0, make_text()), (1, make_text(shuffled=True))])
    ordered, shuffled = sorted(score_texts(held_out_df, model).collect())
    assert ordered.score > 0.5 * ordered.base_score and ordered.perplexity < 6
    assert shuffled.score < shuffled.base_score


def test_model_trained_on_empty_corpus_has_only_unknown_token(spark):
    model = train_text_model(documents(spark, []), hash_bits=4)
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
