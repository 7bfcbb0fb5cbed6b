"""Test the string kernel against its definition and the toxicity model on synthetic sentences."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from courtstar.llm.string_kernel import DECAY, DEGREE, MAX_SKIPS, ORDER, Landmarks
from courtstar.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.tables import create_df

INSULTS = ("idiot", "stupid", "moron", "worthless", "pathetic")
HARMLESS = ("idiom", "studio", "morning", "worthwhile", "path", "pilot", "rapid")


def generate_sentence(rng, *extra_words):
    words = [*generate_text(rng, 8).split(), *extra_words]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), ORDER):
            if (skips := positions[-1] - positions[0] + 1 - ORDER) <= MAX_SKIPS:
                weights[tuple(padded[i] for i in positions)] += DECAY**skips
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    left_features = extract_features(left)
    right_features = extract_features(right)
    return (
        sum(
            weight * right_features.get(key, 0) for key, weight in left_features.items()
        )
        ** DEGREE
    )


@pytest.fixture(scope="module", params=[0, 6], ids=["sentences", "documents"])
def model(request, spark):
    rng = random.Random(24)

    def make_text(keywords):
        filler = [generate_sentence(rng) for _ in range(request.param)]
        return " ".join(
            [*filler[:2], generate_sentence(rng, rng.choice(keywords)), *filler[2:]]
        )

    rows = [(make_text(INSULTS), 1) for _ in range(100)] + [
        (make_text(HARMLESS), 0) for _ in range(400)
    ]
    rows += [
        (None, 1),
        ("", 0),
        ("!!!", 1),
        (make_text(INSULTS), None),
        (make_text(HARMLESS), 1),
    ]
    return train_toxicity_model(
        create_df(spark, "text string, toxic int", *rows), landmarks=128
    )


def test_kernel_and_nystrom_features_match_reference():
    words = ["idiot", "idiiot", "banana", "a", "жажа😀", "aaaaaaa", "idiot"]
    landmarks = Landmarks(pa.array(words))
    expected = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    assert np.concatenate(list(landmarks.kernel(landmarks.words))) == pytest.approx(
        expected
    )
    features = landmarks.project(landmarks.words, landmarks.whitening())
    assert features @ features.T == pytest.approx(expected, abs=1e-5)


def test_detects_plain_and_obfuscated_insults_in_held_out_text(spark, model):
    rng = random.Random(25)
    obfuscated = ["I.D.I.O.T!!", "s t u p i d", "mo-ron"]
    obfuscated += ["idiiot", "stuupid", "wort7hless", "pathxetic"]
    cases = {generate_sentence(rng, word): True for word in (*INSULTS, *obfuscated)}
    cases |= {generate_sentence(rng, word): False for word in HARMLESS * 10}
    long_text = generate_text(rng, 50_000)
    cases |= {long_text: False, f"{long_text} moron": True}
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(cases))), model
    ).collect()
    assert [
        row.text[-90:] for row in scored_rows if (row.score >= 0.7) != cases[row.text]
    ] == []


def test_edge_case_rows_are_not_toxic(spark, model):
    scores = [
        row.score
        for row in score_toxicity(
            documents(spark, make_edge_case_rows()), model
        ).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.3 for score in scores
    )


def test_long_text_without_spaces_is_not_truncated(model):
    clean_score, toxic_score = model.probabilities(
        pa.array(["日本" * 500_000, "ab" * 500_000 + "idiot"])
    )
    assert clean_score < 0.3 < 0.7 <= toxic_score


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("fine words", 0)],
        [("idiot", 1)],
        [("...", 1), ("?", 0)],
        [("same", 0), ("same", 1)],
    ],
    ids=["none", "clean_only", "toxic_only", "wordless", "contradictory"],
)
def test_degenerate_training_data_yields_valid_probabilities(spark, rows):
    model = train_toxicity_model(create_df(spark, "text string, toxic int", *rows))
    scores = model.probabilities(pa.array(["", "fine words", "idiot"]))
    assert ((scores >= 0) & (scores <= 1)).all()
