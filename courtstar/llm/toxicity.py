"""Toxicity scoring with the support vector machine (SVM) from ``string_kernel``.

A sentence is scored by its most toxic word, so training treats labelled sentences as bags of
words (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002): every word
in a non-toxic sentence is a negative, and the top-scoring word in a toxic one is a positive.
Logistic regression then calibrates a text's highest margins into a probability. Scoring is a single
pass with no shuffle, in which each worker evaluates the kernel once per distinct word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.arrays import WordCache
from courtstar.llm.sampling import sample_per_label
from courtstar.llm.sentences import Sentences, extract_normalized_words
from courtstar.llm.string_kernel import Landmarks, WordKernelClassifier
from courtstar.llm.texts import (
    with_block_columns,
    iter_blocks,
    repartition_small_input,
    sanitize_text,
)

# Number of top word margins used to compute a text's probability.
_NUM_EVIDENCE_FEATURES = 3
# Clipping range: lower margins are noise from unseen words, and higher ones add no further signal.
_MARGIN_BOUNDS = (-0.6, 0.4)
_NUM_REFITS = 3
_NEGATIVES_PER_FIT = 4_000
# Margin violation costs for a regular word, an obfuscated variant and a positive with no cue.
_COST = 10.0
_DISGUISE_COST = 1.0
_GUESS_COST = 0.1
_MAX_LANDMARK_LENGTH = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier (``None`` if there were no toxic words) and its calibration weights."""

    machine: WordKernelClassifier | None
    calibration: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return an intercept and the top word margins per text, scaled from 0 (non-toxic) to 2."""
        features = np.zeros((len(texts), 1 + _NUM_EVIDENCE_FEATURES))
        features[:, 0] = 1
        if self.machine:
            words, text_indices = extract_normalized_words(texts)
            margins = self._margins(words.dictionary).to_numpy()[words.indices]
            candidates = np.flatnonzero(margins > _MARGIN_BOUNDS[0])
            candidates = candidates[
                np.lexsort((-margins[candidates], text_indices[candidates]))
            ]
            row_indices = text_indices[candidates]
            ranks = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            is_top_k = ranks < _NUM_EVIDENCE_FEATURES
            scaled_margins = np.interp(
                margins[candidates[is_top_k]], _MARGIN_BOUNDS, (0, 2)
            )
            features[row_indices[is_top_k], 1 + ranks[is_top_k]] = scaled_margins
        return features

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.evidence(texts) @ self.calibration)

    @cached_property
    def _margins(self) -> WordCache:
        return WordCache(lambda words: pa.array(self.machine.margins(words)))

    def __reduce__(self) -> tuple:
        """Exclude the margin cache when pickling."""
        return type(self), (self.machine, self.calibration)


def train_toxicity_model(
    labelled_df: DataFrame,
    *,
    sample_bytes_per_label: int = 6 << 20,
    landmarks: int = 512,
    seed: int = 0,
    label_column: str = "toxic",
    text_column: str = "text",
) -> ToxicityModel:
    """Train the model on sentences or documents labelled 1 (toxic) or 0 (non-toxic).

    Samples at most ``sample_bytes_per_label`` of distinct, untruncated texts per label. Empty texts
    and any other labels, including null, are ignored. With no toxic examples, the model gives
    every text the same score.
    """
    label = F.when(
        F.col(label_column).cast("int").isin(0, 1), F.col(label_column).cast("boolean")
    )
    examples = labelled_df.select(*named(label=label, text=sanitize_text(text_column)))
    sample = sample_per_label(examples, sample_bytes_per_label, max_labels=2)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    return fit_toxicity(texts, is_toxic, landmarks, seed)


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int, seed: int
) -> ToxicityModel:
    """Fit the model to an in-memory sample."""
    classifier = None
    if is_toxic.any():
        sentences = Sentences.of(texts, is_toxic)
        classifier = _fit_word_classifier(
            sentences, landmarks, np.random.default_rng(seed)
        )
    uncalibrated = ToxicityModel(classifier, np.zeros(1 + _NUM_EVIDENCE_FEATURES))
    if not len(texts):
        return uncalibrated
    features = np.concatenate(
        [uncalibrated.evidence(block) for block in iter_blocks([texts])]
    )
    return ToxicityModel(classifier, _fit_logistic(features, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column holding the probability that the text is toxic.

    The full text is scored; other columns and duplicate rows do not affect the result.
    Null and empty texts score the same as a text with no toxic words. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_block(texts: pa.Array) -> list:
        return [broadcast_model.value.probabilities(texts)]

    return with_block_columns(
        repartition_small_input(docs),
        sanitize_text(text_column),
        "score double",
        score_block,
    )


def _fit_word_classifier(
    sentences: Sentences, num_landmarks: int, rng: np.random.Generator
) -> WordKernelClassifier | None:
    """Alternate between selecting positive words and hard negatives, and refitting the SVM."""
    vocabulary = sentences.vocabulary
    initial_scores = sentences.suspicion()
    is_toxic = sentences.label_by(initial_scores)
    non_toxic_counts = np.bincount(
        sentences.words[~sentences.in_toxic_text], minlength=len(vocabulary)
    )
    non_toxic_indices = np.flatnonzero(non_toxic_counts)
    negatives = rng.permutation(non_toxic_indices)[:_NEGATIVES_PER_FIT]
    classifier = None
    is_short = pc.utf8_length(vocabulary).to_numpy() <= _MAX_LANDMARK_LENGTH

    for _ in range(_NUM_REFITS):
        margins = classifier.margins(vocabulary) if classifier else initial_scores
        positives, positive_counts = np.unique(
            sentences.best_words(margins, is_toxic), return_counts=True
        )
        hard_negatives = non_toxic_indices[
            np.argsort(-margins[non_toxic_indices], kind="stable")
        ]
        negatives = np.union1d(negatives, hard_negatives[:_NEGATIVES_PER_FIT])
        # Use likely support vectors as landmarks: frequent toxic words, then the hardest negatives.
        frequent_positives = positives[np.argsort(-positive_counts, kind="stable")][
            : num_landmarks * 3 // 4
        ]
        landmark_candidates = np.concatenate([frequent_positives, hard_negatives])
        if not len(positives) or not is_short[landmark_candidates].any():
            return None
        landmarks = Landmarks(
            vocabulary.take(
                landmark_candidates[is_short[landmark_candidates]][:num_landmarks]
            )
        )

        cue_words = vocabulary.take(
            frequent_positives[initial_scores[frequent_positives] > 0]
        )
        augmented_words = _augment_with_insertions(cue_words.to_pylist(), rng)
        words = pa.concat_arrays(
            [vocabulary.take(np.append(negatives, positives)), augmented_words]
        )
        signed_labels = np.where(np.arange(len(words)) < len(negatives), -1, 1)
        positive_costs = (
            np.where(initial_scores[positives] > 0, _COST, _GUESS_COST)
            * positive_counts**0.5
        )
        negative_costs = _COST * non_toxic_counts[negatives] ** 0.5
        costs = (
            negative_costs,
            positive_costs,
            np.full(len(augmented_words), _DISGUISE_COST),
        )
        classifier = WordKernelClassifier.fit(
            landmarks, words, signed_labels, np.concatenate(costs)
        )
    return classifier


def _augment_with_insertions(words: list[str], rng: np.random.Generator) -> pa.Array:
    """Generate variants with a digit or repeated character inserted at each interior position."""
    variants = [
        word[:position]
        + rng.choice([word[position - 1], str(rng.integers(10))])
        + word[position:]
        for word in words
        for position in range(1, len(word) if len(word) <= _MAX_LANDMARK_LENGTH else 0)
    ]
    return pa.array(variants, pa.string())


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression with balanced class weights using Newton's method."""
    sample_weights = len(is_toxic) / 2 / np.bincount(is_toxic)[is_toxic.astype(int)]
    l2_penalty = np.diag([0.01, *[1.0] * _NUM_EVIDENCE_FEATURES])
    coefficients = np.zeros(1 + _NUM_EVIDENCE_FEATURES)
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probabilities - is_toxic))
            + l2_penalty @ coefficients
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
            + l2_penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
