"""A maximum-entropy language model with hashed features and a hierarchical softmax.

A token's probability is the product of the conditional probabilities along its path in the class
tree. Each factor is a softmax over ``FAN_OUT`` children, whose logits are the unigram log
probabilities plus one row of weights per feature. A feature is an n-gram or skip-gram preceding
the token, hashed together with the class into a fixed-size table. With zero weights, the model
reduces to the unigram model.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from courtstar.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets, concat_ranges

FAN_OUT = 16

# Each feature lists the backward offsets of its context words: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_BATCH = 4_096
_RUNNING_SUMS = np.tri(FAN_OUT, dtype=np.float32)
# After n updates, a weight row's learning rate is _GAIN / (_INERTIA + n).
_GAIN, _INERTIA = 3.0, 20.0


@dataclass(frozen=True)
class Classes:
    """The token class tree. ``choices[starts[t]:starts[t + 1]]`` is the path for token ``t``.

    Each choice is an edge encoded as ``class * FAN_OUT + child``. ``log_shares`` holds one row of
    log priors per class.
    """

    starts: np.ndarray
    choices: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray) -> Classes:
        """Build the tree using Huffman depths to minimize softmax evaluations per text.

        Subject to those depths, tokens that are adjacent in the input order share classes.
        """
        depths = _compute_huffman_depths(frequencies)
        # Build bottom-up, representing each class by its first token.
        representatives = np.arange(len(frequencies))
        levels = []
        class_count = 0
        for depth in range(depths.max(), 0, -1):
            tokens = np.flatnonzero(depths >= depth)
            children, child_indices = np.unique(
                representatives[tokens], return_inverse=True
            )
            levels.append((tokens, class_count * FAN_OUT + child_indices))
            representatives[tokens] = children[child_indices - child_indices % FAN_OUT]
            class_count += len(children[::FAN_OUT])

        tokens, edges = map(np.concatenate, zip(*levels, strict=True))
        child_counts = np.bincount(
            edges, frequencies[tokens], class_count * FAN_OUT
        ).reshape(-1, FAN_OUT)
        with np.errstate(divide="ignore"):
            log_priors = np.log(
                child_counts / child_counts.sum(axis=1, keepdims=True)
            ).astype(np.float32)
        edges_by_token = edges[np.argsort(tokens, kind="stable")].astype(np.int32)
        return cls(lengths_to_offsets(np.bincount(tokens)), edges_by_token, log_priors)


class _SparseBatch(NamedTuple):
    """A sparse feature matrix for the path edges of a token batch. ``rows`` indexes its nonzeros."""

    firsts: np.ndarray  # start offset of each token's path
    classes: np.ndarray
    chosen: np.ndarray  # target index into the flattened logits
    rows: np.ndarray  # shape: (feature, edge)


@dataclass(frozen=True)
class MaxEnt:
    """Hashed feature ``weights`` and per-row training update counts (``used``)."""

    classes: Classes
    features: Sequence[Sequence[int]]
    weights: np.ndarray
    used: np.ndarray

    @classmethod
    def untrained(
        cls, classes: Classes, features: Sequence[Sequence[int]], bits: int
    ) -> MaxEnt:
        """Create a zero-initialized model with ``2 ** bits`` weight rows per feature."""
        num_rows = len(features) << bits
        weights = np.zeros((num_rows, FAN_OUT), np.float32)
        update_counts = np.zeros(num_rows, np.float32)
        return cls(classes, features, weights, update_counts)

    def copy(self) -> MaxEnt:
        """Return a copy that can be trained without modifying this model.

        ``astype`` also replaces an unpickled array's dtype, which would make ``add.at`` very slow.
        """
        weights = self.weights.astype(np.float32)
        update_counts = self.used.astype(np.float32)
        return replace(self, weights=weights, used=update_counts)

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability, given its position within its text."""
        batch_log_probs = []
        for batch in self._batches(tokens, positions):
            logits = self._scores(batch)
            edge_log_probs = logits.take(batch.chosen) - np.log(
                np.exp(logits) @ _RUNNING_SUMS[-1]
            )
            batch_log_probs.append(
                np.add.reduceat(edge_log_probs, batch.firsts, dtype=np.float64)
            )
        return np.concatenate(batch_log_probs)

    def learn(self, tokens: np.ndarray, positions: np.ndarray) -> None:
        """Update the model in place by stochastic gradient ascent on the tokens' log-likelihood.

        The softmax gradient is the one-hot target minus the predicted distribution. Sampling one
        child gives an unbiased estimate and updates only two weights instead of the whole row.
        """
        rng = np.random.default_rng(tokens.sum())
        flat_weights = self.weights.ravel()
        for batch in self._batches(tokens, positions):
            unnormalized_cdf = _RUNNING_SUMS @ np.exp(self._scores(batch)).T
            draws = unnormalized_cdf[-1] * (
                1 - rng.random(len(batch.chosen), np.float32)
            )
            sampled = (
                (unnormalized_cdf < draws).view(np.uint8).sum(axis=0, dtype=np.uint8)
            )
            observed = batch.chosen & FAN_OUT - 1
            for row_indices in batch.rows:
                np.add.at(self.used, row_indices, np.float32(1))
                learning_rates = _GAIN / (_INERTIA + self.used.take(row_indices))
                row_offsets = row_indices * FAN_OUT
                np.add.at(flat_weights, row_offsets + observed, learning_rates)
                np.subtract.at(flat_weights, row_offsets + sampled, learning_rates)

    def _scores(self, batch: _SparseBatch) -> np.ndarray:
        """Return the child logits for each class along the batch's token paths."""
        logits = self.weights.take(batch.rows[0], axis=0)
        for row_indices in batch.rows[1:]:
            logits += self.weights.take(row_indices, axis=0)
        np.clip(logits, -30, 30, out=logits)
        logits += self.classes.log_shares.take(batch.classes, axis=0)
        return logits

    def _batches(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> Iterator[_SparseBatch]:
        context_hashes = np.stack(
            [_hash_contexts(tokens, positions, feature) for feature in self.features]
        )
        rows_per_feature = len(self.used) // len(self.features)
        feature_offsets = rows_per_feature * np.arange(len(self.features))[:, None]
        for batch_start in range(0, len(tokens), _TOKENS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _TOKENS_PER_BATCH)
            path_starts = self.classes.starts[tokens[batch_slice]]
            depths = self.classes.starts[tokens[batch_slice] + 1] - path_starts
            edges = self.classes.choices.take(concat_ranges(path_starts, depths))
            classes = edges // FAN_OUT
            hashes = context_hashes[:, batch_slice].repeat(
                depths, axis=1
            ) ^ classes.astype(np.uint64)
            hashes *= GOLDEN_RATIO
            row_indices = (hashes >> (65 - rows_per_feature.bit_length())).view(
                np.int64
            ) + feature_offsets
            target_indices = edges + FAN_OUT * (np.arange(len(classes)) - classes)
            yield _SparseBatch(
                lengths_to_offsets(depths)[:-1], classes, target_indices, row_indices
            )


def _compute_huffman_depths(frequencies: np.ndarray) -> np.ndarray:
    heap = sorted(zip(frequencies.tolist(), range(len(frequencies)), strict=True))
    parents = [0] * len(frequencies)
    while len(heap) > 1:
        # Only the first merge can have fewer than FAN_OUT children.
        children = [
            heapq.heappop(heap) for _ in range((len(heap) - 2) % (FAN_OUT - 1) + 2)
        ]
        for _, node in children:
            parents[node] = len(parents)
        heapq.heappush(
            heap, (sum(frequency for frequency, _ in children), len(parents))
        )
        parents.append(0)
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(frequencies)])


def _hash_contexts(
    tokens: np.ndarray, positions: np.ndarray, distances: Sequence[int]
) -> np.ndarray:
    """Hash the preceding tokens at the given distances, zero-padding before the start of a text."""
    hashes = np.ones(len(tokens), np.uint64)
    for distance in distances:
        context_tokens = np.roll(tokens, distance).view(np.uint64) + 1
        context_tokens[positions < distance] = 0
        hashes = mix64(hashes + context_tokens)
    return hashes
