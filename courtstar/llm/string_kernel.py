"""Word-level support vector machine (SVM) with a subsequence kernel and Nystroem approximation.

Two words are similar if they share subsequences of ``ORDER`` characters, each weighted by
``DECAY`` per skipped character (Lodhi et al., "Text Classification using String Kernels", 2002).
This keeps misspellings such as ``idiiot`` close to ``idiot``. Subsequences that skip more than
``MAX_SKIPS`` characters are pruned (Seewald and Kleedorfer, "Lambda Pruning", 2007), which makes
the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtstar.llm.arrays import (
    GOLDEN_RATIO,
    concat_ranges,
    is_run_start,
    iter_weighted_slices,
)

ORDER = 3
MAX_SKIPS = 2
DECAY = 0.6
# Exponent applied to the normalised kernel to separate close spelling variants from weak matches.
DEGREE = 2

_BYTES_PER_BATCH = 4_096
# Word index, subsequence hash and skip count are packed into one integer to sort them together.
_HASH_BITS, _SKIP_BITS = 48, 2


class _Spectrum(NamedTuple):
    """L2-normalised word feature vectors in sparse coordinate format, sorted by word index."""

    words: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: pa.Array):
        self.words = words
        spectrum = _compute_spectrum(words)
        order = np.argsort(spectrum.subsequences, kind="stable")
        self._owners = spectrum.words[order]
        self._weights = spectrum.weights[order]
        self._known, self._firsts, self._counts = np.unique(
            spectrum.subsequences[order], return_index=True, return_counts=True
        )

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        for batch_slice in iter_weighted_slices(
            pc.binary_length(words).to_numpy() + 2, _BYTES_PER_BATCH
        ):
            word_indices, subsequences, weights = _compute_spectrum(words[batch_slice])
            match_indices = (
                pc.index_in(subsequences, pa.array(self._known))
                .fill_null(-1)
                .to_numpy()
            )
            counts = np.where(match_indices >= 0, self._counts[match_indices], 0)
            postings = concat_ranges(self._firsts[match_indices], counts)
            shape = batch_slice.stop - batch_slice.start, len(self.words)
            flat_indices = (
                np.repeat(word_indices * shape[1], counts) + self._owners[postings]
            )
            products = np.repeat(weights, counts) * self._weights[postings]
            kernel_rows = np.bincount(
                flat_indices, products, shape[0] * shape[1]
            ).reshape(shape)
            kernel_rows **= DEGREE
            yield kernel_rows

    def project(self, words: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the kernel rows of ``words`` by ``matrix``."""
        batches = [
            (kernel_rows @ matrix).astype(np.float32)
            for kernel_rows in self.kernel(words)
        ]
        return (
            np.concatenate(batches)
            if batches
            else np.zeros((0, *matrix.shape[1:]), np.float32)
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from kernel rows to features that approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.concatenate(list(self.kernel(self.words)))
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


@dataclass(frozen=True)
class WordKernelClassifier:
    """A trained SVM, with the Nystroem map folded into one coefficient per landmark."""

    landmarks: Landmarks
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        words: pa.Array,
        signed_labels: np.ndarray,
        costs: np.ndarray,
    ) -> WordKernelClassifier:
        """Minimise the squared hinge loss with Newton steps on words that violate the margin."""
        whitening = landmarks.whitening()
        intercept_column = np.ones((len(words), 1), np.float32)
        features = np.hstack([landmarks.project(words, whitening), intercept_column])
        features *= signed_labels[:, None]

        def objective(weights: np.ndarray) -> float:
            slack = np.maximum(1 - features @ weights.astype(np.float32), 0)
            return weights @ weights + costs @ slack**2

        weights = np.zeros(features.shape[1])
        for _ in range(30):
            violates_margin = features @ weights.astype(np.float32) < 1
            weighted_features = features[violates_margin].T * costs[
                violates_margin
            ].astype(np.float32)
            hessian = (
                np.eye(len(weights)) + weighted_features @ features[violates_margin]
            )
            step = np.linalg.solve(hessian, weighted_features.sum(axis=1)) - weights
            next_weights = min(
                (weights + step / 2**halvings for halvings in range(6)), key=objective
            )
            if objective(next_weights) > (1 - 1e-4) * objective(weights):
                break
            weights = next_weights
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.landmarks.project(words, self.coefficients) + self.intercept


def _compute_spectrum(words: pa.Array) -> _Spectrum:
    """Compute subsequence features, padding each word with spaces to capture its boundaries."""
    padded = [f" {word} " for word in words.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_to_word = np.repeat(
        np.arange(len(padded), dtype=np.uint64), list(map(len, padded))
    )

    occurrences = []
    for offsets in combinations(range(1, ORDER + MAX_SKIPS), ORDER - 1):
        count = max(len(code_points) - offsets[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset in (0, *offsets):
            hashes = (hashes + code_points[offset : offset + count]) * GOLDEN_RATIO
        keys = char_to_word[:count] << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        within_word = char_to_word[:count] == char_to_word[offsets[-1] :]
        occurrences.append((keys << _SKIP_BITS | offsets[-1] + 1 - ORDER)[within_word])

    sorted_occurrences = np.sort(np.concatenate(occurrences))
    keys = sorted_occurrences >> _SKIP_BITS
    skips = sorted_occurrences & (1 << _SKIP_BITS) - 1
    is_new_key = is_run_start(keys)
    weights = np.bincount(
        np.cumsum(is_new_key) - 1, (DECAY ** np.arange(MAX_SKIPS + 1))[skips]
    )
    word_indices = (keys[is_new_key] >> _HASH_BITS).astype(np.int64)
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return _Spectrum(
        word_indices,
        keys[is_new_key] & (1 << _HASH_BITS) - 1,
        weights / norms[word_indices],
    )
