"""Split a labelled sample into sentences of normalised words and infer which ones are toxic."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtstar.llm.arrays import distinct_pairs, mix64, split_words, is_run_start
from courtstar.llm.texts import iter_blocks

_MAX_WORD_LENGTH = 100
_OVERLONG_WORD_PATTERN = rf"[^\s\v]{{{_MAX_WORD_LENGTH}}}"
_SENTENCE_END_PATTERN = r"[.?!]\s|\n"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\w)")

# A cue is a word prefix of one of these lengths. The last length represents the whole word.
_CUE_LENGTHS = (4, 5, 6, 7, 8, 64)
# Fraction of its weight that a toxic text retains once a selected cue explains its label.
_EXPLAINED_FRACTION = 0.5
# Priors: the probability that a true cue occurs in a non-toxic text, and the number of true cues.
_NON_TOXIC_USE_PROBABILITY = 0.05
_NUM_TOP_CUES = 10


def extract_normalized_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lower-cased words without punctuation, and the source text index of each.

    ``I.D.I.O.T!`` and ``i d i o t`` both produce ``idiot``. Overlong words are split into
    several words to bound the kernel's memory usage.
    """
    words, text_indices = split_words(texts)
    if pc.binary_length(words).to_numpy().max(initial=0) > _MAX_WORD_LENGTH:
        words, text_indices = split_words(
            pc.replace_substring_regex(texts, _OVERLONG_WORD_PATTERN, r"\0 ")
        )
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    spaced_text_indices = np.unique(
        text_indices[2:][
            is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
        ]
    )
    spaced_matches = [
        (letters, text_index)
        for text_index, text in zip(
            spaced_text_indices,
            texts.take(spaced_text_indices).to_pylist(),
            strict=True,
        )
        for letters in _SPACED_LETTERS_PATTERN.findall(text)
    ]
    if spaced_matches:
        extra_words, extra_text_indices = zip(*spaced_matches, strict=True)
        words = pa.concat_arrays([words, pa.array(extra_words, words.type)])
        text_indices = np.append(text_indices, extra_text_indices)

    encoded = words.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", ""
    )
    is_non_empty = (pc.binary_length(normalized).to_numpy() > 0)[encoded.indices]
    return (
        pa.DictionaryArray.from_arrays(
            encoded.indices.filter(is_non_empty), normalized
        ),
        text_indices[is_non_empty],
    )


@dataclass(frozen=True)
class Sentences:
    """Tokenised texts, with a ``vocabulary`` index and a sentence index per word occurrence."""

    vocabulary: pa.Array
    words: np.ndarray
    sentences: np.ndarray
    text_of_sentence: np.ndarray
    is_toxic_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> Sentences:
        sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN)
        words, sentence_indices, offset = [], [], 0
        for block in iter_blocks([sentence_lists.flatten()]):
            normalized, local_indices = extract_normalized_words(block)
            words.append(normalized.dictionary_decode())
            sentence_indices.append((local_indices + offset).astype(np.int32))
            offset += len(block)
        encoded = pa.concat_arrays(words).dictionary_encode()
        occurrences = encoded.indices.to_numpy(), np.concatenate(sentence_indices)
        return cls(
            encoded.dictionary,
            *occurrences,
            sentence_lists.value_parent_indices().to_numpy(),
            is_toxic,
        )

    @property
    def in_toxic_text(self) -> np.ndarray:
        """Boolean mask of the word occurrences that belong to a toxic text."""
        return self.is_toxic_text[self.text_of_sentence][self.sentences]

    def suspicion(self) -> np.ndarray:
        """Return an initial toxicity score for each vocabulary word.

        A cue's gain is the log odds that it indicates toxicity rather than occurring in toxic
        texts by chance. The minimum gain grows with vocabulary size to correct for multiple
        comparisons. Cues are selected greedily, and the texts they explain are down-weighted so
        that co-occurring words are not selected too. Words matching a selected cue score 1;
        all others score the smoothed fraction of their texts that are toxic, minus 1.
        """
        word_indices, text_indices = distinct_pairs(
            self.words, self.text_of_sentence[self.sentences]
        )
        toxic_counts = np.bincount(
            word_indices, self.is_toxic_text[text_indices], len(self.vocabulary)
        )
        scores = (
            toxic_counts
            / (np.bincount(word_indices, minlength=len(self.vocabulary)) + 1)
            - 1
        )

        base_rate = (toxic_counts.sum() + 1) / (len(word_indices) + 2)
        text_weights = np.where(
            self.is_toxic_text,
            -math.log(base_rate),
            math.log(_NON_TOXIC_USE_PROBABILITY),
        )
        text_weights /= self._family_sizes()
        discounted_weights = np.where(
            self.is_toxic_text, _EXPLAINED_FRACTION * text_weights, text_weights
        )
        min_gain = math.log(2 + len(self.vocabulary) / _NUM_TOP_CUES)
        cues = list(self._cues(word_indices, text_indices, text_weights, min_gain))
        # Lazy greedy selection: gains only decrease, so recompute one only when its cue is popped.
        heap = [(-math.inf, cue_index) for cue_index in range(len(cues))]
        while heap:
            priority, cue_index = heapq.heappop(heap)
            cue_words, cue_texts, strengths = cues[cue_index]
            if (gain := text_weights[cue_texts] @ strengths) == -priority:
                scores[cue_words] = 1
                text_weights[cue_texts] = discounted_weights[cue_texts]
            elif gain >= min_gain and (scores[cue_words] < 1).any():
                heapq.heappush(heap, (-gain, cue_index))
        return scores

    def label_by(self, word_scores: np.ndarray) -> np.ndarray:
        """Label each sentence as toxic if it contains the top-scoring word of a toxic text."""
        sentence_scores = np.full(len(self.text_of_sentence), -np.inf)
        np.maximum.at(sentence_scores, self.sentences, word_scores[self.words])
        text_scores = np.where(self.is_toxic_text, -np.inf, np.inf)
        np.maximum.at(text_scores, self.text_of_sentence, sentence_scores)
        return sentence_scores == text_scores[self.text_of_sentence]

    def best_words(
        self, word_scores: np.ndarray, sentence_mask: np.ndarray
    ) -> np.ndarray:
        """Return the top-scoring word of each non-empty sentence selected by ``sentence_mask``."""
        words, sentences = (
            indices[sentence_mask[self.sentences]]
            for indices in (self.words, self.sentences)
        )
        order = np.lexsort((-word_scores[words], sentences))
        return words[order][is_run_start(sentences[order])]

    def _family_sizes(self) -> np.ndarray:
        """Estimate the size of each text's near-duplicate cluster from a word-trigram MinHash.

        A cluster must count as one observation, or every rare word in a heavily duplicated text
        would become a cue.
        """
        hashes = np.zeros(len(self.words), np.uint64)
        for shift in range(3):
            hashes = mix64(hashes + np.roll(self.words, shift).astype(np.uint64) + 1)
        min_hashes = np.full(len(self.is_toxic_text), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, self.text_of_sentence[self.sentences], hashes)
        _, cluster_ids, sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        return sizes[cluster_ids]

    def _cues(
        self,
        word_indices: np.ndarray,
        text_indices: np.ndarray,
        text_weights: np.ndarray,
        min_gain: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the words, texts and per-text strengths of each prefix reaching ``min_gain``."""
        terminated_words = pc.binary_join_element_wise(self.vocabulary, "", " ")
        for length in _CUE_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(
                terminated_words, 0, length
            ).dictionary_encode()
            word_to_cue = prefixes.indices.to_numpy().astype(np.int64)
            pair_keys, variant_counts = np.unique(
                word_to_cue[word_indices] * len(text_weights) + text_indices,
                return_counts=True,
            )
            (cues, cue_texts), strengths = np.divmod(
                pair_keys, len(text_weights)
            ), 1 + np.log(variant_counts)
            sorted_cues, cue_words = distinct_pairs(
                word_to_cue, np.arange(len(word_to_cue))
            )
            for cue in np.flatnonzero(
                np.bincount(cues, text_weights[cue_texts] * strengths) >= min_gain
            ):
                word_range = np.arange(*np.searchsorted(sorted_cues, [cue, cue + 1]))
                text_range = np.arange(*np.searchsorted(cues, [cue, cue + 1]))
                yield cue_words[word_range], cue_texts[text_range], strengths[
                    text_range
                ]
