"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, the network classifies every byte, and the per-byte
probabilities are averaged per document. Windows are batched across texts, so memory use is
independent of text length. Training uses a bounded sample; inference is a single pass with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.arrays import get_bytes_and_offsets, concat_ranges, is_run_start
from courtstar.llm.gru import PADDING, BiGru
from courtstar.llm.sampling import sample_per_label
from courtstar.llm.texts import with_block_columns, repartition_small_input

UNDETERMINED = "und"
WINDOW = 64

_EXCERPT_BYTES = 4 * WINDOW
_TRAIN_BATCH_SIZE = 64
# Windows per batch, sized so the arrays fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its output labels."""

    languages: list[str]
    network: BiGru

    def pool(self, texts: pa.Array) -> list:
        """Return each text's most likely language and its mean per-byte probability."""
        data, offsets = get_bytes_and_offsets(texts)
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for text_indices, text_mask, probabilities in self._label_windows(
            data, offsets
        ):
            np.add.at(
                totals[:, 1:],
                text_indices,
                (probabilities * text_mask[:, None]).sum(axis=0).T,
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        return [
            predictions,
            np.minimum(totals.max(axis=1) / np.maximum(np.diff(offsets), 1), 1),
        ]

    def spans(self, texts: pa.Array) -> list:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        data, offsets = get_bytes_and_offsets(texts)
        label_batches = [
            probabilities.argmax(axis=1).T[text_mask.T]
            for _, text_mask, probabilities in self._label_windows(data, offsets)
        ]
        if not label_batches:
            return [[[]] * len(texts)]
        labels = np.concatenate(label_batches)
        text_indices = np.repeat(range(len(texts)), np.diff(offsets))
        starts = np.flatnonzero(is_run_start(labels) | is_run_start(text_indices))
        starts_and_lengths = [
            starts - offsets[text_indices[starts]],
            np.diff(starts, append=len(data)),
        ]
        languages = pa.array(self.languages).take(labels[starts])
        spans = pa.StructArray.from_arrays(
            [*starts_and_lengths, languages], ["start", "length", "lang"]
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(starts, offsets).astype(np.int32), spans
            )
        ]

    def _label_windows(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        window_counts = -(-np.diff(offsets) // WINDOW)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_indices] + WINDOW * concat_ranges(0, window_counts)
        for batch_start in range(
            0, len(text_indices) if self.languages else 0, _INFERENCE_BATCH_SIZE
        ):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _build_padded_windows(
                data, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
            )
            yield text_indices[
                batch_slice
            ], windows != PADDING, self.network.probabilities(windows)


def train_language_model(
    docs: DataFrame,
    *,
    sample_bytes_per_language: int = 256 << 10,
    max_languages: int = 200,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train the network on excerpts from rows with a language label and at least one letter.

    Uses at most ``sample_bytes_per_language`` from each of the ``max_languages`` largest
    languages, and samples those languages uniformly. If no rows qualify, the model has no
    languages. Increase ``units`` and ``steps`` for many or closely related languages.
    """
    text = _encode_if_has_letter(text_column)
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_BYTES + 1, F.lit(1))
    )
    excerpt = F.substring(text, start.cast("int") + 1, _EXCERPT_BYTES)
    examples = docs.select(
        *named(label=F.col(label_column).cast("string"), text=excerpt)
    )
    sample = sample_per_label(examples, sample_bytes_per_language, max_languages)

    languages, label_offsets, label_counts = np.unique(
        sample["label"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = get_bytes_and_offsets(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
        row_indices = label_offsets[labels] + rng.integers(label_counts[labels])
        text_starts = offsets[row_indices]
        text_ends = offsets[row_indices + 1]
        window_starts = rng.integers(
            text_starts, np.maximum(text_ends - WINDOW, text_starts), endpoint=True
        )
        return _build_padded_windows(data, window_starts, text_ends), labels

    network = BiGru.random(len(languages), units, rng)
    network.fit(sample_batch() for _ in range(steps if len(languages) > 1 else 0))
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the predicted language ``lang_pred`` and its probability ``score``.

    Predictions use the full text and are unaffected by other columns or duplicate rows. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Empty input returns no rows.
    """
    fields = "lang_pred string, score double"
    return with_block_columns(
        repartition_small_input(docs),
        _encode_if_has_letter(text_column),
        fields,
        model.pool,
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Segment mixed-language texts into ``spans`` of ``start``, ``length`` (in bytes) and ``lang``.

    The added column is an empty array for texts that ``identify_languages`` labels ``und``.
    """
    fields = "spans array<struct<start: long, length: long, lang: string>>"
    return with_block_columns(
        repartition_small_input(docs),
        _encode_if_has_letter(text_column),
        fields,
        model.spans,
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose text contains a letter and has a language score >= ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(F.length(_encode_if_has_letter(text_column)) > 0)
    wrapped = docs.select(F.struct("*").alias("doc"))
    scored = identify_languages(wrapped, model, text_column=f"doc.{text_column}")
    return scored.filter((F.col("score") >= min_score) & (F.col("score") > 0)).select(
        "doc.*"
    )


def _encode_if_has_letter(column: str) -> Column:
    """Cast the text to binary if it contains a letter; otherwise return empty bytes."""
    return (
        F.when(F.col(column).rlike(r"\p{L}"), F.col(column))
        .otherwise("")
        .cast("binary")
    )


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
