"""Train the ``maxent`` language model on a full corpus and use it to score texts.

A text's tokens are its words with A-Z lowercased, followed by one end-of-sequence (EOS) token.
Exact token counts are kept in a DataFrame, and only the most frequent words are broadcast. All
other words share one out-of-vocabulary (OOV) class. A word's probability within that class is
proportional to its smoothed count, which is looked up with a join.

Training uses iterative parameter mixing (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron", 2010): each task takes gradient steps on its own texts, starting from the
broadcast weights, and the updates are averaged. Texts are hash-partitioned across rounds, so each
is trained on once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.arrays import lengths_to_offsets, concat_ranges, split_words
from courtstar.llm.maxent import FEATURES, Classes, MaxEnt
from courtstar.llm.scratch import stage_with_shuffle_cleanup
from courtstar.llm.texts import (
    with_block_columns,
    iter_blocks,
    repartition_small_input,
    sanitize_text,
)
from courtstar.llm.vectors import sum_over_tasks
from courtstar.llm.workers import prepare_workers
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import stage

SMOOTHING = 0.5


class Tokens(NamedTuple):
    """A block of texts encoded as token ids, along with their OOV words."""

    numbers: np.ndarray
    places: np.ndarray
    per_text: np.ndarray
    rare_words: pa.Array


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words``, with ``counts`` for each word and for the EOS token.

    The two token ids after the word ids represent EOS and OOV, in that order.
    """

    words: pa.Array
    counts: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @property
    def total_mass(self) -> float:
        """The total smoothed count of all tokens, including one unseen token."""
        return self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)

    @property
    def masses(self) -> np.ndarray:
        """The smoothed count for each token id."""
        smoothed_counts = self.counts + SMOOTHING
        return np.append(
            smoothed_counts, max(self.total_mass - smoothed_counts.sum(), SMOOTHING)
        )

    def tokenize(self, texts: pa.Array) -> Tokens:
        words, text_indices = _tokenize(texts)
        eos_id = len(self.words)
        oov_id = len(self.words) + 1
        word_ids = pc.index_in(words, self.words).fill_null(oov_id).to_numpy()
        token_ids = np.full(len(words) + len(texts), eos_id)
        token_ids[np.arange(len(words)) + text_indices] = word_ids
        tokens_per_text = np.bincount(text_indices, minlength=len(texts)) + 1
        oov_offsets = lengths_to_offsets(
            np.bincount(text_indices[word_ids == oov_id], minlength=len(texts))
        )
        oov_words = pa.ListArray.from_arrays(
            oov_offsets.astype(np.int32), words.filter(word_ids == oov_id)
        )
        return Tokens(
            token_ids, concat_ranges(0, tokens_per_text), tokens_per_text, oov_words
        )


@dataclass(frozen=True)
class TextModel:
    """A trained model. ``rare_counts`` holds the ``word`` and ``count`` of each OOV word."""

    vocabulary: Vocabulary
    maxent: MaxEnt
    rare_counts: DataFrame


def train_text_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = 200_000,
    features: Sequence[Sequence[int]] = FEATURES,
    hash_bits: int = 16,
    rounds: int = 2,
    text_column: str = "text",
) -> TextModel:
    """Build the vocabulary and train on every token of every row, including duplicate rows.

    Null texts are treated as empty and yield one EOS token. Broadcast size depends only on the
    parameters: ``vocabulary_size`` words, plus ``2 ** hash_bits`` rows of 64 bytes per feature.
    """
    texts = repartition_small_input(docs).select(
        sanitize_text(text_column).alias("text")
    )
    vocabulary, rare_counts = _count_words(texts, vocabulary_size)
    maxent = MaxEnt.untrained(
        Classes.by_frequency(vocabulary.masses), features, hash_bits
    )
    for round_no in range(rounds):
        shard = texts.filter(F.pmod(F.xxhash64("text"), rounds) == round_no)
        maxent = _train_round(shard, vocabulary, maxent)
    return TextModel(vocabulary, maxent, rare_counts)


def score_texts(
    docs: DataFrame,
    model: TextModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row's text with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the model's log10 probability of the full text, ``base_score`` is the smoothed
    unigram equivalent, and ``n_known`` counts the tokens seen in training.

    Null texts are treated as empty and have one token. Rows with null or duplicate ids each get
    their own result. Empty input returns no rows, and other columns are ignored. A model trained
    on no rows treats every token as the single unseen token, so both scores are 0.
    """
    vocabulary = model.vocabulary
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, model.maxent)
    )
    texts = repartition_small_input(docs).select(
        *named(doc_id=id_column, text=sanitize_text(text_column))
    )
    fields = "n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = with_block_columns(
        texts,
        F.col("text"),
        fields,
        lambda block: _score(block, *broadcast_model.value),
    )
    class_scores = stage(
        scored.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    ).rows

    oov_words = class_scores.select(
        "row_no", F.posexplode("rare").alias("place", "word")
    )
    oov_with_counts = join_lookups(
        oov_words, Lookup(model.rare_counts, "word"), spread_by=["row_no", "place"]
    )
    within_class_prob = (F.coalesce("count", F.lit(0)) + SMOOTHING) / float(
        vocabulary.masses[-1]
    )
    within_class_scores = oov_with_counts.groupBy("row_no").agg(
        *named(
            rare_known=F.count("count"), rare_score=F.sum(F.log10(within_class_prob))
        )
    )
    oov_score = F.coalesce("rare_score", F.lit(0.0))
    score = F.col("score") + oov_score
    return class_scores.join(within_class_scores, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        *named(
            n_known=F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
            base_score=F.col("base_score") + oov_score,
            score=score,
            perplexity=F.pow(10.0, -score / F.col("n_tokens")),
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _count_words(
    texts: DataFrame, vocabulary_size: int
) -> tuple[Vocabulary, DataFrame]:
    def count_block_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batch["text"] for batch in batches):
            yield pa.record_batch(
                _tokenize(block)[0].value_counts().flatten(), ["word", "count"]
            )
            # Words are never empty, so the empty string can represent EOS.
            yield pa.record_batch({"word": [""], "count": [len(block)]})

    prepare_workers(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_block_tokens, "word string, count long")
    counts = stage_with_shuffle_cleanup(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        ends=F.sum(F.when(F.col("word") == "", F.col("count"))),
    )
    # Treat very long words as OOV, so the vocabulary's size in bytes is also bounded.
    has_valid_length = F.octet_length("word").between(1, 64)
    is_frequent = has_valid_length & (
        F.col("count")
        > _find_rare_count_threshold(
            counts.rows.filter(has_valid_length), vocabulary_size
        )
    )
    # Sort alphabetically so words with the same stem or language share classes.
    frequent_words = counts.rows.filter(is_frequent).toArrow().sort_by("word")
    vocabulary = Vocabulary(
        frequent_words["word"].combine_chunks(),
        np.append(frequent_words["count"].to_numpy(), counts.figures["ends"] or 0),
        counts.figures["tokens"] or 0,
        counts.row_count,
    )
    return vocabulary, counts.rows.filter(~is_frequent)


def _find_rare_count_threshold(counts: DataFrame, vocabulary_size: int) -> int:
    """Return the lowest count exceeded by at most ``vocabulary_size`` words.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, which bounds the rows collected
    to the driver.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > vocabulary_size
    return int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))


def _train_round(texts: DataFrame, vocabulary: Vocabulary, maxent: MaxEnt) -> MaxEnt:
    """Run one round of parameter mixing, weighting each task's deltas by its row update counts."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((vocabulary, maxent))

    def compute_partition_updates(blocks: Iterator[pa.Array]) -> np.ndarray:
        local_vocabulary, initial_model = broadcast_model.value
        local_model = initial_model.copy()
        for tokens in map(local_vocabulary.tokenize, blocks):
            local_model.learn(tokens.numbers, tokens.places)
        update_counts = local_model.used - initial_model.used
        weighted_deltas = (local_model.weights - initial_model.weights) * update_counts[
            :, None
        ]
        return np.concatenate(
            [update_counts, update_counts > 0, weighted_deltas.ravel()]
        )

    num_rows = len(maxent.used)
    totals = sum_over_tasks(
        texts, compute_partition_updates, 2 * num_rows + maxent.weights.size
    )
    broadcast_model.destroy()
    update_counts, task_counts, weighted_deltas = np.split(
        totals, [num_rows, 2 * num_rows]
    )
    mean_delta = (
        weighted_deltas.reshape(num_rows, -1) / np.maximum(update_counts, 1)[:, None]
    )
    cumulative_counts = maxent.used + update_counts / np.maximum(task_counts, 1)
    return replace(maxent, weights=maxent.weights + mean_delta, used=cumulative_counts)


def _score(texts: pa.Array, vocabulary: Vocabulary, maxent: MaxEnt) -> list:
    """Compute per-text counts and scores. OOV words contribute only their class probability."""
    token_ids, positions, tokens_per_text, oov_words = vocabulary.tokenize(texts)
    is_known = np.append(vocabulary.counts > 0, 0)[token_ids]
    unigram_log_probs = np.log10(vocabulary.masses[token_ids] / vocabulary.total_mass)
    log_probs = unigram_log_probs
    if vocabulary.train_tokens:
        log_probs = maxent.log_probabilities(token_ids, positions) / math.log(10)
    text_starts = lengths_to_offsets(tokens_per_text)[:-1]
    return [
        tokens_per_text,
        *(
            np.add.reduceat(values, text_starts)
            for values in (is_known, unigram_log_probs, log_probs)
        ),
        oov_words,
    ]
