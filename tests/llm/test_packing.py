"""Test chunking against the tokenizers library and bin packing against the exact optimum."""

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtstar.llm.bin_packing import best_fit_decreasing, lower_bound
from courtstar.llm.corpus import get_tokenizer_path
from courtstar.llm.packing import assemble_sequences, pack_pieces
from courtstar.llm.pieces import split_into_pieces
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_bpe import EDGE_CASE_CHARS
from tests.tables import create_df


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for piece in packed_rows:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    candidates = [
        (rooms, capacity),
        *((rooms[:i] + rooms[i + 1 :], r) for i, r in enumerate(rooms)),
    ]
    return min(
        fewest_bins(
            lengths[1:], capacity, tuple(sorted([*other_bins, free_space - lengths[0]]))
        )
        for other_bins, free_space in candidates
        if free_space >= lengths[0]
    )


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(11)
    for _ in range(500):
        capacity = rng.randint(1, 24)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bin_ids, _ = best_fit_decreasing(lengths, capacity)
        optimum = fewest_bins(tuple(sorted(lengths.tolist(), reverse=True)), capacity)
        assert lengths.sum() / capacity <= lower_bound(lengths, capacity) <= optimum
        assert optimum <= len(set(bin_ids)) <= optimum + 1


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 90, 45), ([70] * 10 + [35] * 10, 15)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 8, 6, 3]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 6])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(12)
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(EDGE_CASE_CHARS, k=i % 40))) for i in range(300, 900)
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), capacity=16
    )
    assert_same_rows(pieces_df, reference_chunks(rows, name, 16))


def test_repacking_reduces_sequence_count_and_preserves_all_pieces(spark_as_if_large):
    rng = random.Random(13)
    rows = [(i // 2, rng.randint(15, 45), "old") for i in range(1_500)]
    pieces_df = create_df(
        spark_as_if_large, "item long, length int, offset string", *rows
    )
    packing = pack_pieces(pieces_df, capacity=100, pieces_per_partition=50)
    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()

    assert sorted(piece[:2] for piece in packed_rows) == sorted(row[:2] for row in rows)
    assert all(row.lower_bound <= row.sequences for row in certificates)
    initial_count = sum(row.sequences for row in certificates if row["round"] == 0)
    assert count_valid_sequences(packed_rows, 100) < initial_count


def test_assemble_sequences_concatenates_pieces(spark):
    pieces_df = split_into_pieces(
        documents(spark, make_edge_case_rows()), get_tokenizer_path("byte_bpe_50k.json")
    )
    packed_df = pack_pieces(pieces_df).pieces
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(packed_rows := packed_df.collect(), 2_048) == len(
        sequences
    )
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("length", [None, 0, 2_049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack_pieces(create_df(spark, "length int", (5,), (length,)))
