"""Test the report queries on the sample corpus and on an empty corpus."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courtstar.catalogue import get_module_queries
from courtstar.llm import queries
from courtstar.llm.__main__ import main
from courtstar.llm.bpe import BytePairCodec
from courtstar.llm.corpus import get_tokenizer_path
from courtstar.specs import build_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_lm_scoring import reference_base_scores
from tests.llm.test_packing import count_valid_sequences, reference_chunks
from tests.llm.test_simhash import reference_fingerprint
from tests.tables import read_table


def read_texts(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 1


@pytest.mark.parametrize("name", ["exact_copies", "quality_verdicts"])
def test_report_matches_sql_spec(spark, sample_dir, name):
    expected = run_sql(build_spec_sql(name), sample_dir, "documents")
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_packed_pieces_match_reference_and_packing_is_near_optimal(spark, tiny_dir):
    packed_rows = queries.packed_pieces(spark, tiny_dir).collect()
    pieces = reference_chunks(read_texts(tiny_dir), "byte_bpe_50k.json", 2_048)
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*row, zlib.crc32(ids)) for *row, ids in pieces],
    )
    min_sequences = sum(piece.length for piece in packed_rows) / 2_048
    assert count_valid_sequences(packed_rows, 2_048) <= 1.01 * min_sequences + 1


def test_bpe_round_trip_matches_reference_token_ids_and_original_text(spark, tiny_dir):
    encode = make_reference_encoder(
        BytePairCodec.load(get_tokenizer_path("byte_bpe_50k.tiktoken")).ranks
    )

    def build_expected_row(doc_id, text):
        digests = (
            hashlib.sha256(data).hexdigest() for data in (encode(text), text.encode())
        )
        return doc_id, len(encode(text)) // 4, *digests

    actual_df = queries.bpe_round_trip(spark, tiny_dir)
    assert_same_rows(
        actual_df, [build_expected_row(*row) for row in read_texts(tiny_dir)]
    )


def test_license_scan_assigns_expected_labels(spark, sample_dir):
    phrase_labels = {
        "All rights reserved.": ("reserved", "reserved"),
        "under CC BY-NC": ("cc-by", "cc-by,cc-by-nc"),
        "under the MIT License": ("", "mit"),
        "under the Apache License": ("", "apache-2.0"),
        "General Public License, version 3": ("gpl", "gpl,gpl-3.0"),
    }
    texts = dict(read_texts(sample_dir))
    for row in queries.license_scan(spark, sample_dir).collect():
        labels = next(
            (
                phrase_labels[phrase]
                for phrase in phrase_labels
                if phrase in texts[row.doc_id]
            ),
            ("", ""),
        )
        assert (row.base_labels, row.labels, row.score) == (
            *labels,
            float(bool(labels[1])),
        )
        assert (row.n_base > 0) == (row.first_word is not None) == bool(row.base_labels)


def test_cli_writes_hex_fingerprints(spark, tiny_dir, tmp_path):
    main(["near_copies", tiny_dir, f"{tmp_path}/report"])
    actual_df = spark.read.parquet(f"{tmp_path}/report").select("doc_id", "fingerprint")
    expected = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in read_texts(tiny_dir)
    ]
    assert_same_rows(actual_df, expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = read_texts(sample_dir)
    scores = queries.language_model_scores(spark, sample_dir).collect()
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id, 5)]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores]
    assert_same_rows(actual, reference_base_scores(training_texts, rows))
    train_tokens = sum(row.n_tokens for row in scores if not row.held_out)
    assert {row.train_tokens for row in scores} == {train_tokens}
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_detects_held_out_toxic_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 3) for row in scores)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    held_out = (
        queries.language_predictions(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.99 * len(held_out)


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_empty_corpus_produces_empty_report(spark, tiny_dir, tmp_path, name):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{table}").slice(0, 0), tmp_path / table
        )
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
