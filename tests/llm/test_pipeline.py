"""Test that each pipeline stage drops exactly the rows it targets. All texts are synthetic."""

import random

import corpus_pipeline
from courtstar.sources.scratch import stage
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import count_valid_sequences


def test_each_stage_drops_only_its_target_rows(spark):
    rng = random.Random(26)
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (i, generate_text(rng, 400, lang), lang, "site")
        for i, lang in enumerate(languages)
    ]
    bad_rows_by_stage = {
        "language_id": [(100, None), (101, "1234 5678 " * 20)],
        "quality_rules": [
            (102, generate_text(rng, 4)),
            (103, f"{generate_text(rng, 6)} " * 9),
        ],
        "exact_dedup": [(-1, clean_rows[0][1]), (-2, clean_rows[0][1]), clean_rows[5]],
        "simhash_near_dedup": [
            (104, clean_rows[3][1].title()),
            (105, clean_rows[3][1].replace(" ", "  ")),
        ],
    }
    docs = documents(
        spark, clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        input_df, docs = docs, stage(apply_filter(spark, docs, "")).rows
        del bad_rows_by_stage[name]
        expected = clean_rows + [
            row for rows in bad_rows_by_stage.values() for row in rows
        ]
        assert docs.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            row[0] for row in expected
        )
    assert {row.doc_id for row in pack(spark, docs, "").collect()} == set(
        range(len(clean_rows))
    )


def test_pipeline_handles_edge_case_rows_end_to_end(spark_as_if_large, tmp_path):
    documents(spark_as_if_large, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_rows = corpus_pipeline.run(spark_as_if_large, str(tmp_path)).collect()
    assert count_valid_sequences(packed_rows, 2_048)
    retained_ids = sorted(
        (row.doc_id for row in packed_rows if row.piece == 0), key=str
    )
    assert retained_ids == [100, 101, 102, 200, 200, 201, 202, 2**63 - 1, None]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
