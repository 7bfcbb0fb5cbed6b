"""Test that a failed run resumes at the first incomplete stage, and only with the same input."""

import pytest

from courtstar.llm.resumable import run_stages
from tests.compare import assert_same_rows
from tests.llm.corpora import documents
from tests.tables import make_failing_df


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(name, rows):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        return f"{tmp_path}/{name}"

    return write_corpus


def test_resume_reruns_only_incomplete_stages(spark, corpus, tmp_path):
    data_dir = corpus("data", [(1, "a"), (2, None), (3, "c"), (None, "d")])
    calls = []

    def drop_null_text(spark, docs, data_dir):
        calls.append("with_text")
        return docs.filter("text IS NOT NULL")

    def filter_by_id(spark, docs, data_dir):
        calls.append("later_ids")
        filtered_df = docs.filter("doc_id > 1").select("doc_id", "text")
        return make_failing_df(filtered_df) if len(calls) == 2 else filtered_df

    stages = [("with_text", drop_null_text), ("later_ids", filter_by_id)]
    with pytest.raises(Exception, match="made to fail"):
        run_stages(spark, stages, data_dir, f"{tmp_path}/out")
    for _ in range(2):
        assert_same_rows(
            run_stages(spark, stages, data_dir, f"{tmp_path}/out"), [(3, "c")]
        )
    assert calls == ["with_text", "later_ids", "later_ids"]


def test_resume_rejects_different_documents_or_stages(spark, corpus, tmp_path):
    stages = [("unchanged", lambda spark, docs, data_dir: docs)]
    first_dir = corpus("first", [(1, "a")])
    second_dir = corpus("second", [(1, "b")])
    run_stages(spark, stages, first_dir, f"{tmp_path}/out")
    for mismatched_args in ((stages, second_dir), ([], first_dir)):
        with pytest.raises(ValueError, match="other documents or stages"):
            run_stages(spark, *mismatched_args, f"{tmp_path}/out")
