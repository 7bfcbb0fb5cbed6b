"""Corpus pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output, and all but the last filter documents without
changing their columns. The first stage drops null and empty texts, and the third deduplicates
rows. Null ids, languages and sources do not cause a row to be dropped, extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtstar.llm.corpus import held_out, read_documents, get_tokenizer_path
from courtstar.llm.exact_dedup import drop_exact_duplicates
from courtstar.llm.language import drop_unidentified, train_language_model
from courtstar.llm.packing import build_packing_plan
from courtstar.llm.quality import drop_low_quality
from courtstar.llm.resumable import run_stages
from courtstar.llm.simhash import drop_near_duplicates
from courtstar.session import get_session
from courtstar.sources.scratch import IterationCheckpointer, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified."""
    return drop_unidentified(docs, train_language_model(docs.filter(~held_out(3))))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs, get_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir)).rows
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output to a directory. Rerun the command to resume after a failure."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("target", help="the folder that gets one table per stage")
    args = parser.parse_args(argv)
    run_stages(get_session(), STAGES, args.data_dir, args.target)


if __name__ == "__main__":
    main()
