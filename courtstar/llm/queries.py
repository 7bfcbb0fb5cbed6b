"""Per-document reports that run the operators on a data directory's documents and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.bpe import BytePairCodec, round_trip
from courtstar.llm.corpus import (
    held_out,
    read_documents,
    read_labels,
    get_tokenizer_path,
)
from courtstar.llm.exact_dedup import find_exact_duplicates
from courtstar.llm.language import identify_languages, train_language_model
from courtstar.llm.license_templates import KEY_PHRASES
from courtstar.llm.licenses import scan_licenses
from courtstar.llm.line_dedup import dedup_lines
from courtstar.llm.lm_scoring import score_texts, train_text_model
from courtstar.llm.packing import build_packing_plan
from courtstar.llm.quality import evaluate_quality
from courtstar.llm.sampling import with_sampled_labels
from courtstar.llm.simhash import find_near_duplicates
from courtstar.llm.token_ids import ID_DTYPE
from courtstar.llm.toxicity import score_toxicity, train_toxicity_model


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_path)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes.

    The base columns cover only key phrase matches. ``score`` is the highest span score, or 0.
    """

    def format_labels(spans_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{spans_column}.label")), ","
        )

    key_phrases = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", key_phrases
    )
    return scanned.select(
        "doc_id",
        "n_words",
        *named(
            n_base=F.size("base").cast("long"),
            first_word=F.array_min("base.first_word"),
            last_word=F.array_max("base.first_word"),
            base_labels=format_labels("base"),
            labels=format_labels("spans"),
            score=F.coalesce(F.array_max("spans.score"), F.lit(0.0)),
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.load(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return round_trip(read_documents(spark, data_dir), codec).select(
        "doc_id",
        (F.length("ids") / ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        *named(ids_sha256=F.sha2("ids", 256), decoded_sha256=F.sha2("decoded", 256)),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    result = dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), threshold=0.8
    )
    return result.documents


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, keeping the largest id."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest").drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a fifth of the data from training."""
    docs = read_documents(spark, data_dir)
    model = train_text_model(docs.filter(~held_out(5)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.vocabulary.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of the data from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", held_out(3).alias("held_out")
    )
    labels = read_labels(spark, data_dir).filter(~held_out(3))
    model = train_toxicity_model(with_sampled_labels(docs, labels, "toxic"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance <= 2."""
    clustered = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and host rejection status."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), carry=["doc_id"]
    ).documents
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *named(
            base_failed=base_failed,
            kept="kept",
            failed_rules=F.concat_ws(",", "failed_rules"),
        ),
        *("host", "host_failure_rate", "host_rejected"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the data from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(3))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
