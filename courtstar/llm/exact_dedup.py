"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts its text digests into runs. The merge rounds follow a binomial tree: in
round r, partitions whose ids differ only in bit r exchange runs so that each receives half of
their digest range, then merge the runs they receive. Each round doubles the partitions a node
covers and halves its digest range, so no node holds much more than one partition's digests, even
at the root. A run has one entry per distinct text regardless of its duplicate count, so large
duplicate groups do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.arrays import to_binary_array, get_bytes_and_offsets, is_run_start
from courtstar.llm.removal import filter_retained_documents, build_row_key
from courtstar.llm.scratch import stage_with_shuffle_cleanup
from courtstar.llm.texts import text_or_empty
from courtstar.llm.workers import prepare_workers
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import stage

# Big-endian and unsigned, so entries sort bytewise: by text fingerprint, then retention priority.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", ">u8"),
        ("sha256", "V32"),
        ("length", ">u4"),
        ("lacks_id", "u1"),
        ("rank", ">u8"),
        ("row_no", ">u8"),
        ("copies", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUNS_SCHEMA = "node long, part long, entries binary"
# Materialization interval: losing an executor recomputes at most this many merge rounds.
_ROUNDS_PER_TABLE = 4
_ENTRIES_PER_VALUE = 64


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same XXH64, SHA-256 and length."""


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    keep: str = "smallest",
    fan_in: int = 2,
    compare_texts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows with identical text and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``
    for each input row.

    Each group keeps the row with the ``"smallest"`` or ``"largest"`` id. Every merge verifies
    matching digests by SHA-256 and length. With ``compare_texts``, a second pass also compares
    the texts in each group byte for byte. ``fan_in`` is the number of partitions merged per round;
    a larger value gives the same result in fewer shuffles.

    Null text is treated as empty, and texts are never truncated. A row with a null id is kept only
    if its group has no non-null id. Ties on id and text are broken so that exactly one row is
    kept. An empty input returns no rows, and other columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # The merge keeps the smallest rank; bitwise NOT reverses the id order to keep the largest id.
    rank_fn = F.bitwise_not if keep == "largest" else F.col
    text = text_or_empty(text_column)
    fingerprints = stage(
        docs_df.select(
            *build_row_key(id_column, text_column),
            *named(sha256=F.unhex(F.sha2(text, 256)), length=F.octet_length(text)),
            *named(leaf=F.spark_partition_id(), row_no=F.monotonically_increasing_id()),
        ),
        last_leaf=F.max("leaf"),
    )
    num_leaves = (fingerprints.figures["last_leaf"] or 0) + 1
    merged_df = _tree_merge_fingerprints(
        fingerprints.rows.withColumn("rank", rank_fn("doc_id")), num_leaves, fan_in
    )
    groups_df = stage(
        merged_df.withColumn("keep_id", rank_fn("rank")).drop("rank")
    ).rows
    if compare_texts:
        _check_digest_collisions(
            docs_df.select(text.alias("text")), groups_df, fingerprints.rows
        )

    joined_df = join_lookups(
        fingerprints.rows,
        Lookup(groups_df, ["text_hash", "sha256"]),
        spread_by=["row_no"],
    )
    is_unique = F.isnull("copies")
    return joined_df.select(
        "doc_id",
        *named(
            keep_id=F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")),
            group_size=F.coalesce("copies", F.lit(1)),
            kept=is_unique | (F.col("row_no") == F.col("kept_row_no")),
            text_sha256=F.translate(F.hex("sha256"), "ABCDEF", "abcdef"),
        ),
        "text_hash",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep one row per distinct text, chosen by ``find_exact_duplicates``, with all its columns."""
    dedup_results_df = find_exact_duplicates(
        docs_df, id_column=id_column, text_column=text_column, **options
    )
    return filter_retained_documents(docs_df, dedup_results_df, id_column, text_column)


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping each text's smallest rank and summing its copies.

    The stable sort is a Timsort, which detects and merges the existing runs. Entries with
    colliding digests are combined only if their SHA-256 and length also match.
    """
    entries = entries[
        np.argsort(entries.view(f"S{ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    boundary_masks = [
        is_run_start(entries[field]) for field in ("digest", "sha256", "length")
    ]
    group_starts = np.flatnonzero(np.any(boundary_masks, axis=0))
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _tree_merge_fingerprints(
    fingerprints_df: DataFrame, num_leaves: int, fan_in: int
) -> DataFrame:
    """Return the smallest rank and the row count for each text that occurs more than once."""
    round_fan_ins = []
    while num_leaves > 1 or not round_fan_ins:
        round_fan_ins.append(min(fan_in, num_leaves))
        num_leaves = math.ceil(num_leaves / fan_in)

    def partition_run(run: np.ndarray, node_id: int, round_no: int) -> pa.RecordBatch:
        """Partition a run into this round's digest ranges, keyed by its parent node."""
        range_ids = (run["digest"] >> 32) * math.prod(
            round_fan_ins[: round_no + 1]
        ) >> 32
        range_starts = np.flatnonzero(is_run_start(range_ids))
        parent_ids = np.full(
            len(range_starts), node_id // round_fan_ins[round_no], np.int64
        )
        chunks = to_binary_array(run, np.append(range_starts, len(run)))
        columns = {
            "node": parent_ids,
            "part": range_ids[range_starts].astype(np.int64),
            "entries": chunks,
        }
        return pa.record_batch(columns)

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _fingerprints_to_entries(batch)
            leaf_ids = batch["leaf"].to_numpy()
            for leaf_id in np.unique(leaf_ids):
                yield partition_run(
                    merge_runs(entries[leaf_ids == leaf_id]), leaf_id, 0
                )

    def make_merge_fn(round_no: int):
        def merge(runs: pa.Table) -> pa.Table:
            return pa.table(
                partition_run(
                    _merge_arrow_runs(runs), runs["node"][0].as_py(), round_no
                )
            )

        return merge

    prepare_workers(fingerprints_df.sparkSession)
    runs = fingerprints_df.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    for round_no in range(1, len(round_fan_ins)):
        runs = runs.groupBy("node", "part").applyInArrow(
            make_merge_fn(round_no), _RUNS_SCHEMA
        )
        if round_no % _ROUNDS_PER_TABLE == 0:
            runs = _materialize_runs(runs)
    schema = "text_hash long, sha256 binary, rank long, kept_row_no long, copies long"
    return runs.groupBy("node", "part").applyInArrow(_find_duplicate_groups, schema)


def _materialize_runs(runs: DataFrame) -> DataFrame:
    """Stage the runs in small chunks, as Parquet readers and writers buffer thousands of values."""
    chunk_bytes = _ENTRIES_PER_VALUE * ENTRY_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.length("entries"), F.lit(chunk_bytes))
    chunks = F.transform(
        starts, lambda start: F.substring("entries", start, chunk_bytes)
    )
    return stage_with_shuffle_cleanup(
        runs.withColumn("entries", F.explode(chunks))
    ).rows


def _fingerprints_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(len(batch), ENTRY_DTYPE)
    entries["digest"] = batch["text_hash"].to_numpy().view(np.uint64)
    entries["sha256"] = get_bytes_and_offsets(batch["sha256"])[0].view("V32")
    entries["length"] = batch["length"].to_numpy()
    entries["lacks_id"] = batch["rank"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = batch["rank"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    entries["row_no"] = batch["row_no"].to_numpy()
    return entries


def _merge_arrow_runs(runs: pa.Table) -> np.ndarray:
    return merge_runs(
        get_bytes_and_offsets(runs["entries"].combine_chunks())[0].view(ENTRY_DTYPE)
    )


def _find_duplicate_groups(runs: pa.Table) -> pa.Table:
    run = _merge_arrow_runs(runs)
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "text_hash": run["digest"].astype(np.int64),
            "sha256": to_binary_array(run["sha256"].copy(), np.arange(len(run) + 1)),
            "rank": pa.array(
                (run["rank"] ^ _SIGN_BIT).astype(np.int64), mask=run["lacks_id"] > 0
            ),
            "kept_row_no": run["row_no"].astype(np.int64),
            "copies": run["copies"].astype(np.int64),
        }
    )


def _check_digest_collisions(
    texts_df: DataFrame, groups_df: DataFrame, fingerprints_df: DataFrame
) -> None:
    """Raise ``DigestCollisionError`` if a duplicate group contains different texts."""
    hashed_df = texts_df.select(
        "text", *named(text_hash=F.xxhash64("text"), task=F.spark_partition_id())
    )
    group_lookup = Lookup(
        stage(groups_df.select("text_hash")).rows, "text_hash", "left_semi"
    )
    distinct_texts_df = (
        join_lookups(hashed_df, group_lookup, spread_by=["task"], like=fingerprints_df)
        .drop("task")
        .distinct()
    )
    counts_df = distinct_texts_df.groupBy(
        "text_hash", F.sha2("text", 256).alias("sha256")
    ).count()
    if collision := counts_df.filter("count > 1").select(F.min("sha256")).first()[0]:
        raise DigestCollisionError(f"different texts have the SHA-256 {collision}")
