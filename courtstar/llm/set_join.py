"""An exact set-similarity join that finds, for each line, an earlier line like it.

The prefix entries of ``prefix_filter`` are shuffled into buckets by token, without the lines'
text. Each bucket yields candidates, whose Jaccard similarity is then verified on the real tokens.

A line needs only one match, so a family of near copies is never expanded into all its pairs. In
the first round an entry gets a few candidates, and a bucket that a frequent token has swollen is
split into chunks that are searched apart. Entries that may have more candidates, and whose line
is still unmatched, go into further rounds with ever more candidates and chunks until none is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    is_run_start,
    iter_weighted_slices,
)
from courtstar.llm.prefix_filter import (
    find_earlier_candidates,
    build_entry_dtype,
    hashed_tokens,
    iter_prefix_entries,
)
from courtstar.llm.scratch import stage_with_shuffle_cleanup
from courtstar.llm.texts import BLOCK_BYTES, repartition_small_input
from courtstar.llm.vectors import sum_over_tasks
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.scratch import WriteResult, stage

POSITION_COLUMNS = ["doc", "place"]
OTHER_POSITION_COLUMNS = ["other_doc", "other_place"]

_INITIAL_CANDIDATE_LIMIT = 4
_GROWTH_FACTOR = 16
_TEXT_BYTES_PER_ENTRY = 30
# The sample only tells which buckets to split. Every line is joined wherever it falls.
_SAMPLES_PER_BUCKET = 2_000

_ENTRIES_SCHEMA = "bucket int, width int, entries binary"
_PROBE_RESULTS_SCHEMA = (
    "doc long, place long, candidates array<struct<other_doc: long, other_place: long>>, "
    "unfinished boolean, entries binary, width int, bucket int, chunk int, chunks int"
)


def find_earlier_matches(
    lines: WriteResult, threshold: Fraction, bucket_entries: int, counter_bits: int
) -> DataFrame:
    """Verified pairs of ``POSITION`` and an earlier ``OTHER_POSITION``, with their ``jaccard``.

    Every line that has such a match is in at least one pair. ``lines`` has ``POSITION`` and
    ``line``, which are not blank, and their total ``bytes`` as a figure.
    """
    rows = repartition_small_input(lines.rows)
    entry_count = (lines.figures["bytes"] or 1) / _TEXT_BYTES_PER_ENTRY
    frequencies = rows.sparkSession.sparkContext.broadcast(
        _estimate_token_frequencies(rows, 1 << counter_bits)
    )

    def entries_of(some: DataFrame) -> DataFrame:
        return _build_prefix_index(
            some, frequencies, threshold, math.ceil(entry_count / bucket_entries)
        )

    fraction = min(1.0, _SAMPLES_PER_BUCKET / bucket_entries)
    sampled = entries_of(rows.sample(fraction=fraction, seed=0))
    dealt = _split_buckets_into_chunks(
        entries_of(rows), sampled, fraction * bucket_entries
    )
    both_roles = dealt.withColumns({"resident": F.lit(True), "probe": F.lit(True)})
    findings = first_findings = _search(both_roles, threshold, reach=1)

    listed = Lookup(
        stage(findings.select(*POSITION_COLUMNS).distinct()).rows,
        POSITION_COLUMNS,
        "left_semi",
    )
    involved = stage_with_shuffle_cleanup(
        join_lookups(lines.rows, listed, spread_by=POSITION_COLUMNS)
    ).rows
    matches, reach = [], 1
    while True:
        matches.append(_verify(findings, involved, threshold))
        matched = matches[-1].select(*POSITION_COLUMNS)
        unfinished = findings.filter("unfinished").join(
            matched, POSITION_COLUMNS, "left_anti"
        )
        probes = stage(
            unfinished.select("bucket", "chunks", "width", "entries").distinct()
        )
        if not probes.row_count:
            return reduce(DataFrame.union, matches)
        reach *= _GROWTH_FACTOR
        findings = _search(
            _colocate_probes_with_entries(probes.rows, first_findings, reach),
            threshold,
            reach,
        )


def _estimate_token_frequencies(lines: DataFrame, counters: int) -> np.ndarray:
    """How often the tokens with each hash occur in all lines, on a logarithmic scale to 127.

    Any one order of the tokens gives exact results, so tokens may share a counter.
    """

    def count(task_blocks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(counters, np.uint32)
        for hashes, _ in map(hashed_tokens, task_blocks):
            np.add.at(counts, hashes.view(np.int64) & counters - 1, np.uint32(1))
        return counts

    totals = sum_over_tasks(lines.select("line"), count, counters)
    return np.minimum(np.ceil(3 * np.log2(1 + totals)), 127).astype(np.uint8)


def _build_prefix_index(
    lines: DataFrame, frequencies: Broadcast, threshold: Fraction, buckets: int
) -> DataFrame:
    """The prefix entries, packed into one value per block of lines, bucket and width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_weighted_slices(
                pc.binary_length(batch["line"]).to_numpy(), BLOCK_BYTES
            ):
                for width, entries, hashes in iter_prefix_entries(
                    batch[part], frequencies.value, threshold
                ):
                    targets = ((hashes >> 32) * buckets >> 32).astype(np.int32)
                    order = np.argsort(targets)
                    firsts = np.flatnonzero(is_run_start(targets[order]))
                    packed = to_binary_array(
                        entries.take(order), np.append(firsts, len(order))
                    )
                    widths = np.full(len(firsts), width, np.int32)
                    columns = {
                        "bucket": targets[order[firsts]],
                        "width": widths,
                        "entries": packed,
                    }
                    yield pa.record_batch(columns)

    return lines.mapInArrow(pack, _ENTRIES_SCHEMA)


def _split_buckets_into_chunks(
    entries: DataFrame, sampled: DataFrame, sightings_per_chunk: float
) -> DataFrame:
    """Add ``chunks``, into how many parts the bucket is split, and the ``chunk`` of the entries."""
    sightings = F.sum(
        F.length("entries") / (build_entry_dtype(0).itemsize + 8 * F.col("width"))
    )
    sizes = sampled.groupBy("bucket").agg(
        (sightings / sightings_per_chunk).cast("int").alias("n")
    )
    swollen = Lookup(stage(sizes.filter("n > 1")).rows, "bucket")
    return (
        join_lookups(entries, swollen, spread_by=["entries"], like=sampled)
        .select(*entries.columns, F.coalesce("n", F.lit(1)).alias("chunks"))
        .withColumn("chunk", F.pmod(F.hash("entries"), "chunks"))
    )


def _colocate_probes_with_entries(
    probes: DataFrame, first_findings: DataFrame, reach: int
) -> DataFrame:
    """Each probe in ``reach`` chunks of its bucket, together with the entries that reside there."""

    def in_role(rows: DataFrame, chunk: Column, probe: bool) -> DataFrame:
        roles = named(
            chunk=chunk.cast("int"), resident=F.lit(not probe), probe=F.lit(probe)
        )
        return rows.select(*probes.columns, *roles)

    steps = F.explode(F.sequence(F.lit(1), F.least("chunks", F.lit(reach))))
    visited = F.pmod(F.hash("entries").cast("long") + F.col("step"), "chunks")
    residents = in_role(
        first_findings.filter("entries IS NOT NULL"), F.col("chunk"), False
    )
    return residents.union(in_role(probes.withColumn("step", steps), visited, True))


def _search(entries: DataFrame, threshold: Fraction, reach: int) -> DataFrame:
    """A row for each probe that has candidates or is unfinished.

    The first round also lists every entry that is a candidate or may become one, and keeps the
    ``entries`` of those that later rounds need.
    """

    def search(chunk: pa.Table) -> pa.Table:
        widths = pc.unique(chunk["width"]).to_pylist()
        parts = (chunk.filter(pc.field("width") == width) for width in widths)
        return pa.concat_tables(_probe_chunk(part, threshold, reach) for part in parts)

    chunks = entries.groupBy("bucket", "chunk")
    return stage_with_shuffle_cleanup(
        chunks.applyInArrow(search, _PROBE_RESULTS_SCHEMA)
    ).rows


def _probe_chunk(chunk: pa.Table, threshold: Fraction, reach: int) -> pa.Table:
    address = {name: chunk[name][0] for name in ("width", "bucket", "chunk", "chunks")}

    def entries_as(role: str) -> np.ndarray:
        packed = chunk["entries"].filter(chunk[role]).combine_chunks()
        return get_bytes_and_offsets(packed)[0].view(
            build_entry_dtype(address["width"].as_py())
        )

    probes = entries_as("probe")
    residents = probes if reach == 1 else entries_as("resident")
    limit = _INITIAL_CANDIDATE_LIMIT * reach
    own, met, unfinished = find_earlier_candidates(probes, residents, threshold, limit)
    unfinished |= address["chunks"].as_py() > reach
    needed = (
        np.isin(probes["token"], probes["token"][unfinished])
        if reach == 1
        else unfinished
    )
    rows = np.unique(
        np.concatenate([own, np.flatnonzero(needed), *[met] * (reach == 1)])
    )

    others = pa.StructArray.from_arrays(
        [residents[name][met] for name in POSITION_COLUMNS], OTHER_POSITION_COLUMNS
    )
    bounds = np.append(np.searchsorted(own, rows), len(own)).astype(np.int32)
    packed = to_binary_array(probes.take(rows), np.arange(len(rows) + 1))
    return pa.table(
        {
            **{name: probes[name][rows] for name in POSITION_COLUMNS},
            "candidates": pa.ListArray.from_arrays(bounds, others),
            "unfinished": unfinished[rows],
            "entries": pc.if_else(needed[rows], packed, None),
            **{name: pa.repeat(value, len(rows)) for name, value in address.items()},
        }
    )


def _verify(findings: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    def jaccard(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        def of_pair(one: bytes, other: bytes) -> float:
            left = set(one.lower().split())
            right = set(other.lower().split())
            return (shared := len(left & right)) / (len(left) + len(right) - shared)

        return pa.array(
            map(of_pair, ours.to_pylist(), theirs.to_pylist()), pa.float64()
        )

    pairs = stage(
        findings.select(*POSITION_COLUMNS, F.inline("candidates")).distinct()
    ).rows
    own = lines.select(*POSITION_COLUMNS, F.col("line").cast("binary"))
    others = Lookup(
        own.toDF(*OTHER_POSITION_COLUMNS, "other_line"), OTHER_POSITION_COLUMNS, "inner"
    )
    texts = join_lookups(
        pairs, Lookup(own, POSITION_COLUMNS, "inner"), others, spread_by=pairs.columns
    )
    # Declared nondeterministic so that the filter does not compute it a second time.
    similarity = F.arrow_udf(jaccard, "double").asNondeterministic()(
        "line", "other_line"
    )
    measured = texts.select(*pairs.columns, similarity.alias("jaccard"))
    return stage_with_shuffle_cleanup(
        measured.filter(F.col("jaccard") >= float(threshold))
    ).rows
