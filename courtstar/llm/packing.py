"""Pack pieces into training sequences with best-fit decreasing, checked against a lower bound.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound from dual-feasible functions then either proves the partition's packing optimal or
shows a gap. Partitions with a gap reshuffle the pieces of their partially filled sequences and run
best-fit decreasing again. A new packing is accepted only if it uses fewer sequences, so the count
never increases. Packing uses only lengths; the token ids are joined back once, at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import named
from courtstar.llm.bin_packing import best_fit_decreasing, lower_bound
from courtstar.llm.pieces import split_into_pieces
from courtstar.llm.texts import unwrap_struct
from courtstar.llm.workers import prepare_workers
from courtstar.sources.scratch import stage

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, "
    "partition long, lower_bound long, settled boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces``, plus the sequence count and its lower bound per round and partition."""

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2_048,
    pieces_per_partition: int = 50_000,
    max_reshuffles: int = 4,
) -> PackingResult:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Every row, including duplicates, is assigned exactly once. Existing columns with these two
    names are replaced and all others are preserved. Empty input returns no rows. Reshuffling stops
    early once all sequences are full or proven optimal, or a round brings no improvement.

    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    length = F.col("length").cast("long")
    item_id = F.monotonically_increasing_id()
    indexed = stage(
        pieces.select(*named(row=F.struct("*"), length=length, item=item_id)),
        fitting=F.count_if(length.between(1, capacity)),
    )
    if indexed.figures["fitting"] != indexed.row_count:
        raise ValueError(f"every length must be between 1 and {capacity}")

    # Start with one sequence per piece, so the first round needs no special handling.
    pending = indexed.rows.select(
        "item", "length", *named(sequence_id="item", offset=F.lit(0).cast("long"))
    )
    piece_count = sequence_count = indexed.row_count
    is_sequence_start = F.col("offset") == 0
    is_pending = ~F.col("settled")
    round_dfs = []
    for round_no in range(max_reshuffles + 1):
        num_partitions = max(1, math.ceil(piece_count / pieces_per_partition))
        packed = stage(
            _shuffle_and_repack(pending, num_partitions, round_no, capacity),
            sequences=F.count_if(is_sequence_start),
            open_pieces=F.count_if(is_pending),
            open_sequences=F.count_if(is_sequence_start & is_pending),
        )
        round_dfs.append(packed.rows)
        pending = packed.rows.filter(is_pending)
        metrics = packed.figures
        if (
            num_partitions == 1
            or not metrics["open_pieces"]
            or metrics["sequences"] == sequence_count
        ):
            break
        piece_count = metrics["open_pieces"]
        sequence_count = metrics["open_sequences"]

    history = reduce(DataFrame.union, round_dfs)
    placements = (
        history.filter("settled").union(pending).select("item", "sequence_id", "offset")
    )
    joined = indexed.rows.join(placements, "item")
    return PackingResult(
        unwrap_struct(joined, "row", sequence_id="sequence_id", offset="offset"),
        history.groupBy("round", "partition").agg(
            *named(
                sequences=F.count_if(is_sequence_start),
                lower_bound=F.max("lower_bound"),
            )
        ),
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2_048
) -> DataFrame:
    """Pack the output of ``split_into_pieces``, replacing ``ids`` with an ``ids_crc32`` checksum.

    This is enough for a loader that tokenises on read, which can verify each piece by its checksum.
    """
    pieces = split_into_pieces(docs, tokenizer_path, capacity=capacity)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, capacity=capacity).pieces


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = named(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset")
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _shuffle_and_repack(
    packed: DataFrame, num_partitions: int, round_no: int, capacity: int
) -> DataFrame:
    """Rehash whole sequences into new partitions and repack each partition."""
    prepare_workers(packed.sparkSession)
    partition = F.pmod(F.xxhash64("sequence_id", F.lit(round_no)), num_partitions)
    keyed = packed.select(
        "item", "length", "sequence_id", "offset", partition.alias("partition")
    )
    groups = keyed.groupBy("partition")
    repacked = groups.applyInArrow(
        lambda pieces: _repack(pieces, capacity), _PLACEMENT_SCHEMA
    )
    return repacked.withColumn("round", F.lit(round_no))


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the new packing only if it uses fewer sequences.

    A sequence takes the id of its first item. It is marked ``settled`` if it is full or the
    partition's sequence count equals the lower bound.
    """
    pieces = pieces.sort_by("item")
    columns = {name: pieces[name].to_numpy() for name in pieces.column_names}
    lengths = columns["length"]
    first_item_idx, offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(offsets == 0) < np.sum(columns["offset"] == 0):
        columns |= {"sequence_id": columns["item"][first_item_idx], "offset": offsets}

    sequences, inverse = np.unique(columns["sequence_id"], return_inverse=True)
    bound = lower_bound(lengths, capacity)
    settled = (np.bincount(inverse, lengths) == capacity)[inverse] | (
        len(sequences) == bound
    )
    return pa.table(
        columns | {"lower_bound": np.full(len(lengths), bound), "settled": settled}
    )
