"""SimHash near-duplicate detection, using pigeonhole blocking to generate candidates.

Each fingerprint is split into ``max_distance + 3`` blocks. Two fingerprints within Hamming distance
``max_distance`` share at least three blocks, so joining on every combination of three finds all
pairs (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Using three blocks rather
than one keeps random collisions rare among billions of fingerprints. Oversized buckets are never
self-joined: their remaining bits are split into blocks again, which preserves the same guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from courtstar.functions import named
from courtstar.llm.removal import ROW_KEY, filter_retained_documents, build_row_key
from courtstar.llm.texts import (
    with_block_columns,
    repartition_small_input,
    text_or_empty,
)
from courtstar.operators.graphs import connected_components
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import stage

HASH_SEED = 42

_SHARED_BLOCKS = 3
_VOTES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the shingle hashes.

    Only A-Z are lower-cased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[shift:] for shift in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the row with that id.
    ``bucket_limit`` only controls when a bucket is split and does not affect the result.

    Null and blank texts have fingerprint zero and are matched normally; long texts are not
    truncated. Null ids sort last. Ties on id are broken by text hash, and rows with the same id
    and hash get the same result. Empty input returns no rows, and other columns are ignored.
    """
    keyed_docs = repartition_small_input(docs).select(
        *build_row_key(id_column, text_column), *named(text=text_or_empty(text_column))
    )
    block_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed_docs = with_block_columns(
        keyed_docs, F.col("text").cast("binary"), "fingerprint long", block_fn
    )
    fingerprints = stage(
        hashed_docs.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    ).rows

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    ).rows
    edges = find_similar_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_limit
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    leaders = stage(
        _propagate_component_leaders(distinct_fingerprints, components)
    ).rows
    return join_lookups(
        fingerprints, Lookup(leaders, "fingerprint"), spread_by=["row_no"]
    ).select(
        "doc_id",
        "fingerprint",
        *named(component_id="leader.doc_id", kept=F.col("leader") == sort_key),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns."""
    dedup_results = find_near_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_retained_documents(docs, dedup_results, id_column, text_column)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return fingerprint pairs ``low`` < ``high`` within ``max_distance``. Pairs may repeat."""
    pairs = (
        buckets.withColumnRenamed("fingerprint", "low")
        .join(buckets.withColumnRenamed("fingerprint", "high"), ["mask", "bits"])
        .filter(F.col("low") < F.col("high"))
        .filter(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance)
        .select("low", "high")
        for buckets in _iter_small_buckets(
            fingerprints, max_distance + _SHARED_BLOCKS, bucket_limit
        )
    )
    return reduce(DataFrame.union, pairs)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]


def _iter_small_buckets(
    fingerprints: DataFrame, num_blocks: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield the (``mask``, ``bits``) buckets within the size limit at each level of splitting."""
    # A bucket above this size has an unmasked bit for each block, so every split makes progress.
    max_bucket_size = max(bucket_limit, 2 ** (num_blocks - 1))
    schema = StructType.fromDDL("mask long, wider long")
    remaining, masks = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0]
    while True:
        expansions = [
            (mask, expanded_mask)
            for mask in masks
            for expanded_mask in _expand_mask(mask, num_blocks)
        ]
        expansions_df = F.broadcast(
            create_literal_df(fingerprints.sparkSession, expansions, schema)
        )
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("wider"))
        buckets = remaining.join(expansions_df, "mask").select(
            "fingerprint", *named(mask="wider", bits=masked_bits)
        )
        if masks != [0]:
            buckets = buckets.distinct()
        bucket_sizes = buckets.groupBy("mask", "bits").count()
        oversized_buckets = stage(
            bucket_sizes.filter(F.col("count") > max_bucket_size),
            masks=F.collect_set("mask"),
        )
        if not (masks := list(oversized_buckets.figures["masks"] or ())):
            yield buckets
            return
        small_buckets, remaining = (
            join_lookups(
                buckets,
                Lookup(oversized_buckets.rows, ["mask", "bits"], join_type),
                spread_by=["fingerprint"],
            )
            for join_type in ("left_anti", "left_semi")
        )
        yield small_buckets
        remaining = stage(remaining.drop("bits")).rows


def _expand_mask(mask: int, num_blocks: int) -> list[int]:
    """Extend the signed ``mask`` with each combination of shared blocks from its unset bits."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    block_masks = [sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        mask | sum(combination)
        for combination in combinations(block_masks, _SHARED_BLOCKS)
    ]


def _propagate_component_leaders(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each fingerprint the minimum ``leader`` in its connected component."""
    roots = components.select(
        F.col("component").alias("fingerprint"), "component"
    ).distinct()
    members = stage(
        distinct_fingerprints.join(components.union(roots), "fingerprint")
    ).rows
    component_leaders = members.groupBy("component").agg(F.min("leader").alias("best"))
    members_with_leader = join_lookups(
        members.drop("leader"),
        Lookup(component_leaders, "component"),
        spread_by=["fingerprint"],
    )
    return distinct_fingerprints.join(
        members_with_leader, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("best", "leader").alias("leader"))
