"""Skew-tolerant joins from a large DataFrame to lookup tables.

A lookup table is broadcast if its input files fit the session's broadcast threshold. Otherwise it
is shuffle-joined with salting: rows with a hot key are distributed across many tasks, and the
matching lookup row is replicated to each of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import all_of
from courtstar.operators.numbering import key_range_bucket
from courtstar.operators.packing import BitPacking
from courtstar.session import get_broadcast_threshold, input_bytes, shuffle_partitions
from courtstar.sources.scratch import stage

# Hot keys are detected from a sample. This only affects partitioning, never the join result:
# a hot key that the sample misses is joined without salting.
_SAMPLE_FRACTION = 0.02
_MIN_HOT_KEY_SAMPLES = 5
# Minimum number of salt buckets for each task's worth of rows with a hot key.
_SPLITS_PER_TASK = 16
# Target rows per task in an ordered lookup. The task sorts them and holds their matches in memory.
_ROWS_PER_RANGE = 200_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table joined on same-named key columns. Its other columns are added to the result.

    The table must not have many more rows than its inputs, which holds for the output of
    filters, aggregations and other lookups. With ``null_safe``, null keys match each other.
    For highly compressed tables, ``expansion`` multiplies the file size before it is compared
    with the broadcast threshold.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    null_safe: bool = False
    expansion: int = 1

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.table, self.expansion)

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)


@dataclass(frozen=True)
class _HotKeys:
    """Hashes of a join key's skewed values, grouped by the number of salt buckets they need."""

    key_types: dict[str, str]
    hashes: Mapping[int, Sequence[int]]

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        key = (F.col(name).try_cast(dtype) for name, dtype in self.key_types.items())
        # A SQL string sends thousands of hashes in one JVM call. Spark stores them in hash sets.
        cases = " ".join(
            f"WHEN _salt IN ({', '.join(f'{value}L' for value in values)}) THEN {num_salts}"
            for num_salts, values in self.hashes.items()
        )
        hashed = rows.withColumn("_salt", F.xxhash64(*key))
        return hashed.withColumn("_salt", F.expr(f"CASE {cases} ELSE 1 END"))

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt each row by hashing ``spread_by``, so task retries assign the same salt."""
        return self._with_salt_count(rows).withColumn(
            "_salt", F.pmod(F.hash(*spread_by), "_salt")
        )

    def copy(self, table: DataFrame) -> DataFrame:
        salts = F.sequence(F.lit(0), F.col("_salt") - 1)
        return self._with_salt_count(table).withColumn("_salt", F.explode(salts))


def fits_broadcast(table: DataFrame, expansion: int = 1) -> bool:
    """Check whether the total input size of ``table`` is within the broadcast threshold."""
    return expansion * input_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Materialize a table derived from large inputs so its own size decides the join strategy."""
    return table if fits_broadcast(table) else stage(table).rows


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    like: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Join ``rows`` to each lookup table. All join keys must be columns of ``rows``.

    Salts are derived from ``spread_by``, columns such as a row id that distinguish rows sharing
    a hot key. Shuffle joins run first to avoid shuffling the columns added by broadcast joins.
    Detecting hot keys takes one pass over the key columns. If ``rows`` is expensive to compute,
    pass ``like``, a cheaper DataFrame with the same skew. With ``packed``, the other integer and
    date columns are shuffled using ``BitPacking``, which takes an extra pass over all of them.
    """
    broadcast_lookups, shuffle_lookups = [], []
    for lookup in lookups:
        (broadcast_lookups if lookup.is_small else shuffle_lookups).append(lookup)
    # Keys can often be pruned after their join, so join on the widest first to shuffle it least.
    shuffle_lookups.sort(key=lambda lookup: len(lookup.keys), reverse=True)

    hot_keys = _find_skewed_keys(
        rows if like is None else like, [lookup.keys for lookup in shuffle_lookups]
    )
    packing = None
    if packed and shuffle_lookups:
        keys = {key for lookup in shuffle_lookups for key in lookup.keys}
        packing = BitPacking.of(
            rows, [name for name in rows.columns if name not in keys]
        )
        rows, spread_by = packing.pack(rows), [
            *packing.columns,
            *sorted(keys & set(spread_by)),
        ]
    for lookup, skew in zip(shuffle_lookups, hot_keys, strict=True):
        rows = _shuffle_join(skew.deal(rows, spread_by) if skew else rows, lookup, skew)
    if packing:
        rows = packing.unpack(rows)
    for lookup in broadcast_lookups:
        rows = _join(rows, F.broadcast(lookup.table), lookup.keys, lookup)
    return rows


def join_lookups_ordered(rows: DataFrame, key: str, *lookups: Lookup) -> DataFrame:
    """Join materialized ``rows`` to each lookup table, sorting by the unique integer ``key``.

    The rows are bit-packed and range-partitioned by that key in a single shuffle. Each partition
    then receives only its matching rows from each large table, so joined rows are never shuffled.
    Lookup keys are deduplicated per partition, so even a hot key is fetched once for each.
    """
    stats = rows.select(F.count("*"), F.min(key), F.max(key)).first()
    row_count, min_key, max_key = (stat or 0 for stat in stats)
    if not row_count:
        # An explicitly empty input lets Spark skip scanning the lookup tables.
        rows = rows.limit(0)
    num_ranges = max(
        shuffle_partitions(rows.sparkSession), math.ceil(row_count / _ROWS_PER_RANGE)
    )
    # Sparse keys can skew the ranges, so fall back to a sort-merge join, which can spill.
    join_hint = (
        "shuffle_hash"
        if max_key - min_key < 2 * num_ranges * _ROWS_PER_RANGE
        else "merge"
    )
    bucketed = rows.withColumn(
        "_range", key_range_bucket(key, min_key, max_key, num_ranges)
    )
    packing = BitPacking.of(rows, rows.columns)

    joined = packing.unpack(
        packing.pack(bucketed).repartitionById(num_ranges, "_range")
    )
    for lookup in lookups:
        if lookup.is_small:
            joined = _join(joined, F.broadcast(lookup.table), lookup.keys, lookup)
            continue
        keys = [*lookup.keys, "_range"]
        distinct_keys = bucketed.select(*keys).distinct()
        matched = _join(
            distinct_keys,
            lookup.table.hint("merge"),
            lookup.keys,
            replace(lookup, how="inner"),
        )
        joined = _join(
            joined,
            matched.repartitionById(num_ranges, "_range").hint(join_hint),
            keys,
            lookup,
        )
    return joined.drop("_range").sortWithinPartitions(key)


class RepeatedLookup:
    """Context manager for joining the same rows to new lookup tables on each iteration.

    The broadcast threshold applies to the cumulative table size across iterations. Once it is
    exceeded, hot keys are detected once and the rows are cached, partitioned for the first join
    to avoid reshuffling. ``rows`` should be a deduplicated, materialized table from which Spark
    can recompute lost partitions.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        self._keys = keys
        self._hot_keys: list[_HotKeys | None] = []
        self._placed: DataFrame | None = None
        self._joined_bytes = 0

    def __enter__(self) -> RepeatedLookup:
        return self

    def __exit__(self, *_: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, *tables: DataFrame) -> DataFrame:
        """Inner-join the rows to ``tables``, one table per join key."""
        lookups = [
            Lookup(t, key, "inner") for t, key in zip(tables, self._keys, strict=True)
        ]
        self._joined_bytes += sum(map(input_bytes, tables))
        if self._joined_bytes <= get_broadcast_threshold(self._rows.sparkSession):
            return join_lookups(self._rows, *lookups, spread_by=self._rows.columns)
        # Force a sort-merge join: Spark plans each iteration alone and would keep broadcasting.
        lookups = [
            replace(lookup, table=lookup.table.hint("merge")) for lookup in lookups
        ]
        if self._placed is None:
            self._place()
        (first_lookup, first_skew), *remaining = zip(
            lookups, self._hot_keys, strict=True
        )
        rows = _shuffle_join(self._placed, first_lookup, first_skew)
        for lookup, skew in remaining:
            rows = _shuffle_join(
                skew.deal(rows, self._rows.columns) if skew else rows, lookup, skew
            )
        return rows

    def _place(self) -> None:
        self._hot_keys = _find_skewed_keys(self._rows, [[key] for key in self._keys])
        rows, partition_cols = self._rows, [self._keys[0]]
        if skew := self._hot_keys[0]:
            rows = skew.deal(rows, rows.columns)
            partition_cols = [*partition_cols, "_salt"]
        partitioned = rows.repartition(
            shuffle_partitions(rows.sparkSession), *partition_cols
        )
        self._placed = partitioned.sortWithinPartitions(*partition_cols).persist()


def _shuffle_join(rows: DataFrame, lookup: Lookup, skew: _HotKeys | None) -> DataFrame:
    table, keys = lookup.table, lookup.keys
    if len(keys) > 1 and not lookup.null_safe:
        key_hash = _hash_join_keys(keys, rows)
        rows = rows.withColumn("_hash", key_hash)
        table = table.withColumn("_hash", key_hash)
        keys = ["_hash", *keys]
    if skew:
        table, keys = skew.copy(table), [*keys, "_salt"]
    if lookup.expansion > 1:
        # Prevent Spark from broadcasting the table based on its compressed file size.
        table = table.hint("merge")
    return _join(rows, table, keys, lookup, hashed=len(lookup.keys) > 1).drop(
        "_hash", "_salt"
    )


def _hash_join_keys(keys: Sequence[str], rows: DataFrame, prefix: str = "") -> Column:
    """Hash the keys into a leading join key, so a sort-merge join mostly compares one integer."""
    return F.xxhash64(
        *(F.col(prefix + key).try_cast(rows.schema[key].dataType) for key in keys)
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    lookup: Lookup,
    hashed: bool = False,
) -> DataFrame:
    if not lookup.null_safe:
        return rows.join(table, keys, lookup.how)
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    if hashed:
        condition = (
            _hash_join_keys(keys, rows) == _hash_join_keys(keys, rows, "_their_")
        ) & condition
    return rows.join(table.withColumnsRenamed(right_keys), condition, lookup.how).drop(
        *right_keys.values()
    )


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[_HotKeys | None]:
    """For each join key, return the values that exceed half an average partition, or None."""
    if not keys or rows.isStreaming:
        return [None] * len(keys)
    # The literal appears on every row, so the maximum count equals the sample size.
    hashes = F.array(*(F.xxhash64(*key) for key in keys), F.lit(0))
    sample_counts = (
        rows.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .select(F.posexplode(hashes).alias("key_no", "hash"))
        .groupBy("key_no", "hash")
        .agg(F.count("*").alias("rows"))
    )
    rows_per_task = sample_counts.select(
        F.max("rows") / shuffle_partitions(rows.sparkSession)
    ).scalar()
    # Fewer than two values per partition can be this frequent, which bounds the collect().
    hot_keys = (
        sample_counts.filter(F.col("rows") >= _MIN_HOT_KEY_SAMPLES)
        .select("key_no", "hash", (F.col("rows") / rows_per_task).alias("tasks"))
        .filter("tasks > 0.5")
    )
    hot_hashes: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for key_index, key_hash, task_load in hot_keys.collect():
        hot_hashes[key_index][
            2 ** math.ceil(math.log2(_SPLITS_PER_TASK * task_load))
        ].append(key_hash)

    dtypes = dict(rows.dtypes)
    return [
        (
            _HotKeys({name: dtypes[name] for name in key}, hot_hashes[i])
            if i in hot_hashes
            else None
        )
        for i, key in enumerate(keys)
    ]
