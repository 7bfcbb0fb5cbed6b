"""Validation of key and column constraints, which file formats do not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import any_of, label_at, named, stacked, total
from courtstar.operators.lookup import fits_broadcast, materialize_for_join
from courtstar.operators.reshape import union_all
from courtstar.sources.inputs import create_range_df


class IntegrityError(RuntimeError):
    """Raised when loaded data violates a constraint that the warehouse depends on."""


@dataclass(frozen=True)
class TableRules:
    """Constraints for one table. ``foreign_keys`` maps each column to the table it references."""

    key: str
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


# Constraints by table name, with parent tables listed before their children.
Model = Mapping[str, TableRules]


def iter_dependency_levels(model: Model) -> Iterator[Sequence[str]]:
    """Yield groups of tables that can be loaded in parallel, in topological order."""
    sorter = TopologicalSorter(
        {name: rules.foreign_keys.values() for name, rules in model.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key as ``key_value`` (``|``-separated) with its ``occurrences``.

    As in SQL, keys that contain a null are never considered duplicates.
    """
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .select(F.concat_ws("|", *key_cols).alias("key_value"), "occurrences")
    )


def find_duplicate_candidates(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to a superset of its duplicate rows.

    Duplicates must match on ``blocking_cols``, a few columns that are cheap to group by. If their
    repeated hashes can be broadcast, other rows are dropped to avoid shuffling them for a full
    comparison. Otherwise ``df`` is returned unchanged.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*blocking_cols))
    duplicate_hashes = materialize_for_join(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if not fits_broadcast(duplicate_hashes):
        return df
    return hashed.join(F.broadcast(duplicate_hashes), "_hash", "left_semi").drop(
        "_hash"
    )


def find_column_violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per not-null (``required``) or max-length (``too_long``) violation."""
    null_int = F.lit(None).cast("int")
    checks = [
        (F.isnull(name), F.lit(name), F.lit("required"), null_int, null_int)
        for name in rules.required
    ] + [
        (
            F.length(name) > limit,
            F.lit(name),
            F.lit("too_long"),
            F.length(name),
            F.lit(limit),
        )
        for name, limit in rules.max_length.items()
    ]
    check_results = stacked(
        ["broken", "column_name", "rule", "actual_length", "max_length"], checks
    )
    invalid_rows = df.filter(any_of(is_violated for is_violated, *_ in checks))
    return invalid_rows.select(rules.key, check_results).filter("broken").drop("broken")


def count_constraint_violations(
    tables: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Count the rows that a database enforcing the model's column constraints would reject.

    Returns one row per ``table_name``, ``column_name`` and violated ``rule`` (``required``,
    ``too_long`` or ``unique``). For ``unique``, all but one row per duplicate value are counted.
    """

    def iter_violations(name: str) -> Iterator[DataFrame]:
        df, rules = tables[name], model[name]
        yield find_column_violations(df, rules).withColumn("refused", F.lit(1))
        for column in (rules.key, *rules.unique):
            duplicate_count = F.col("occurrences") - 1
            output_cols = named(
                column_name=F.lit(column), rule=F.lit("unique"), refused=duplicate_count
            )
            yield repeated_keys(df, [column]).select(*output_cols)

    violations = (
        v.withColumn("table_name", F.lit(name))
        for name in tables
        for v in iter_violations(name)
    )
    per_rule = union_all(violations).groupBy("table_name", "column_name", "rule")
    return per_rule.agg(F.sum("refused").alias("refused_rows"))


def summarise_tables(tables: Mapping[str, DataFrame], model: Model) -> DataFrame:
    """Return one row of control totals per table. Only the selected metrics are computed.

    Distinct keys are counted with one bitmap per 64 values, so dense keys need little shuffling.
    """

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        key = F.col(model[name].key).cast("bigint")
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        key_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
        )
        counts = {
            "row_count": F.count("*"),
            "distinct_keys": F.bit_count(F.bit_or(key_bit)),
        }
        sums = {
            "null_cells": F.count("*") * len(df.columns)
            - total(map(F.count, df.columns)),
            "text_length": F.sum(F.length(F.concat_ws("", *string_cols))),
            "key_sum": F.sum(key.cast("decimal(20)")),
        }
        totals = {metric: F.zeroifnull(F.sum(metric)) for metric in counts | sums}
        return (
            df.groupBy(F.shiftright(key, 6))
            .agg(*named(**counts, **sums, min_key=F.min(key), max_key=F.max(key)))
            .select(
                *named(**totals, min_key=F.min("min_key"), max_key=F.max("max_key"))
            )
            .select(
                F.lit(name).alias("table_name"), *counts, "min_key", "max_key", *sums
            )
        )

    return union_all(summarise_table(name, df) for name, df in tables.items())


def fingerprint(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order and partitioning."""
    # Spark's hash skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.select(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def audit_foreign_keys(tables: Mapping[str, DataFrame], model: Model) -> DataFrame:
    """Count null and orphaned child rows and unreferenced parent rows for each foreign key.

    Child and parent keys are counted in one aggregation instead of a join, so partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    foreign_keys = [
        (child, column, parent)
        for child, rules in model.items()
        for column, parent in rules.foreign_keys.items()
    ]
    child_tables, child_columns, parent_tables = zip(*foreign_keys, strict=True)

    def unpivot_keys(name: str) -> DataFrame:
        key_entries = []
        for fk_index, (child, column, parent) in enumerate(foreign_keys):
            if child == name:
                key_entries.append((F.lit(fk_index), column, F.lit(True)))
            if parent == name:
                key_entries.append((F.lit(fk_index), model[name].key, F.lit(False)))
        return tables[name].select(stacked(["link", "value", "in_child"], key_entries))

    keys = union_all(map(unpivot_keys, dict.fromkeys(child_tables + parent_tables)))
    child_count = F.col("children")
    parent_count = F.col("parents")
    is_orphan = F.isnotnull("value") & (parent_count == 0)
    return (
        union_all([keys, create_range_df(keys.sparkSession, "link", len(foreign_keys))])
        .groupBy("link", "value")
        .agg(
            *named(
                children=F.count_if("in_child"), parents=F.count_if(~F.col("in_child"))
            )
        )
        .groupBy("link")
        .agg(
            *named(
                child_table=label_at("link", child_tables),
                child_column=label_at("link", child_columns),
                parent_table=label_at("link", parent_tables),
                child_rows=F.sum(child_count),
                null_rows=F.sum(F.when(F.isnull("value"), child_count).otherwise(0)),
                orphan_rows=F.sum(F.when(is_orphan, child_count).otherwise(0)),
                orphan_keys=F.count_if(is_orphan),
                parent_rows=F.sum(parent_count),
                unused_rows=F.sum(F.when(child_count == 0, parent_count).otherwise(0)),
            )
        )
        .drop("link")
    )
