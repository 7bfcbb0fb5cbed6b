"""Incrementally load cleaned files into a star schema. Existing rows and keys never change."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.functions import first_label
from courtstar.models import FACT_TABLE, STAR_MODEL
from courtstar.operators.constraints import IntegrityError, fingerprint
from courtstar.operators.lookup import Lookup, join_lookups
from courtstar.operators.numbering import get_max_key, add_row_numbers
from courtstar.plans.preprocess import read_cleaned_file
from courtstar.schemas import BIGINT, STRING, struct
from courtstar.session import run_concurrently
from courtstar.sources.files import Journal
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.scratch import scratch_scope
from courtstar.sources.stores import Warehouse
from courtstar.star.designs import CONFORMED, EXPANSION_FACTORS, FACT_KEY
from courtstar.star.marts import read_star
from courtstar.star.sources import Sources
from courtstar.updates.star import build_audited_facts

log = logging.getLogger(__name__)

# Load number of the initial full load.
FULL_LOAD_NO = 1


class IncrementalLoads:
    """Run and track the incremental loads of a star schema since its last full build.

    A file is identified by its content fingerprint. Its load number is assigned on the first
    attempt and reused on retries, and each table accepts a given load number only once.
    """

    def __init__(self, star: Warehouse):
        self._star = star
        self._journal = Journal(
            star.spark, f"{star.folder}/_loads/{star.build_of(FACT_TABLE)}"
        )

    @scratch_scope()
    def load(self, cleaned: DataFrame) -> dict[str, int]:
        """Extend the five dimensions, append the facts and return the added row count per table.

        Loading is idempotent: an already loaded file adds nothing, and a failed load can be retried.
        """
        star = self._star
        if "is_winner" not in star.read(FACT_TABLE).columns:
            raise IntegrityError(
                f"{star.folder} holds a strict star, which takes no files"
            )
        file_hash = fingerprint(cleaned)
        entry = self._journal.get(file_hash) or self._begin(file_hash)
        if "added" in entry:
            log.info("the file is already in the star as load %d", entry["load_no"])
            return dict.fromkeys(STAR_MODEL, 0)

        sources = Sources.of_file(cleaned)
        load_no = entry["load_no"]
        tasks = (
            partial(self._extend, name, load_no, sources)
            for name in CONFORMED.dimensions
        )
        added_counts = dict(
            zip(CONFORMED.dimensions, run_concurrently(star.spark, *tasks), strict=True)
        )

        if not star.has_load(FACT_TABLE, load_no):
            entry["after"] = get_max_key(star.read(FACT_TABLE), FACT_KEY)
            self._journal.record(file_hash, **entry)
        facts = build_audited_facts(
            CONFORMED.appearances(sources), read_star(star), entry["after"]
        )
        added_counts[FACT_TABLE] = star.append(FACT_TABLE, load_no, facts)
        self._journal.record(file_hash, added=added_counts, **entry)
        log.info("load %d added %s", load_no, added_counts)
        return added_counts

    def with_load_no(self, facts: DataFrame) -> DataFrame:
        """Add ``load_no``, the load that wrote each fact, derived from its surrogate key."""
        entries = map(self._journal.get, self._journal.names())
        key_offsets = sorted(
            (entry["after"], entry["load_no"])
            for entry in entries
            if entry and self._star.has_load(FACT_TABLE, entry["load_no"])
        )
        conditions = {
            load_no: F.col(FACT_KEY) > offset
            for offset, load_no in reversed(key_offsets)
        }
        return facts.withColumn(
            "load_no", first_label({**conditions, FULL_LOAD_NO: F.lit(True)})
        )

    def _begin(self, file_hash: str) -> dict[str, int]:
        used_load_nos = (
            self._journal.get(name).get("load_no", 0) for name in self._journal.names()
        )
        self._journal.record(file_hash, load_no=max([FULL_LOAD_NO, *used_load_nos]) + 1)
        return self._journal.get(file_hash)

    def _extend(self, name: str, load_no: int, sources: Sources) -> int:
        dimension = CONFORMED.dimensions[name]
        key = STAR_MODEL[name].key
        existing = self._star.read(name)
        natural_key = dimension.natural_key
        existing_keys = existing.select(*natural_key)
        anti_join = Lookup(
            existing_keys,
            natural_key,
            "left_anti",
            dimension.null_safe,
            EXPANSION_FACTORS[name],
        )
        new_members = join_lookups(
            dimension.members(sources), anti_join, spread_by=natural_key
        )
        keyed_members = add_row_numbers(
            new_members, key, natural_key, after=get_max_key(existing, key)
        )
        return self._star.append(name, load_no, keyed_members)


@scratch_scope()
def load_increment(star: Warehouse, cleaned_csv: str) -> DataFrame:
    """Load a cleaned CSV file into a stored star schema and return ``added_rows`` per table."""
    added_counts = IncrementalLoads(star).load(
        read_cleaned_file(star.spark, cleaned_csv)
    )
    return create_literal_df(
        star.spark, added_counts.items(), struct(table_name=STRING, added_rows=BIGINT)
    )
