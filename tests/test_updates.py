"""Incremental loads are idempotent and preserve unaffected data."""

import pytest

from courtstar.operators.constraints import IntegrityError
from courtstar.sources.batches import BatchTable, KeyedTable
from courtstar.sources.inputs import read_input
from courtstar.specs import build_spec_sql
from courtstar.star.designs import CONFORMED, FACT_KEY
from courtstar.star.sources import Sources
from courtstar.updates import queries
from courtstar.updates.matches import merge_matches
from courtstar.updates.star import append_facts
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.tables import make_failing_df, get_file_mtimes


@pytest.mark.parametrize("upsert", [queries.upsert_matches, queries.upsert_dim_player])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, upsert):
    first_run, second_run = (
        to_sorted_rows(upsert(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]


def test_failed_merge_leaves_table_unchanged(spark, tiny_dir, tmp_path):
    existing_df = read_input(spark, tiny_dir, "db_match")
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(existing_df)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(make_failing_df(existing_df))
    assert_same_rows(table.read(), existing_df)

    merged_df = merge_matches(table, read_input(spark, tiny_dir, "processed_matches"))
    assert_same_rows(table.read(), merged_df.drop("action"))
    assert_same_rows(table.read(version=1), existing_df)


def test_extending_junk_dimension_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = to_sorted_rows(
        queries.extend_dim_match_info(spark, awkward_dir, str(tmp_path))
    )
    mtimes = get_file_mtimes(tmp_path)
    assert (
        to_sorted_rows(queries.extend_dim_match_info(spark, awkward_dir, str(tmp_path)))
        == first_run
    )
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_season_reload_overwrites_only_its_partition(spark, tiny_dir, tmp_path):
    first_run = to_sorted_rows(
        queries.reload_latest_season(spark, tiny_dir, str(tmp_path))
    )
    mtimes = get_file_mtimes(tmp_path)
    (tmp_path / "match_by_season" / "_SUCCESS").unlink()
    assert (
        to_sorted_rows(queries.reload_latest_season(spark, tiny_dir, str(tmp_path)))
        == first_run
    )
    rewritten = {
        file.parent.name
        for file, _ in mtimes.items() ^ get_file_mtimes(tmp_path).items()
    }
    assert rewritten == {
        f"season={season}" for season, load_no, *_ in first_run if load_no == 2
    }


def test_append_facts_continues_key_sequence_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    appearances_df, dimensions = CONFORMED.prepare(Sources.from_folder(spark, tiny_dir))
    existing_df = appearances_df.filter("NOT from_file")
    incoming_df = appearances_df.filter("from_file")
    fact_table = BatchTable(spark, str(tmp_path))
    batches = [(1, existing_df), (2, incoming_df), (2, incoming_df)]
    insert_counts = [append_facts(fact_table, *batch, dimensions) for batch in batches]

    assert insert_counts == [existing_df.count(), incoming_df.count(), 0]
    expected_keys = enumerate([1] * insert_counts[0] + [2] * insert_counts[1], start=1)
    assert_same_rows(fact_table.read().select(FACT_KEY, "batch_no"), expected_keys)
    expected_facts = run_sql(build_spec_sql("fact_player_match"), tiny_dir)
    assert_same_rows(
        fact_table.read().drop(FACT_KEY, "batch_no"),
        expected_facts.drop_columns(FACT_KEY),
    )


def test_append_facts_rejects_missing_dimension_keys(spark, tiny_dir, tmp_path, caplog):
    sources = Sources.from_folder(spark, tiny_dir)
    fact_table = BatchTable(spark, str(tmp_path))
    stale_dimensions = CONFORMED.all_dimensions(sources.with_file(None))
    with pytest.raises(IntegrityError, match="match_info_tk"):
        append_facts(
            fact_table,
            2,
            CONFORMED.appearances(sources).filter("from_file"),
            stale_dimensions,
        )
    assert fact_table.batches() == [] and "missed lookups" in caplog.text
