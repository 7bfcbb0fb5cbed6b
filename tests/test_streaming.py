"""Streaming results match batch results despite out-of-order data, crashes and restarts."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from courtstar.cleaning.lines import (
    get_invalid_lines,
    get_valid_rows,
    parse_lines,
    deduplicate_match_lines,
)
from courtstar.cleaning.lookups import Lookups
from courtstar.cleaning.matches import clean
from courtstar.sources.batches import BatchTable
from courtstar.sources.files import Journal
from courtstar.sources.inputs import INPUT_SCHEMAS, read_input
from courtstar.streaming.facts import FactLoad
from courtstar.streaming.history import HistoryTable, compute_key_ranges
from courtstar.streaming.jobs import read_parquet_stream
from courtstar.streaming.lines import LineIngest
from courtstar.streaming.matches import LatestMatches, MatchCleaning
from courtstar.streaming.pairing import MatchStatsJoin, union_streams
from courtstar.streaming.totals import PlayerTotals, WeeklyTotals
from tests.compare import assert_same_rows, to_sorted_rows
from tests.tables import create_df, read_table, write_table

NUM_BATCHES = 3


class LandingDirectory:
    """A streaming source directory that receives an input table's rows in random order."""

    def __init__(self, spark, data_dir, name, folder):
        self.name, self.folder = name, folder
        self.rows = read_table(data_dir, name)
        random.Random(6).shuffle(self.rows)
        folder.mkdir()
        self.table = read_input(spark, data_dir, name)
        self.stream = read_parquet_stream(spark, str(folder), INPUT_SCHEMAS[name])

    def deliver(self, batch_no):
        temp_file = self.folder / "_unfinished"
        write_table(temp_file, self.name, self.rows[batch_no::NUM_BATCHES])
        temp_file.rename(self.folder / f"{batch_no}.parquet")


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return lambda name: LandingDirectory(spark, awkward_dir, name, tmp_path / name)


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Run a job over all batches, creating a new job instance for every start.

    During the second batch, inject a failure before and after each journal write.
    """
    original_record = Journal.record
    triggered_points = set()
    crashes_enabled = []

    def crash_once(crash_point):
        if crashes_enabled and crash_point not in triggered_points:
            triggered_points.add(crash_point)
            raise OSError("made to fail")

    def record_with_crashes(journal, name, **metadata):
        crash_once((journal.folder, "before"))
        original_record(journal, name, **metadata)
        crash_once((journal.folder, "after"))

    def run(job_class, stream, sources, *job_args):
        for batch_no in range(NUM_BATCHES):
            crashes_enabled[:] = [True] * (batch_no == 1)
            for source in sources:
                source.deliver(batch_no)
            while True:
                job = job_class(spark, str(tmp_path / "job"), *job_args)
                try:
                    job.catch_up(stream)
                    break
                except StreamingQueryException as error:
                    assert "made to fail" in str(error)
        return job

    monkeypatch.setattr(Journal, "record", record_with_crashes)
    return run


def test_line_ingest_deduplicates_redelivered_lines(inbox, run_with_crashes):
    source = inbox("raw_match_lines")
    job = run_with_crashes(LineIngest, source.stream, [source])
    parsed_df = parse_lines(deduplicate_match_lines(source.table)).checkpoint()
    assert_same_rows(job.matches(), get_valid_rows(parsed_df))
    assert_same_rows(job.quarantine(), get_invalid_lines(parsed_df))
    lines_per_file = Counter(
        {line["line_id"]: line["file_name"] for line in source.rows}.values()
    )
    assert_same_rows(
        job.result().select("file_name", "line_count"), lines_per_file.items()
    )


def test_streaming_cleaning_splits_hot_keys_across_partitions(
    spark_as_if_large, tiny_dir, tmp_path
):
    spark = spark_as_if_large
    clean_args = Lookups.from_folder(spark, tiny_dir), {
        "winner_ht": 185.5,
        "loser_ht": 183.0,
    }
    source = LandingDirectory(spark, tiny_dir, "raw_matches", tmp_path / "inbox")
    valid_line_no = (
        clean(source.table, *clean_args)
        .groupBy("line_no")
        .count()
        .filter("count = 1")
        .first()
        .line_no
    )
    [match] = (row for row in source.rows if row["line_no"] == valid_line_no)
    source.rows = [
        match | {"line_no": line_no} for line_no in range(NUM_BATCHES * 2_000)
    ]
    source.deliver(0)
    job = MatchCleaning(spark, str(tmp_path / "job"), *clean_args)
    job.catch_up(source.stream)
    file_counts_df = (
        job.result().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [count for _, count in file_counts_df.collect()]
    assert sum(row_counts) == 2_000 and max(row_counts) < 1_000


def test_streaming_cleaning_equals_batch_cleaning(
    spark, awkward_dir, inbox, run_with_crashes
):
    source = inbox("raw_matches")
    clean_args = Lookups.from_folder(spark, awkward_dir), {
        "winner_ht": 185.5,
        "loser_ht": 183.0,
    }
    job = run_with_crashes(MatchCleaning, source.stream, [source], *clean_args)
    assert_same_rows(job.result(), clean(source.table, *clean_args))


def test_latest_matches_keeps_highest_line_no_in_any_arrival_order(
    inbox, run_with_crashes
):
    source = inbox("raw_matches")
    latest_by_key, version_counts = {}, Counter()
    for match in sorted(source.rows, key=lambda row: row["line_no"]):
        if None not in (key := (match["tourney_id"], match["match_num"])):
            latest_by_key[key] = match
            version_counts[key] += 1
    expected = [
        (*match.values(), version_counts[key]) for key, match in latest_by_key.items()
    ]
    assert_same_rows(
        run_with_crashes(LatestMatches, source.stream, [source]).result(), expected
    )


@pytest.mark.parametrize("totals", [WeeklyTotals, PlayerTotals])
def test_running_totals_equal_batch_totals_and_publish_changes(
    inbox, run_with_crashes, totals
):
    source = inbox("raw_matches")
    job = run_with_crashes(totals, source.stream, [source])
    assert_same_rows(job.result(), job.totals(source.table))
    last_changes = to_sorted_rows(job.table.changes(NUM_BATCHES - 1))
    assert last_changes and set(last_changes) < set(to_sorted_rows(job.result()))


def test_fact_load_assigns_stable_surrogate_key_per_player(
    spark, awkward_dir, inbox, run_with_crashes
):
    source = inbox("processed_matches")
    player_df = read_input(spark, awkward_dir, "db_player")
    job = run_with_crashes(FactLoad, source.stream, [source], player_df)

    dimension_rows = to_sorted_rows(
        job.dimension.read().select("player_tk", "player_id")
    )
    known_ids = sorted(row.id for row in player_df.collect())
    key_by_id = {player_id: key for key, player_id in dimension_rows}
    assert list(key_by_id)[: len(known_ids)] == known_ids != list(key_by_id)
    assert list(key_by_id.values()) == list(range(1, len(dimension_rows) + 1))

    expected = []
    for match in source.rows:
        ids = match["winner_id"], match["loser_id"]
        values = [
            match[name]
            for name in ("tourney_date", "tourney_id", "match_num", "minutes")
        ]
        for is_winner, (player, opponent) in [(1, ids), (0, ids[::-1])]:
            player_fields = (
                key_by_id[player],
                key_by_id[opponent],
                player,
                opponent,
                player not in known_ids,
            )
            expected.append((match["line_no"], is_winner, *player_fields, *values))
    assert_same_rows(job.result(), expected)


def test_stats_join_to_matches_in_any_arrival_order(inbox, run_with_crashes):
    matches = inbox("db_match")
    stats = inbox("db_player_stats")
    job = run_with_crashes(
        MatchStatsJoin, union_streams(matches.stream, stats.stream), [matches, stats]
    )
    minutes = {row["id"]: row["minutes"] for row in matches.rows}
    id_pairs = [
        (row["id"], row["match_fk"])
        for row in stats.rows
        if row["match_fk"] is not None
    ]
    joined = [
        (stats_id, match_id, minutes[match_id])
        for stats_id, match_id in id_pairs
        if match_id in minutes
    ]
    assert_same_rows(job.result().select("stats_id", "match_id", "minutes"), joined)
    orphans = [
        (stats_id, match_id)
        for stats_id, match_id in id_pairs
        if match_id not in minutes
    ]
    assert orphans
    assert_same_rows(job.waiting().select("stats_id", "match_id"), orphans)


def test_running_job_picks_up_new_files(spark, inbox, tmp_path):
    source = inbox("raw_matches")
    job = WeeklyTotals(spark, str(tmp_path / "job"))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for batch_no in range(NUM_BATCHES):
            source.deliver(batch_no)
            while batch_no not in job.table.versions():
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), job.totals(source.table))


def test_batch_cost_stays_bounded_as_history_grows(spark, tmp_path):
    def create_stream(name, make_batch_rows):
        (tmp_path / name).mkdir()
        for batch_no in range(30):
            write_table(
                file := tmp_path / name / f"{batch_no}.parquet",
                name,
                make_batch_rows(batch_no),
            )
            os.utime(file, (1e9 + batch_no, 1e9 + batch_no))
        return read_parquet_stream(
            spark, str(tmp_path / name), INPUT_SCHEMAS[name], files_per_batch=1
        )

    # Each batch has one stats row whose match arrives ten batches later, and one whose match never does.
    match_stream = create_stream("db_match", lambda n: [{"id": n}])
    stats_stream = create_stream(
        "db_player_stats",
        lambda n: [{"id": n, "match_fk": n + 10}, {"id": ~n, "match_fk": -1}],
    )
    job = MatchStatsJoin(spark, str(tmp_path / "job"))
    job.catch_up(union_streams(match_stream, stats_stream))
    assert_same_rows(
        job.result().select("stats_id", "match_id"), [(n, n + 10) for n in range(20)]
    )
    assert job.waiting().count() == 40

    assert BatchTable(spark, f"{job.folder}/statistics").row_count() == 60 + 20
    early_stats = HistoryTable(spark, f"{job.folder}/early", "match_id")
    result_df = early_stats.stored_for(
        create_df(spark, "match_id bigint", (12,), (39,))
    )
    assert (early_stats.row_count(), result_df.count()) == (60, 2)
    assert (
        len({os.path.dirname(file) for file in result_df.inputFiles()})
        == 30 // 8 + 30 % 8
    )


def test_late_key_does_not_widen_lookup_range(spark):
    batch_df = create_df(
        spark, "id bigint", (7,), (None,), *zip(range(10**6, 10**6 + 50_000, 10))
    )
    assert compute_key_ranges(batch_df, "id") == [(7, 7), (10**6, 10**6 + 49_990)]
