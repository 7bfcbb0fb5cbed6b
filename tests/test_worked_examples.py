"""Check queries and jobs against hand-computed results for synthetic matches and players."""

import math
from datetime import date

import pytest

from courtstar.catalogue import get_all_queries
from courtstar.schemas import RAW_MATCHES
from courtstar.streaming.jobs import read_parquet_stream
from courtstar.streaming.totals import PlayerTotals, WeeklyTotals
from tests.compare import assert_same_rows
from tests.tables import write_table, write_tables

QUERIES = get_all_queries()

DEFAULT_MATCH = {
    **dict.fromkeys(["tourney_country", "winner_country", "loser_country"], "Norland"),
    **dict.fromkeys(["tourney_name", "winner_name", "loser_name"], "Name"),
    **{
        "tourney_id": 1,
        "tourney_date": date(2020, 1, 6),
        "surface": "Clay",
        "round": "R16",
    },
    **{"winner_id": 1, "loser_id": 2},
}


def table(columns, *rows, usual=None):
    """Build row dicts numbered from 1, using ``usual`` as defaults for unspecified columns."""
    return [
        {
            "id": i,
            "line_no": i,
            **(usual or {}),
            **dict(zip(columns.split(), row, strict=True)),
        }
        for i, row in enumerate(rows, start=1)
    ]


def cleaned(columns, *rows):
    return table(columns, *rows, usual=DEFAULT_MATCH)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: QUERIES[query](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def stream(spark, tmp_path):
    """Run a job over raw rows in two micro-batches, with only the last row in the second."""

    def run_job(job_class, rows):
        job = job_class(spark, str(tmp_path / "job"))
        landing_dir = tmp_path / "inbox"
        landing_dir.mkdir()
        for batch_no, batch_rows in enumerate([rows[:-1], rows[-1:]]):
            write_table(landing_dir / f"{batch_no}.parquet", "raw_matches", batch_rows)
            job.catch_up(read_parquet_stream(spark, str(landing_dir), RAW_MATCHES))
        return job

    return run_job


def test_weekly_totals(stream):
    raw_rows = table(
        "tourney_date surface w_ace l_ace minutes",
        (2024_01_01, "Clay", 3.0, 4.0, 100),
        (2024_01_03, "clay", math.inf, 1.0, 0),
        (2024_01_08, None, None, math.nan, None),
        (2024_02_30, "Clay", 9.0, 9.0, 90),
        (2024_01_07, " CLAY ", 2.0, None, 50),
    )
    job = stream(WeeklyTotals, raw_rows)
    first_week = (date(2024, 1, 1), "clay", 3, 10.0, 75.0)
    assert_same_rows(job.result(), [first_week, (date(2024, 1, 8), None, 1, 0.0, None)])
    assert_same_rows(job.table.changes(1), [first_week])


def test_player_totals(stream):
    raw_rows = table(
        "tourney_date winner_id winner_rank loser_id loser_rank",
        (2024_03_04, 1, 20.0, 2, 0.0),
        (2024_03_04, 1, 25.0, None, 1.0),
        (2024_03_04, 3, 70.0, 3, 60.0),
        (2024_13_01, 2, 5.0, 1, 1.0),
        (2023_03_06, None, None, 1, 8.0),
    )
    job = stream(PlayerTotals, raw_rows)
    day = date(2024, 3, 4)
    expected = [
        (1, 2, 2, 25.0, day, 8.0),
        (2, 1, 1, None, None, None),
        (3, 1, 1, 70.0, day, 60.0),
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(job.table.changes(1), expected[:1])


def test_preview_returns_lowest_line_numbers(run):
    preview_df = run(
        "preview_raw_matches",
        raw_matches=table("line_no", *zip([9, 2, 30, 4, 7, 1, 8])),
    )
    assert [row.line_no for row in preview_df.collect()] == [1, 2, 4, 7, 8]


def test_cleaning_losses(run):
    raw_rows = table(
        "tourney_id tourney_level tourney_date",
        *[("x", "D", 2020_01_06)] * 2,
        *(
            ("2020-x", "A", 2020_01_06),
            ("2020-1", "A", 2020_01_06),
            ("2021-1", "A", 2021_02_30),
        ),
    )
    expected_2020 = [
        (2020, "team_tie", 2, 0.5),
        (2020, "bad_id", 1, 0.25),
        (2020, "no_place", 1, 0.25),
    ]
    result_df = run("cleaning_losses", raw_matches=raw_rows)
    assert_same_rows(result_df, [*expected_2020, (None, "bad_date", 1, 1.0)])


def test_irregular_scores(run):
    scores = (
        "6-4 6-7(5) 7-5",
        "W/O",
        "6-4 3-1 RET",
        "6-4 6-5",
        "4-6 6-3 2-6",
        "6-4 6-4 6-4",
    )
    result_df = run(
        "check_scores", raw_matches=table("score", *zip(scores), usual={"best_of": 3})
    )
    expected = [
        (2, 3, 0, 0, "no_sets"),
        (3, 3, 2, 0, "stopped_early"),
        (4, 3, 2, 0, "unfinished_set"),
        (5, 3, 1, 2, "loser_ahead"),
        (6, 3, 3, 0, "set_count"),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("check_relational_rules", [("match", "score", 2), ("player", "name", 1)]),
        (
            "check_dimension_rules",
            [("dim_match_info", "score", 1), ("dim_player", "name", 1)],
        ),
    ],
)
def test_length_violations_are_counted_once_per_target_row(run, query, expected):
    rows = [("a" * 101, "b" * 100, "6" * 101)] * 2
    result_df = run(
        query, processed_matches=cleaned("winner_name loser_name score", *rows)
    )
    assert_same_rows(
        result_df,
        [(name, column, "too_long", count) for name, column, count in expected],
    )


def test_double_counted_matches(run):
    existing_rows = table(
        "tournament_fk match_num", (1, 1), (1, 1), (1, 2), (2, 1), (2, None), (2, None)
    )
    incoming_rows = cleaned("tourney_id match_num", (1, 2), (1, 3), (2, 2))
    result_df = run(
        "double_counted_matches",
        db_match=existing_rows,
        processed_matches=incoming_rows,
    )
    assert_same_rows(result_df, [(1, 3, 1, 2)])


def test_season_leaders_include_ties_at_cutoff(run):
    wins = dict.fromkeys(range(1, 10), 3) | {10: 2, 11: 2, 12: 1}
    matches = cleaned(
        "winner_id loser_id", *((p, 99) for p, n in wins.items() for _ in range(n))
    )
    result_df = run("season_leaders", processed_matches=matches).select(
        "player_id", "place"
    )
    assert_same_rows(
        result_df, [*((player, 1) for player in range(1, 10)), (10, 10), (11, 10)]
    )


def test_win_streaks_break_ties_by_earliest_start(run):
    results = enumerate(
        [(1, 2), (1, 2), (2, 1), (1, 2), (1, 2), (2, 1), (1, 2)], start=1
    )
    monthly_rows = ((date(2020, month, 1), *players) for month, players in results)
    matches = cleaned("tourney_date winner_id loser_id", *monthly_rows)
    player1_streak = (1, 2, date(2020, 1, 1), date(2020, 2, 1), 1)
    player2_streak = (2, 1, date(2020, 3, 1), date(2020, 3, 1), 0)
    assert_same_rows(
        run("win_streaks", processed_matches=matches), [player1_streak, player2_streak]
    )


def test_year_end_ranks_use_best_rank_on_latest_date(run):
    jan_2020 = date(2020, 1, 6)
    sep_2020 = date(2020, 9, 7)
    may_2022 = date(2022, 5, 2)
    ranks = (jan_2020, 3.0), (sep_2020, 12.0), (sep_2020, 10.0), (may_2022, 4.0)
    result_df = run(
        "year_end_ranks", processed_matches=cleaned("tourney_date winner_rank", *ranks)
    )
    expected = [
        (1, 2020, sep_2020, 10, None),
        (1, 2021, sep_2020, 10, 0),
        (1, 2022, may_2022, 4, -6),
    ]
    assert_same_rows(result_df.drop("rank_points"), expected)


def test_champion_comes_from_latest_version_of_highest_numbered_final(run):
    finals = (7, "F", 1, 2), (7, " F", 3, 2), (6, "F", 4, 5)
    matches = cleaned("match_num round winner_id loser_id", *finals)
    result_df = run("tournament_summary", processed_matches=matches)
    outcome_df = result_df.select("matches", "entrants", "champion_id", "runner_up_id")
    assert_same_rows(outcome_df, [(2, 4, 3, 2)])
