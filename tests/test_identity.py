"""Test alias resolution against ground truth. All people and countries are fictional."""

import random
import string

from courtstar.identity.aliases import resolve_aliases
from courtstar.identity.queries import resolve_player_aliases
from courtstar.specs import build_spec_sql
from tests.compare import to_sorted_rows, run_sql
from tests.tables import create_df, read_table, write_tables

RECORD_SCHEMA = (
    "source string, player_id bigint, name string, country_name string, mentions bigint"
)


def test_records_are_matched_across_ids_spellings_and_countries(either_spark):
    ground_truth = {
        ("raw", 5, "Želko Varnoski", "Norland", 9): (5, "Želko Varnoski"),
        ("cleaned", 6, " ZELKO\xa0VARNOSKI", "norland ", 2): (5, "Želko Varnoski"),
        ("relational", 7, "Zelko Vranoski", "Norland", 1): (5, "Želko Varnoski"),
        ("raw", 6, "Zelko Varnoski-Holt", "Sudmark", 3): (5, "Želko Varnoski"),
        ("raw", 8, "Zelko Varnoski Holt", "Sudmark", 3): (5, "Želko Varnoski"),
        ("raw", None, "zelko varnoski holt", "Sudmark", 1): (5, "Želko Varnoski"),
        ("raw", 20, "Zelko Varnoski", "Ostria", 4): (20, "Zelko Varnoski"),
        ("raw", 21, "Zelko Barnoski", "Norland", 6): (21, "Zelko Barnoski"),
        ("raw", 30, "Li Na", "Ostria", 5): (30, "Li Na"),
        ("raw", 31, "Li Ma", "Ostria", 1): (31, "Li Ma"),
        ("raw", 40, "?", "Ostria", 1): (40, "?"),
        ("raw", 41, "?", "Ostria", 1): (41, "?"),
        ("raw", 42, None, None, 1): (42, None),
        ("raw", None, "Nobody Known", "Ostria", 1): (None, None),
    }
    resolved_df = resolve_aliases(create_df(either_spark, RECORD_SCHEMA, *ground_truth))
    assert to_sorted_rows(resolved_df) == to_sorted_rows(
        (*record, *person) for record, person in ground_truth.items()
    )


def test_resolves_all_injected_typos_without_false_merges(spark):
    rng = random.Random(5)
    records = []
    for person_id in range(0, 800, 2):
        name = "".join(rng.choices(string.ascii_lowercase, k=12))
        pos = rng.randrange(11)
        prefix, (first, second), suffix = (
            name[:pos],
            name[pos : pos + 2],
            name[pos + 2 :],
        )
        typo = rng.choice([second + first, first, f"{first}q{second}", f"q{second}"])
        records.append(("raw", person_id, name, "Norland", 5))
        records.append(
            ("relational", person_id + 1, prefix + typo + suffix, "Norland", 1)
        )
    resolved_df = resolve_aliases(create_df(spark, RECORD_SCHEMA, *records)).select(
        "player_id", "person_id"
    )
    assert to_sorted_rows(resolved_df) == [
        (player_id, player_id - player_id % 2) for player_id in range(800)
    ]


def test_resolves_repeated_and_short_name_typos_without_merging_distinct_players(spark):
    ground_truth = {
        (1, "Marko Varnoski", 500): 1,
        (2, "Marko Vranoski", 2): 1,
        (3, "Marko Varnosky", 20): 1,
        (4, "Mirko Varnoski", 120): 4,
        (5, "Jon Berg", 500): 5,
        (6, "Jon Breg", 3): 5,
        (7, "Jan Berg", 40): 7,
    }
    records = [
        ("raw", player_id, name, "Norland", mentions)
        for player_id, name, mentions in ground_truth
    ]
    resolved_df = resolve_aliases(create_df(spark, RECORD_SCHEMA, *records)).select(
        "player_id", "person_id"
    )
    assert to_sorted_rows(resolved_df) == [
        (record[0], person_id) for record, person_id in ground_truth.items()
    ]


def test_duplicate_rows_do_not_change_person_ids(spark, tmp_path):
    wins = [(1, "Marko Varnoski", match_num) for match_num in range(3)] + [
        (2, "Marko Vranoski", 3)
    ] * 9
    columns = (
        "line_no",
        "tourney_id",
        "winner_ioc",
        "winner_id",
        "winner_name",
        "match_num",
    )
    rows = ((line_no, "2020-1", "NOR", *win) for line_no, win in enumerate(wins))
    raw_rows = [dict(zip(columns, row, strict=True)) for row in rows]
    resolved_df = resolve_player_aliases(
        spark, write_tables(tmp_path, raw_matches=raw_rows)
    ).dropna()
    assert to_sorted_rows(resolved_df.select("player_id", "mentions", "person_id")) == [
        (1, 3, 1),
        (2, 9, 1),
    ]


def test_preserves_all_mentions_and_maps_each_player_id_to_one_person(case):
    resolved_rows = resolve_player_aliases(*case).collect()
    mentions_per_row = {"raw_matches": 2, "processed_matches": 2, "db_player": 1}
    expected_mentions = sum(
        count * len(read_table(case.data_dir, name))
        for name, count in mentions_per_row.items()
    )
    assert sum(row.mentions for row in resolved_rows) == expected_mentions
    id_pairs = {
        (row.player_id, row.person_id)
        for row in resolved_rows
        if row.player_id is not None
    }
    assert len(id_pairs) == len(dict(id_pairs))
    assert all(
        dict(id_pairs)[person_id] == person_id <= player_id
        for player_id, person_id in id_pairs
    )


def test_ids_with_same_name_and_country_code_are_always_merged(spark, sample_dir):
    resolved_df = resolve_player_aliases(spark, sample_dir)
    person_by_player = {row.player_id: row.person_id for row in resolved_df.collect()}
    groups = to_sorted_rows(
        run_sql(build_spec_sql("player_identity_groups"), sample_dir)
    )
    assert any(size > 1 for *_, size in groups)
    assert all(
        person_by_player[player_id] == person_by_player[min_id]
        for player_id, min_id, _ in groups
    )
