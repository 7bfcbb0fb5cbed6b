"""Test the cleaning reports and persisted outputs that the SQL specs do not cover."""

import logging
import math
from collections import Counter

from courtstar.cleaning import queries
from courtstar.cleaning.lines import get_invalid_lines, get_valid_rows
from courtstar.plans.queries import split_exact_80_20
from courtstar.sources.inputs import read_input
from tests.brute_force import closest_spelling
from tests.compare import assert_same_rows, to_sorted_rows
from tests.tables import read_table


def test_each_raw_row_is_cleaned_or_quarantined_unchanged(spark, awkward_dir, tmp_path):
    raw_df = read_input(spark, awkward_dir, "raw_matches")
    queries.cleaning_rejects(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_matches"))
    dropped_df = raw_df.join(
        queries.clean_matches(spark, awkward_dir), "line_no", "left_anti"
    )
    assert_same_rows(quarantine_df.drop("reason"), dropped_df)


def test_cleaning_logs_row_counts_and_duplicate_lookup_keys(spark, tiny_dir, caplog):
    with caplog.at_level(logging.INFO, "courtstar"):
        cleaned_df = queries.clean_matches(spark, tiny_dir)
    assert (
        f"before cleaning: {len(read_table(tiny_dir, 'raw_matches'))} rows"
        in caplog.text
    )
    assert f"after cleaning: {cleaned_df.count()} rows, 50 columns" in caplog.text
    assert "repeated lookup keys" in caplog.text


def test_parsed_lines_are_stored_as_typed_table_and_quarantine(
    spark, awkward_dir, tmp_path
):
    parsed_df = queries.parse_match_lines(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "match_lines"))
    assert_same_rows(
        get_valid_rows(stored_df), parsed_df.filter("status = 'ok'").drop("status")
    )

    errors_by_id = dict(
        parsed_df.filter("status != 'ok'").select("line_id", "status").collect()
    )
    assert set(errors_by_id.values()) == {"bad_shape", "bad_value"}
    expected = {
        (
            line["line_id"],
            line["file_name"],
            line["line_text"],
            errors_by_id[line["line_id"]],
        )
        for line in read_table(awkward_dir, "raw_match_lines")
        if line["line_id"] in errors_by_id
    }
    assert_same_rows(get_invalid_lines(stored_df), expected)


def test_spelling_suggestions_match_brute_force(case):
    known_names = {
        row["tourney_name"] for row in read_table(case.data_dir, "tourney_places")
    } - {None}
    raw_rows = read_table(case.data_dir, "raw_matches")
    name_counts = Counter(
        match["tourney_name"] for match in raw_rows if match["tourney_level"] != "D"
    )
    expected = [
        (
            name,
            name_counts[name],
            *closest_spelling(
                name, known_names, 2, lambda text: text.strip(" ").lower()
            ),
        )
        for name in set(name_counts) - known_names - {None}
    ]
    assert_same_rows(queries.suggest_tourney_spellings(*case), expected)


def test_split_is_exactly_80_20_and_balanced_across_strata(case):
    raw_rows = sorted(
        read_table(case.data_dir, "raw_matches"), key=lambda match: match["line_no"]
    )
    assignments = to_sorted_rows(split_exact_80_20(*case))
    assert [line_no for line_no, _ in assignments] == [
        match["line_no"] for match in raw_rows
    ]
    sample_size = round(len(raw_rows) / 5)
    assert Counter(split for _, split in assignments) == Counter(
        {20: sample_size, 80: len(raw_rows) - sample_size}
    )

    stratum_sizes = Counter()
    sampled_counts = Counter()
    for position, (match, (_, split)) in enumerate(
        zip(raw_rows, assignments, strict=True)
    ):
        strata = [
            *enumerate(
                [
                    match["tourney_level"],
                    match["surface"],
                    position * 10 // len(raw_rows),
                ]
            )
        ]
        stratum_sizes.update(strata)
        sampled_counts.update(strata if split == 20 else [])
    for stratum, size in stratum_sizes.items():
        assert size < 100 or abs(sampled_counts[stratum] / size - 0.2) <= 2 / math.sqrt(
            size
        )
