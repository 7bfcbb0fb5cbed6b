"""End-to-end tests for the CLI commands."""

import csv

import pytest

from courtstar.cli import main
from courtstar.sources.csv_files import write_csv
from courtstar.sources.inputs import read_input
from courtstar.specs import build_spec_sql
from tests.compare import assert_equals_sql, run_sql


def test_pipeline_runs_from_raw_csv_to_extract(spark, tiny_dir, tmp_path, capsys):
    def run_cli(command):
        main(command.format(here=tmp_path, data=tiny_dir).split())
        return capsys.readouterr().out

    # Source files arrive without line numbers.
    for name in ("raw_matches", "tourney_places", "ioc_countries"):
        write_csv(
            read_input(spark, tiny_dir, name).drop("line_no"), f"{tmp_path}/{name}"
        )

    assert "winner_ioc" in run_cli("profile {here}/raw_matches")
    run_cli(
        "preprocess {here}/raw_matches {here}/tourney_places {here}/ioc_countries {here}"
    )
    run_cli(
        "load-relational {here}/share_80 {here}/db --replies {data}/country_replies.parquet"
    )
    assert "dim_player" in run_cli(
        "load-star {here}/db {here}/star --cleaned-csv {here}/share_20"
    )
    assert "opponent" in run_cli("preview {here}/star")
    run_cli("extract {here}/star --output {here}/extract --format csv")

    record_ids = []
    for part_file in sorted((tmp_path / "extract").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            record_ids += [int(record["record_id"]) for record in csv.DictReader(file)]
    match_count = len(run_sql(build_spec_sql("clean_matches"), tiny_dir))
    assert record_ids == list(range(1, 2 * match_count + 1))


def test_query_writes_output_and_fails_if_path_exists(spark, tiny_dir, tmp_path):
    command = ["query", "dim_date", tiny_dir, "--output", str(tmp_path / "dates")]
    main(command)
    assert_equals_sql(
        spark.read.parquet(command[-1]).toArrow(), build_spec_sql("dim_date"), tiny_dir
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_help_describes_the_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Totals by year" in capsys.readouterr().out
