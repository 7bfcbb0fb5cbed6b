"""File sources and tables preserve values, raise on failure and expose no partial writes."""

import csv
import math
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtstar.session import run_concurrently
from courtstar.sources.batches import BatchTable, KeyedTable
from courtstar.sources.csv_files import read_csv, read_csv_inferred, write_csv
from courtstar.sources.files import Journal, SharedPath
from courtstar.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    stage,
    write_parquet,
)
from tests.compare import assert_same_rows, to_sorted_rows
from tests.tables import EDGE_CASE_STRINGS, make_failing_df, get_file_mtimes, create_df


def test_csv_round_trip_preserves_values(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e22, -1e-300, math.nan, math.inf, -math.inf, None]
    df = create_df(
        spark,
        "first string, number double, day date, last string",
        *(
            (text, None, date(1582, 10, 10), text)
            for text in [*EDGE_CASE_STRINGS, None]
        ),
        *(("first", number, None, "last") for number in numbers),
    )
    write_csv(df.repartition(3), str(tmp_path / "rows"))
    assert_same_rows(read_csv(spark, str(tmp_path / "rows"), df.schema), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_resolves_columns_by_header_and_adds_line_numbers(
    spark, tmp_path, line_end
):
    file = tmp_path / "matches.csv"
    file.write_text(
        line_end.join(["note,w_1stIn,Score", "x,9.0,6-1", "y,,6-0", ""]), newline=""
    )
    schema = StructType.fromDDL("line_no bigint, score string, w_1stin double")
    assert to_sorted_rows(read_csv(spark, str(file), schema)) == [
        (1, "6-1", 9.0),
        (2, "6-0", None),
    ]
    assert dict(read_csv_inferred(spark, str(file)).dtypes)["w_1stIn"] == "double"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_values_spanning_partition_boundaries(
    spark, tmp_path, line_end
):
    rng = random.Random(8)
    texts = [
        *filter(None, EDGE_CASE_STRINGS),
        '"\n"\n\n""\r\n',
        "many\nlines\n" * 150,
        "lone\rreturn",
    ]
    records = [(rng.choice(texts), i, rng.choice(texts)) for i in range(150)]
    with (tmp_path / "one.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("first", "no", "last"), *records]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1201")

    schema = StructType.fromDDL("line_no bigint, first string, no int, last string")
    numbered_df = read_csv(session, str(tmp_path), schema)
    assert to_sorted_rows(numbered_df) == [
        (record[1] + 1, *record) for record in records
    ]
    parsed_df = read_csv(session, str(tmp_path), schema[1:])
    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 5
    assert parsed_df.where("last != ''").count() == len(records)


def test_read_csv_rejects_unclosed_quotes_and_mismatched_headers(spark, tmp_path):
    schema = StructType.fromDDL("height string")
    (tmp_path / "a.csv").write_text("height\n5'11\"\n")
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, str(tmp_path), schema)
    assert to_sorted_rows(read_csv(spark, str(tmp_path), schema, multiline=False)) == [
        ("5'11\"",)
    ]
    (tmp_path / "b.csv").write_text("weight\n80\n")
    with pytest.raises(ValueError, match="same header"):
        read_csv(spark, str(tmp_path), schema, multiline=False)


def test_read_csv_raises_on_schema_mismatch(spark, tmp_path):
    file = tmp_path / "matches.csv"
    file.write_text("minutes,height,best_of\nninety,tall,3.5\n")
    with pytest.raises(ValueError, match="lacks the columns score"):
        read_csv(spark, str(file), StructType.fromDDL("score string"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(file), StructType.fromDDL("height double")).collect()
    for column in ("minutes", "best_of"):
        with pytest.raises(Exception, match=f"{column} must be a whole number"):
            read_csv(spark, str(file), StructType.fromDDL(f"{column} int")).collect()


def test_read_csv_accepts_pandas_float_formatted_integers(spark, tmp_path):
    file = tmp_path / "matches.csv"
    file.write_text(f"id,minutes\n{2**62 + 1}.0,126.0\n-7,\n")
    df = read_csv(spark, str(file), StructType.fromDDL("id bigint, minutes int"))
    assert to_sorted_rows(df) == [(-7, None), (2**62 + 1, 126)]


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged = stage(spark.range(5), highest=F.max("id"))
    assert Path(staged.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert staged.figures == {"row_count": 5, "highest": 4}


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_writers_do_not_overwrite_by_default(spark, tmp_path, write):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    def stage_table():
        return Path(stage(spark.range(1)).path)

    existing_path = stage_table()
    with pytest.raises(OSError, match="made to fail"), scratch_scope():
        scoped_paths = [stage_table(), *run_concurrently(spark, stage_table)]
        assert all(path.exists() for path in scoped_paths)
        raise OSError("made to fail")
    assert [
        path.exists() for path in (existing_path, *scoped_paths, stage_table())
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_local_session_uses_scratch_folder_from_env(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("COURTSTAR_LOCAL_SCRATCH", str(tmp_path))
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, **{"sparkContext.master": "local[2]"}
    )
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    assert Path(create_scratch_folder(session)).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert table.append(1, spark.range(2)) == 2
    first_batch_mtimes = get_file_mtimes(tmp_path / "batch_no=1")
    with pytest.raises(Exception, match="made to fail"):
        table.append(2, make_failing_df(spark.range(9)))
    assert table.batches() == [1]

    assert [table.append(batch_no, spark.range(7, 8)) for batch_no in (2, 2, 1)] == [
        1,
        0,
        0,
    ]
    assert to_sorted_rows(table.read()) == [(0, 1), (1, 1), (7, 2)]
    assert table.row_count() == 3
    assert get_file_mtimes(tmp_path / "batch_no=1") == first_batch_mtimes


@pytest.mark.parametrize("remains", ["", '{"rows": 3, "sch'])
def test_truncated_journal_entry_is_ignored(spark, tmp_path, remains):
    (tmp_path / "_batches").mkdir()
    (tmp_path / "_batches" / "1.json").write_text(remains)
    table = BatchTable(spark, str(tmp_path))
    assert table.batches() == []
    assert table.append(1, spark.range(3)) == table.read().count() == 3


def test_journal_falls_back_to_previous_entry_after_partial_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for attempt in (1, 2, 3):
        journal.record("attempts", started=attempt)
    [latest_file] = [
        file for file in tmp_path.glob("attempts*") if ": 3" in file.read_text()
    ]
    SharedPath(spark, str(latest_file)).write_text('{"sta')
    assert journal.get("attempts") == {"started": 2}


def test_keyed_table_compaction_preserves_all_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    snapshots = [{}]
    for version in range(6):
        changes = {version % 4: version, None: version}
        table.upsert(version, create_df(spark, "key int, value int", *changes.items()))
        snapshots.append(snapshots[-1] | changes)
    table.upsert(5, create_df(spark, "key int, value int", (0, -1)))
    for version, snapshot in enumerate(snapshots[1:]):
        assert_same_rows(table.read(version), snapshot.items())


def test_each_version_stores_only_its_delta(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in range(45):
        table.upsert(version, spark.range(version, version + 1, numPartitions=1))
    assert [to_sorted_rows(table.changes(version)) for version in range(45)] == [
        [(n,)] for n in range(45)
    ]
    assert to_sorted_rows(table.read()) == list(zip(range(45)))
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        == 45 // 8 + 45 % 8
    )


def test_compaction_reuses_directories(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for version in range(15):
        table.upsert(version, spark.range(version, version + 1, numPartitions=1))
    assert {folder.name for folder in (tmp_path / "roll_ups").iterdir()} == {
        "2-1",
        "4-1",
        "8-1",
    }
    assert table.read().count() == 15
