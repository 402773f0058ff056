"""Tests for file I/O, workbooks and versioned outputs. The malformed strings and corrupt files are synthetic."""

from datetime import datetime, timezone
from pathlib import Path
from random import Random
from types import SimpleNamespace
from zipfile import ZipFile

import pytest

from dealsift.session import session_settings
from dealsift.sources import files, storage, versions
from dealsift.sources.excel import read_sheet_rows
from dealsift.sources.feeds import replayed
from dealsift.sources.lookups import lookup_by_key
from dealsift.sources.tables import load_table, table_path
from dealsift.sources.versions import AppendTable, SnapshotTable, UpsertTable, Versions
from tests.comparing import assert_same_rows
from tests.excel_files import write_workbook
from tests.helpers import create_df, get_physical_plan, rows_moved


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = Random(0)
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456789, timezone.utc)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "📶",
        "\x85",
        "N/A",
        "'",
        "\0",
    ]
    rows = [
        (
            *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2)),
            row_id,
            timestamp,
        )
        for row_id in range(3000)
    ]
    df = create_df(
        spark,
        "a string, b string, id int, at timestamp",
        [*rows, (None, "x" * 50_000, -1, None)],
    )
    files.write_file(df, f"{tmp_path}/rows.csv")
    assert_same_rows(
        files.read_file(spark, f"{tmp_path}/rows.csv", df.schema).collect(),
        df.collect(),
    )


def test_reads_spreadsheet_csv_export(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'Ref,Description\r\n0001,"two\nlines"\r\nNA, padded \r\n',
        "utf-8-sig",
        newline="",
    )
    df = files.read_file(spark, f"{tmp_path}/in.csv")
    assert df.columns == ["Ref", "Description"]
    assert_same_rows(df.collect(), [("0001", "two\nlines"), ("NA", " padded ")])
    assert_same_rows(
        files.normalise_missing_values(df).collect(),
        [("0001", "two\nlines"), (None, " padded ")],
    )


@pytest.mark.parametrize("name", ["articles.txt", "articles.CSV", "csv"])
def test_rejects_unsupported_file_extensions(spark, name):
    with pytest.raises(ValueError, match="Unsupported file type"):
        files.read_file(spark, name)


def test_reads_workbooks_as_raw_rows_and_as_tables(spark, tmp_path):
    sheet = {
        1: ["Ref", "Text", None, "text"],
        2: [7, "a & b\r\nc", True],
        4: [None] * 27 + [0.5],
    }
    path = write_workbook(
        tmp_path / "book.xlsx",
        {"First": sheet, "Data": {5: [None, False, ("in", "line")]}},
    )
    assert_same_rows(
        read_sheet_rows(spark, path).select("sheet_name", "row_no", "cells").collect(),
        [
            ("First", 1, ["Ref", "Text", None, "text"]),
            ("First", 2, ["7", "a & b\r\nc", "TRUE"]),
            ("First", 4, [None] * 27 + ["0.5"]),
            ("Data", 5, [None, "FALSE", "inline"]),
        ],
    )
    df = files.read_file(spark, path)
    assert df.columns == ["Ref", "Text", "column_3", "text_4"]
    assert_same_rows(df.collect(), [("7", "a & b\r\nc", "TRUE", None), (None,) * 4])


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(RuntimeError), table.parts.new() as version_dir:
        spark.range(5, 9).write.parquet(version_dir)
        raise RuntimeError("stopped")
    reopened_table = AppendTable(spark, str(tmp_path))
    assert reopened_table.read().count() == 2
    reopened_table.append(spark.range(2, 3))
    assert_same_rows(reopened_table.read().collect(), [(0,), (1,), (2,)])


def test_cleanup_removes_only_snapshots_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert list(Versions(spark, str(tmp_path)).folders) == [1, 3, 4]
    assert table.read().count() == 4
    assert (tmp_path / "notes.txt").exists()


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    batches = [
        [(1, 5, "a"), (2, None, "b")],
        [(1, 4, "late"), (3, 1, "c")],
        [(2, 1, "d")],
        [(3, 1, "same time")],
        [],
    ]
    for rows in (rows for batch in batches for rows in (batch, [])):
        table = UpsertTable(spark, str(tmp_path), "key", ["at"])
        table.upsert(create_df(spark, "key int, at int, value string", rows))
    assert_same_rows(
        table.read().collect(), [(1, 5, "a"), (2, 1, "d"), (3, 1, "same time")]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_append_table_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_MERGE_FACTOR", 3)
    table = AppendTable(spark, str(tmp_path))
    for i in range(19):
        table.append(spark.range(i, i + 1, 1, 1))
    df = AppendTable(spark, str(tmp_path)).read()
    assert_same_rows(df.collect(), [(i,) for i in range(19)])
    assert len({Path(file).parent for file in df.inputFiles()}) == 3
    assert len(list(tmp_path.rglob(versions.COMPLETE_MARKER))) == 8


@pytest.mark.parametrize(
    "wanted", [[], [-5, 7, 7, 30_001], [*range(-900, -500), 39_999, (1 << 63) - 1]]
)
def test_lookup_returns_matching_rows_without_full_scan(spark, tmp_path, wanted):
    table = AppendTable(spark, str(tmp_path), key="id")
    table.append(spark.range(-40_000, 40_000).repartition(3))
    with rows_moved(spark) as metrics:
        matched_rows = lookup_by_key(
            table.read(), create_df(spark, "id long", zip(wanted)), "id"
        ).collect()
    assert_same_rows(matched_rows, [(key,) for key in set(wanted) if key < 40_000])
    assert metrics["read"] <= 3000


def test_csv_distinguishes_empty_strings_from_null_and_writes_nested_values_as_json(
    spark, tmp_path
):
    df = create_df(
        spark,
        "a string, b string, c array<int>, d map<string,string>",
        [("", None, [1], {"k": "v"})],
    )
    files.write_file(df, f"{tmp_path}/rows.csv")
    assert files.read_file(spark, f"{tmp_path}/rows.csv").collect() == [
        ("", None, "[1]", '{"k":"v"}')
    ]


def test_records_are_numbered_across_files_in_filename_order(spark, tmp_path):
    contents = {
        "a b": 'z,"two\nlines"\nz,"two\nlines"\n',
        "a!": "",
        "a#": "y,1\n" * 3000,
        "b": "x,2\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(f"key,row_no\n{content}")
    with files.numbered_records(spark, f"{tmp_path}/*.csv") as df:
        assert df.columns == ["key", "input_row_no", "row_no"]
        assert sorted(df.select("row_no", "key").collect()) == list(
            enumerate("zz" + "y" * 3000 + "x", 1)
        )


def test_numbering_shuffles_no_records_and_is_pruned_when_row_no_is_unused(
    spark, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "key,text\n" + f"{name},some text\n" * 500
        )
    auto_broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, files.numbered_records(
        spark, f"{tmp_path}/*.csv"
    ) as df:
        with rows_moved(spark) as numbered_metrics:
            df.collect()
        with rows_moved(spark) as key_only_metrics:
            df.select("key").collect()
    assert key_only_metrics["read"] == 1000
    assert numbered_metrics["shuffled"] < 10


def test_numbering_avoids_broadcast_above_file_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_MAX_BROADCAST_FILES", 1)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f"key,text\n{name},x\n,\n")
    auto_broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, files.numbered_records(
        spark, f"{tmp_path}/*.csv"
    ) as df:
        assert_same_rows(
            df.collect(),
            [("a", "x", 1), (None, None, 2), ("b", "x", 3), (None, None, 4)],
        )
        assert "Broadcast" not in get_physical_plan(df)


def test_corrupt_workbooks_are_logged_and_skipped(spark, tmp_path, caplog):
    valid_path = write_workbook(
        tmp_path / "good.xlsx", {"First": {1: ["Text"], 2: ["kept"]}}
    )
    with ZipFile(tmp_path / "other.xlsx", "w") as archive:
        archive.writestr("readme.txt", "no workbook")
    with ZipFile(valid_path) as source, ZipFile(tmp_path / "torn.xlsx", "w") as archive:
        for name in source.namelist():
            archive.writestr(
                name, source.read(name)[: -5 if "worksheets" in name else None]
            )
    assert files.read_file(spark, f"{tmp_path}/*.xlsx").collect() == [("kept",)]
    assert "2 files are no readable workbooks" in caplog.text


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with storage.scratch_folder(spark, "test") as scratch_dir:
        storage.write_bytes(spark, f"{scratch_dir}/file", b"content")
        assert scratch_dir.startswith(storage.get_shared_folder(spark))
        assert storage.read_bytes(spark, f"{scratch_dir}/file") == b"content"
    assert not storage.exists(spark, scratch_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_shared_folder_falls_back_to_temp_dir_in_local_mode():
    paths = []
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=paths.append
    )
    assert [
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ] == paths


def test_multi_file_table_is_streamed_in_place(spark, small_dir, tmp_path):
    articles = load_table(spark, small_dir, "articles")
    batch_sizes = []
    articles.repartition(6).write.parquet(table_path(str(tmp_path), "articles"))
    with replayed(spark, str(tmp_path), "articles") as stream_df:
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        query = (
            writer.option("checkpointLocation", f"{tmp_path}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, articles.count())
    assert str(tmp_path) in query.lastProgress.sources[0].description
