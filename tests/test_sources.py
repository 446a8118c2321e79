from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from dealflow.sources import merged
from dealflow.sources.csv import import_csv, read_csv
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import (
    SHARED_DIR_SETTING,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_dir,
)
from dealflow.sources.snapshots import SnapshotStore
from dealflow.sources.tables import Tables
from tests import support
from tests.support import assert_same_rows, create_df, collect_sorted_rows

OLD, NEW = date(2020, 1, 1), date(2021, 7, 1)


def inject_failure(df, column):
    """Return ``df`` with ``column`` set to raise when a non-null value is evaluated, simulating an aborted write."""
    return df.withColumn(
        column,
        F.when(F.isnull(column), F.col(column)).otherwise(F.raise_error("stopped")),
    )


@pytest.mark.parametrize("content", ["amount,id\n1,2\n", "id,amount\n1,many\n"])
def test_read_csv_fails_on_header_mismatch_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "deals.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "deals.csv"), "id int, amount double").collect()


def test_import_csv_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "deals.csv").write_bytes(
        b",Value,country,Code No.\r\n0,NaN,NA,3.0\r\n1,0.5,nan,\r\n"
    )
    headers = {"code": "Code No.", "amount": "Value"}
    df = import_csv(
        spark,
        str(tmp_path / "*.csv"),
        "code int, country string, amount double",
        headers,
    )
    assert_same_rows(df, [(3, "NA", None), (None, "nan", 0.5)])

    (tmp_path / "reordered.csv").write_bytes(
        b",Code No.,country,Value\r\n0,1,USA,2\r\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_csv(spark, str(tmp_path / "*.csv"), "code int", headers).collect()


@pytest.mark.parametrize("note", ['a "quoted", word', "two\nlines"])
def test_import_csv_splits_large_file_only_at_record_boundaries(
    spark, tmp_path, monkeypatch, note
):
    rows = [(number, note if number % 100 == 99 else "plain") for number in range(500)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("number", "note"), *rows])
    monkeypatch.setattr("dealflow.sources.csv.LARGE_FILE_BYTES", 1_000)
    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            **support.FORCE_SKEW_HANDLING_CONF,
        },
    ):
        df = import_csv(spark, str(tmp_path / "notes.csv"), "number int, note string")
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        assert_same_rows(df, rows)


def test_table_reader_accepts_csv_for_manually_maintained_list(spark, tmp_path):
    (tmp_path / "expert_lists.csv").write_text(
        "profile_url,note,list_name\nurl/a,seen twice,v1\n"
    )
    assert_same_rows(Tables(spark, str(tmp_path))["expert_lists"], [("v1", "url/a")])


def test_snapshot_can_be_rewritten_from_its_own_data(spark, out):
    store = SnapshotStore(out)
    store.write(NEW, store.write(NEW, {"numbers": spark.range(2)}))
    assert_same_rows(store.read("numbers"), [(0,), (1,)])


def test_only_previous_outputs_can_be_overwritten(spark, out):
    notes_path = Path(out.path("deals.csv"), "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        out.export_csv("deals", spark.range(1))
    with pytest.raises(ValueError):
        out.store("../elsewhere", spark.range(1))
    assert notes_path.read_text() == "keep"


def test_store_tables_overwrites_all_partitions_and_writes_empty_ones(spark, out):
    out.store_tables(
        "group",
        create_df(spark, "name string, n int", [("a", 1), ("b", 2)]),
        "name",
        ["a", "b"],
    )
    stored_df = out.store_tables(
        "group", create_df(spark, "name string, n int", [("b", 3)]), "name", ["a", "b"]
    )
    assert_same_rows(stored_df, [("b", 3)])
    assert spark.read.parquet(f"{out.path('group.parquet')}/name=a").columns == ["n"]


def test_failed_snapshot_rewrite_preserves_dated_and_latest_copies(
    spark, out, monkeypatch
):
    def make_df(*values):
        return create_df(spark, "n int", [(value,) for value in values])

    def read_served_rows():
        exports = [
            read_csv(spark, directory.path("a.csv"), "n int")
            for directory in (store.folder(NEW), store.latest_exports)
        ]
        return [
            collect_sorted_rows(df)
            for df in (store.read("a", NEW), store.read("a"), *exports)
        ]

    def export_and_crash(directory, name, df):
        original_export_csv(directory, name, df)
        raise RuntimeError("stopped")

    store = SnapshotStore(out)
    original_export_csv = OutputDirectory.export_csv
    store.write(NEW, {"a": make_df(1, 2, 3), "b": make_df(1)}, with_csv=True)
    with pytest.raises(Exception, match="stopped"):
        store.write(
            NEW, {"a": make_df(7), "b": inject_failure(make_df(1), "n")}, with_csv=True
        )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(OutputDirectory, "export_csv", export_and_crash)
        store.write(NEW, {"a": make_df(8), "b": make_df(1)}, with_csv=True)
    assert read_served_rows() == [[(1,), (2,), (3,)]] * 4
    store.write(NEW, {"a": make_df(9), "b": make_df(1)}, with_csv=True)
    assert read_served_rows() == [[(9,)]] * 4


def test_backfilling_older_snapshot_does_not_change_latest(spark, out):
    store = SnapshotStore(out)
    for snapshot_date in (NEW, OLD):
        store.write(
            snapshot_date,
            {"days": create_df(spark, "day date", [(snapshot_date,)])},
            with_csv=True,
        )
    assert_same_rows(store.read("days"), [(NEW,)])
    assert_same_rows(
        read_csv(spark, store.latest_exports.path("days.csv"), "day date"), [(NEW,)]
    )


def test_multilevel_compaction_counts_each_batch_once(spark, out, monkeypatch):
    monkeypatch.setattr(merged, "PARTS_PER_COMPACTION", 2)
    table = merged.MergeOnReadTable(
        out, "n bigint", lambda df: df.agg(F.sum("n").alias("n"))
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(batch_id, create_df(spark, "n bigint", [(10**batch_id,)]))
    assert_same_rows(table.rows(), [(1111,), (110_000,), (1_000_000,)])
    assert_same_rows(table.rows(before=6), [(1111,), (110_000,)])


def test_writer_deletes_only_its_own_superseded_parts(spark, out, monkeypatch):
    def open_table():
        return merged.MergeOnReadTable(
            out, "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
        )

    monkeypatch.setattr(merged, "PARTS_PER_COMPACTION", 2)
    open_table().append(0, spark.range(1, 2))
    table = open_table()
    for batch_id in range(1, 17):
        table.append(batch_id, spark.range(1, 2, numPartitions=1))
        assert len(list(Path(out.root).iterdir())) <= 7
    assert_same_rows(table.rows(before=16), [(16,)])
    assert [path.stem[-2:] for path in sorted(Path(out.root).iterdir())] == [
        "00",
        "15",
        "16",
    ]


def test_materialize_writes_to_shared_directory(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dirs = list(
            map(get_table_dir, materialize_all(spark.range(1), spark.range(2)))
        )
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_cluster_requires_configured_shared_directory():
    def make_stub_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_dir(make_stub_session({SHARED_DIR_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_stub_session({}))
