"""Verify that parallel reads of large CSV files match single-task reads. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
from functools import partial
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealflow.crosscheck import build_sql_query
from dealflow.jobs.companies import topic_companies_a
from dealflow.sources import csv as csv_files
from dealflow.sources.csv import import_csv, read_csv
from dealflow.sources.csv_records import assemble_records
from dealflow.sources.schemas import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
    write_tables,
)

NOTE_SCHEMA = "number int, note string, remark string"

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_500,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Run a read with a 1,000-byte large-file threshold. Returns the rows and the largest partition's share of them."""

    def run_read(read_fn):
        with monkeypatch.context() as patch, settings(spark, SMALL_PARTITIONS_CONF):
            patch.setattr(csv_files, "LARGE_FILE_BYTES", 1_000)
            rows = read_fn().withColumn("task", F.spark_partition_id()).collect()
        partition_ids = [row.task for row in rows]
        return [row[:-1] for row in rows], max(
            map(partition_ids.count, set(partition_ids))
        ) / len(rows)

    return run_read


def write_notes(
    path, rows, line_ending="\n", header=("number", "note", "remark"), encoding="utf-8"
):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *rows])
    return str(path)


def generate_edge_case_rows(fragments):
    texts = ["".join(parts) or None for parts in product(fragments, repeat=3)]
    # Add a field that spans several blocks, with lines that look like records and like the header.
    texts.insert(500, '7,"a",b\nnumber,note,remark\n\n' * 300)
    return list(zip(range(len(texts)), texts, Random(0).sample(texts, len(texts))))


def test_fields_may_span_lines_and_blocks(spark, tmp_path, in_blocks):
    rows = generate_edge_case_rows(
        ['"', ",", "\n", "\r", "\\", " ", "\0", "#", "é🚀", "NA", ""]
    )
    path = write_notes(tmp_path / "notes.csv", rows)
    actual, max_partition_share = in_blocks(lambda: read_csv(spark, path, NOTE_SCHEMA))
    assert max_partition_share < 0.35
    assert_same_rows(actual, rows)
    assert_same_rows(actual, read_csv(spark, path, NOTE_SCHEMA))


def test_import_handles_crlf_and_byte_order_mark(spark, tmp_path, in_blocks):
    rows = generate_edge_case_rows(['"', ",", "\n", "\r\n", " ", "x", "yz", "é", ""])
    path = write_notes(
        tmp_path / "notes.csv", rows, "\r\n", ("", "Note", "remark"), "utf-8-sig"
    )
    with open(path, "ab") as file:
        file.write(b'\r\n\r\n9,"no last\r\nline end",x')
    actual, max_partition_share = in_blocks(
        lambda: import_csv(spark, path, "remark string, note string")
    )
    assert max_partition_share < 0.35 and len(actual) == len(rows) + 1
    assert_same_rows(actual, import_csv(spark, path, "remark string, note string"))


def test_reads_large_small_and_compressed_files_as_one_table(
    spark, tmp_path, in_blocks
):
    rows = [(number, f"first\nsecond {number}", None) for number in range(1_500)]
    for name, file_rows in {
        "large-1": rows[:400],
        "large 2": rows[400:800],
        "small": rows[800:803],
        "none": [],
    }.items():
        write_notes(tmp_path / f"{name}.csv", file_rows)
    csv_bytes = Path(write_notes(tmp_path / "_packed", rows[803:])).read_bytes()
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(csv_bytes))
    assert_same_rows(
        in_blocks(lambda: read_csv(spark, str(tmp_path), NOTE_SCHEMA))[0], rows
    )


def test_splits_only_the_straggler_among_large_shards(
    spark, tmp_path, in_blocks, monkeypatch
):
    rows = [(number, f"first\nsecond {number}", None) for number in range(3_000)]
    for shard in range(10):
        write_notes(tmp_path / f"{shard}.csv", rows[shard:1_000:10])
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1_000)
    assert "FileScan parquet" not in get_physical_plan(
        read_csv(spark, str(tmp_path), NOTE_SCHEMA)
    )

    write_notes(tmp_path / "giant.csv", rows[1_000:])
    actual, max_partition_share = in_blocks(
        lambda: read_csv(spark, str(tmp_path), NOTE_SCHEMA)
    )
    assert max_partition_share < 0.35
    assert_same_rows(actual, rows)


def test_keeps_whitespace_only_rows(spark, tmp_path, in_blocks):
    rows = [(" " if number % 7 == 0 else f"note {number}",) for number in range(400)]
    path = write_notes(tmp_path / "notes.csv", rows, header=["note"])
    assert_same_rows(
        in_blocks(lambda: read_csv(spark, path, "note string"))[0],
        read_csv(spark, path, "note string"),
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_unescaped_quote_parsing_matches_single_task_read(
    spark, tmp_path, in_blocks, ending
):
    rng = Random(1)

    def generate_field():
        quoted = "".join(
            rng.choices(['""', ",", ending, " ", "x"], k=rng.randint(0, 5))
        )
        unescaped = rng.choice(" x5") + "".join(rng.choices('" x', k=rng.randint(0, 4)))
        return rng.choice([f'"{quoted}"', f'"{quoted}"{unescaped}', unescaped, ""])

    path = tmp_path / "notes.csv"
    lines = [
        "number,note,remark",
        *(f"{number},{generate_field()},{generate_field()}" for number in range(3_000)),
    ]
    path.write_bytes(ending.join(lines).encode())
    read_fn = partial(
        read_csv if ending == "\n" else import_csv, spark, str(path), NOTE_SCHEMA
    )
    actual, max_partition_share = in_blocks(read_fn)
    assert max_partition_share < 0.35 and sorted(row[0] for row in actual) == list(
        range(3_000)
    )
    assert_same_rows(actual, read_fn())


def test_detects_multiline_fields_when_unescaped_quotes_balance_each_line(
    spark, tmp_path, in_blocks
):
    path = tmp_path / "sizes.csv"
    path.write_text("a,b,c\n" + '5" disk,"one\ntwo",3" disk\n' * 400)
    actual, max_partition_share = in_blocks(
        lambda: read_csv(spark, str(path), "a string, b string, c string")
    )
    assert (
        max_partition_share < 1 and actual == [('5" disk', "one\ntwo", '3" disk')] * 400
    )


@pytest.mark.parametrize("line", ["1,a\rb,x", "1,\uffff,x"])
def test_unsplittable_file_falls_back_to_single_task(
    spark, tmp_path, in_blocks, caplog, line
):
    path = tmp_path / "notes.csv"
    path.write_text(
        f"number,note,remark\n{line}\n" + '2,"two\nlines",y\n' * 300, "utf-8"
    )
    actual, max_partition_share = in_blocks(
        lambda: read_csv(spark, str(path), NOTE_SCHEMA)
    )
    assert (max_partition_share, len(actual)) == (
        1,
        301,
    ) and "single task" in caplog.text
    assert_same_rows(actual, read_csv(spark, str(path), NOTE_SCHEMA))


@pytest.mark.parametrize(
    ("header", "last", "error"),
    [
        (("number", "remark", "note"), (1, "a", "b"), "expected the CSV columns"),
        (("number", "note", "remark"), ("many", "a", "b"), "MALFORMED"),
        (("number", "note", "remark"), (1, "a"), "MALFORMED"),
    ],
)
def test_read_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, in_blocks, header, last, error
):
    path = write_notes(
        tmp_path / "notes.csv", [(1, "a\nb", "c")] * 200 + [last], header=header
    )
    with pytest.raises(Exception, match=error):
        in_blocks(lambda: read_csv(spark, path, NOTE_SCHEMA))


def test_record_assembly_uses_one_shuffle_and_no_python_udfs(spark, tmp_path):
    path = write_notes(tmp_path / "notes.csv", [(1, "a\nb", "c")] * 1_000)
    with settings(spark, SMALL_PARTITIONS_CONF):
        plan = get_physical_plan(
            assemble_records(spark.read.text(path, lineSep="\n"), allow_crlf=False)
        )
    assert (
        plan.count(" Exchange ") == 1
        and "Python" not in plan
        and "SinglePartition" not in plan
    )


def test_job_matches_sql_with_large_csv_input(spark, untidy_dir, tmp_path, monkeypatch):
    tables = {
        name: pq.read_table(f"{untidy_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for row in tables["organizations"]:
        row |= {name: None for name, value in row.items() if value == ""}
        row["long_description"] = (
            row["long_description"] and f'{row["long_description"]}\n"More", below'
        )
    parquet_dir = write_tables(tmp_path / "parquet", **tables)
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name in set(tables) - {"organizations"}:
        (csv_dir / f"{name}.parquet").symlink_to(f"{parquet_dir}/{name}.parquet")
    rows = tables["organizations"]
    write_notes(
        csv_dir / "organizations.csv",
        [row.values() for row in rows],
        header=list(rows[0]),
    )
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        assert_matches_sql(
            topic_companies_a(spark, str(csv_dir)),
            build_sql_query("topic_companies_a"),
            parquet_dir,
        )
